"""Learned views of the reports with Spark MLlib: hotspots and outcome models.

* :func:`hotspot_clusters` clusters located incidents with k-means (k-means|| start).
  Reports are first counted per distinct coordinate and the counts are the weights, so
  the training set grows with the number of distinct places, not of reports.
* :func:`firearm_risk_model` and :func:`arrest_outcome_model` fit logistic regressions on
  one-hot encoded report attributes. Rows are split into training and held-out sets by a
  hash of the report number, so the split is the same on every run.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import usable_location
from blotter.functions.labels import age_band, is_firearm, weapon_class
from blotter.schemas import ARREST_STATUSES
from blotter.sources.tables import load_reports, load_table
from blotter.workspace import saved

# Kilometres per degree of latitude, and of longitude at the equator (WGS-84, rounded).
KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON = 111.320


def hotspot_clusters(reports: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """``k`` hotspots of located incidents: id, centre (lat, lon) and number of reports.

    Coordinates are projected to kilometres around the data's mean latitude, so the
    clusters are round on the ground rather than in degrees. A point with either
    coordinate 0 is an export placeholder, not a place, and is left out.
    """
    points = (
        reports.where(usable_location("lat", "lon") & (F.col("lat") != 0) & (F.col("lon") != 0))
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ref = points.select((F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("r")).first()["r"]
    if ref is None:
        return reports.sparkSession.createDataFrame(
            [], "hotspot int, center_lat double, center_lon double, reports bigint"
        )
    kx = KM_PER_DEG_LON * math.cos(math.radians(ref))
    projected = points.withColumns({"px": F.col("lon") * kx, "py": F.col("lat") * KM_PER_DEG_LAT})
    features = VectorAssembler(inputCols=["px", "py"], outputCol="features").transform(projected)
    model = KMeans(k=k, seed=seed, weightCol="n", featuresCol="features", predictionCol="hotspot").fit(features)
    centres = reports.sparkSession.createDataFrame(
        [(i, float(c[1]) / KM_PER_DEG_LAT, float(c[0]) / kx) for i, c in enumerate(model.clusterCenters())],
        "hotspot int, center_lat double, center_lon double",
    )
    sizes = model.transform(features).groupBy("hotspot").agg(F.sum("n").alias("reports"))
    return centres.join(sizes, "hotspot").select("hotspot", "center_lat", "center_lon", "reports")


def _held_out(dr_no: Column, share: float) -> Column:
    """True for the ``share`` of reports kept out of training, by a hash of the report number."""
    return F.pmod(F.xxhash64(dr_no), F.lit(1000)) < int(share * 1000)


def _classifier(categorical: list[str], label: str, output: str) -> Pipeline:
    indexed = [f"{c}_ix" for c in categorical]
    encoded = [f"{c}_oh" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(labelCol=label, featuresCol="features", probabilityCol=f"{output}_vec",
                               regParam=0.001, maxIter=50),
        ]
    )


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("?"))


def firearm_features(reports: DataFrame) -> DataFrame:
    """Report attributes used to predict a firearm: area, hour, premises, offence."""
    return reports.select(
        "dr_no",
        _as_text("area").alias("area_c"),
        F.coalesce(F.floor(F.col("time_occ") / 100).cast("string"), F.lit("?")).alias("hour_c"),
        _as_text("premis_cd").alias("premis_c"),
        _as_text("crm_cd").alias("crm_c"),
        F.coalesce(is_firearm("weapon_used_cd"), F.lit(False)).cast("double").alias("label"),
    )


def firearm_risk_model(reports: DataFrame, held_out: float = 0.2) -> DataFrame:
    """Fit on most reports, then score every report with its chance of a firearm.

    Output: ``dr_no``, ``held_out`` (not used in training), ``label`` (1 for a firearm) and
    ``firearm_probability``.
    """
    data = firearm_features(reports).withColumn("held_out", _held_out(F.col("dr_no"), held_out))
    pipeline = _classifier(["area_c", "hour_c", "premis_c", "crm_c"], "label", "firearm_probability")
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "dr_no", "held_out", "label", vector_to_array("firearm_probability_vec")[1].alias("firearm_probability")
    )


def firearm_held_out_scores(reports: DataFrame, fold: int = 5) -> DataFrame:
    """Learn the chance of a firearm and score the reports kept out of learning.

    Held out are the reports whose number is divisible by ``fold``. Output: ``dr_no``,
    ``firearm`` and ``score``, one row per held-out row. The area under the ROC curve over
    these rows is logged.
    """
    data = firearm_features(reports).withColumn("held_out", F.coalesce(F.col("dr_no") % fold == 0, F.lit(False)))
    pipeline = _classifier(["area_c", "hour_c", "premis_c", "crm_c"], "label", "score")
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where("held_out")).select(
        "dr_no", "held_out", "label", vector_to_array("score_vec")[1].alias("firearm_probability")
    )
    scored = saved(scored, "firearm-scores")
    logging.getLogger(__name__).info("held-out AUC of the firearm model: %.3f", firearm_model_auc(scored))
    return scored.select("dr_no", (F.col("label") == 1).alias("firearm"), F.col("firearm_probability").alias("score"))


def hotspots_from_centres(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Hotspots of located reports, grown from the stations as first centres.

    Each distinct coordinate goes to the centre nearest in degrees (ties to the lower
    ``fid``) and each centre moves to the mean of its reports, until no coordinate changes
    its hotspot; a hotspot without reports stays where it is. A round gathers one row per
    hotspot. Output: ``hotspot``, ``lat``, ``lon`` and ``reports``.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    points = saved(reports.where(located).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")), "hotspot-points")
    first = stations.select("fid", F.col("y").alias("lat"), F.col("x").alias("lon")).orderBy("fid").collect()
    centres = {r["fid"]: (r["lat"], r["lon"], 0) for r in first}

    def nearest(centres: dict) -> Column:
        listed = ", ".join(f"struct({lat!r}D AS a, {lon!r}D AS o, {fid} AS fid)" for fid, (lat, lon, _) in centres.items())
        return F.expr(f"array_min(transform(array({listed}), c -> struct(pow(lat - c.a, 2) + pow(lon - c.o, 2), c.fid))).fid")

    before, moved = F.lit(None), bool(centres)
    while moved:
        now = nearest(centres)
        rows = (
            points.select("lat", "lon", "n", now.alias("hotspot"), (~now.eqNullSafe(before)).alias("moved"))
            .groupBy("hotspot")
            .agg(
                (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat"),
                (F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("lon"),
                F.sum("n").alias("n"),
                F.max("moved").alias("moved"),
            )
            .collect()
        )
        moved = any(r["moved"] for r in rows)
        centres = {fid: (lat, lon, 0) for fid, (lat, lon, _) in centres.items()}
        centres |= {r["hotspot"]: (r["lat"], r["lon"], r["n"]) for r in rows}
        before = now
    return reports.sparkSession.createDataFrame(
        [(fid, *c) for fid, c in centres.items()], "hotspot int, lat double, lon double, reports bigint"
    )


def arrest_features(reports: DataFrame) -> DataFrame:
    """Report attributes used to predict an arrest, and whether the case is still open (IC)."""
    return reports.select(
        "dr_no",
        "status",
        _as_text("area").alias("area_c"),
        _as_text("crm_cd").alias("crm_c"),
        _as_text("premis_cd").alias("premis_c"),
        weapon_class("weapon_used_cd").alias("weapon_c"),
        age_band("vict_age").alias("age_c"),
        _as_text("vict_sex").alias("sex_c"),
        _as_text("vict_descent").alias("descent_c"),
        F.col("status").isin(list(ARREST_STATUSES)).cast("double").alias("label"),
    )


def arrest_outcome_model(reports: DataFrame, open_status: str = "IC", held_out: float = 0.2) -> DataFrame:
    """Learn arrests from closed cases and score the open ones (status ``IC``).

    Output: ``dr_no``, ``arrest_probability`` for every open case.
    """
    data = arrest_features(reports)
    closed = data.where(F.col("status") != open_status)
    train = closed.where(~_held_out(F.col("dr_no"), held_out))
    cols = ["area_c", "crm_c", "premis_c", "weapon_c", "age_c", "sex_c", "descent_c"]
    model = _classifier(cols, "label", "arrest_probability").fit(train)
    scored = model.transform(data.where(F.col("status") == open_status))
    return scored.select("dr_no", vector_to_array("arrest_probability_vec")[1].alias("arrest_probability"))


def arrest_model_auc(reports: DataFrame, open_status: str = "IC", held_out: float = 0.2) -> float:
    """Area under the ROC curve of the arrest model on held-out closed cases."""
    data = arrest_features(reports)
    closed = data.where(F.col("status") != open_status).withColumn("held_out", _held_out(F.col("dr_no"), held_out))
    cols = ["area_c", "crm_c", "premis_c", "weapon_c", "age_c", "sex_c", "descent_c"]
    model = _classifier(cols, "label", "arrest_probability").fit(closed.where(~F.col("held_out")))
    test = model.transform(closed.where(F.col("held_out")))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)


def firearm_model_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of firearm scores on the held-out reports."""
    test = scored.where(F.col("held_out")).select("label", F.col("firearm_probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)


def hotspot_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident hotspots by k-means."""
    return hotspot_clusters(load_reports(spark, tables_dir))


def hotspots_from_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident hotspot per police station."""
    return hotspots_from_centres(load_reports(spark, tables_dir), load_table(spark, tables_dir, "police_stations"))


def firearm_held_out_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm chance of the held-out reports."""
    return firearm_held_out_scores(load_reports(spark, tables_dir))


def firearm_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm chance of every report."""
    return firearm_risk_model(load_reports(spark, tables_dir))


def arrest_outcome_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest chance of every open case."""
    return arrest_outcome_model(load_reports(spark, tables_dir))
