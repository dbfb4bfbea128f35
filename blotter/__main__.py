"""Run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files blotter.zip blotter/__main__.py <job> <tables_dir> <output_dir> [--mode overwrite]
    python -m blotter --list

The session comes from ``spark-submit`` (or the local defaults); a session created here
has the web UI off, and nothing else about it is changed. Jobs that write intermediate
tables or run streams use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    approximate,
    day_parts,
    delays,
    demographics,
    enriched,
    exports,
    income,
    maps,
    mocodes,
    models,
    peaks,
    quality,
    stations,
    streets,
    trends,
)
from blotter.streaming import reports as report_streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "reports_enriched": enriched.reports_enriched_job,
    "street_name_misspellings": streets.street_name_misspellings_job,
    "reports_by_place": maps.reports_by_place,
    "report_status_history": quality.report_status_history_job,
    "monthly_area_forecast": trends.monthly_area_forecast_job,
    "hotspots_from_stations": models.hotspots_from_stations_job,
    "firearm_held_out_scores": models.firearm_held_out_scores_job,
    "peak_months": peaks.peak_months_job,
    "peak_months_sql": peaks.peak_months_sql_job,
    "month_rank_in_year": peaks.month_rank_in_year_job,
    "peak_months_by_area": peaks.peak_months_by_area_job,
    "top_offences_per_area": peaks.top_offences_per_area_job,
    "top_locations_per_area": peaks.top_locations_per_area_job,
    "street_incidents": day_parts.street_incidents_job,
    "incident_day_parts": day_parts.incident_day_parts_job,
    "day_part_counts": day_parts.day_part_counts_job,
    "day_part_counts_by_premises": day_parts.day_part_counts_by_premises_job,
    "premises_text_variants": day_parts.premises_text_variants_job,
    "victim_age_by_area": demographics.victim_age_by_area_job,
    "descent_label_counts": demographics.descent_label_counts_job,
    "descent_share_by_area": demographics.descent_share_by_area_job,
    "incidents_with_descent": demographics.incidents_with_descent_job,
    "victim_profile_cube": demographics.victim_profile_cube_job,
    "incident_date_parts": trends.incident_date_parts_job,
    "incidents_per_area_year": trends.incidents_per_area_year_job,
    "monthly_yoy_change": trends.monthly_yoy_change_job,
    "rolling_28_day_counts": trends.rolling_28_day_counts_job,
    "weekday_hour_profile": trends.weekday_hour_profile_job,
    "area_year_pivot": trends.area_year_pivot_job,
    "weapon_mix_by_area_year": trends.weapon_mix_by_area_year_job,
    "offence_rollup": trends.offence_rollup_job,
    "clearance_by_area_year": trends.clearance_by_area_year_job,
    "reporting_delay_by_area": delays.reporting_delay_by_area_job,
    "approx_delay_quantiles": delays.approx_delay_quantiles_job,
    "date_quality_report": delays.date_quality_report_job,
    "report_row_counts": quality.report_row_counts_job,
    "incidents_union": quality.incidents_union,
    "duplicate_reports": quality.duplicate_reports_job,
    "latest_report_state": quality.latest_report_state,
    "incident_quarantine": quality.incident_quarantine,
    "area_name_consistency": quality.area_name_consistency_job,
    "city_income_zips": income.city_income_zips_job,
    "income_parse_failures": income.income_parse_failures_job,
    "distinct_communities": income.distinct_communities_job,
    "income_extreme_zips": income.income_extreme_zips_job,
    "geocode_zip_by_coordinate": income.geocode_zip_by_coordinate_job,
    "geocode_zip_conflicts": income.geocode_zip_conflicts_job,
    "income_band_coordinates": income.income_band_coordinates_job,
    "incident_zip_match": income.incident_zip_match_job,
    "zip_incident_income": income.zip_incident_income_job,
    "descent_low_income": income.descent_low_income_job,
    "descent_high_income": income.descent_high_income_job,
    "descent_by_income_band_yearly": income.descent_by_income_band_yearly_job,
    "located_firearm_incidents": stations.located_firearm_incidents_job,
    "incident_station_pairs": stations.incident_station_pairs_job,
    "firearm_incident_distances": stations.firearm_incident_distances_job,
    "station_distance": stations.station_distance_job,
    "station_distance_all_weapons": stations.station_distance_all_weapons_job,
    "firearm_distance_by_year": stations.firearm_distance_by_year_job,
    "station_pair_distances": stations.station_pair_distances_job,
    "nearest_station_mismatch": stations.nearest_station_mismatch_job,
    "incident_csv_to_parquet": exports.incident_csv_to_parquet,
    "incident_csv_rejects": exports.incident_csv_rejects,
    "incident_csv_inferred_schema": exports.incident_csv_inferred_schema,
    "peak_months_from_csv": exports.peak_months_from_csv,
    "day_part_counts_from_csv": exports.day_part_counts_from_csv,
    "station_distance_from_csv": exports.station_distance_from_csv,
    "reports_partitioned_by_year": exports.reports_partitioned_by_year,
    "mocode_frequency": mocodes.mocode_frequency_job,
    "mocode_pairs": mocodes.mocode_pairs_job,
    "approx_heavy_mocodes": mocodes.approx_heavy_mocodes_job,
    "mocode_components": mocodes.mocode_components_job,
    "approx_distinct_locations_by_area": approximate.approx_distinct_locations_by_area_job,
    "stratified_report_sample": approximate.stratified_report_sample_job,
    "hotspot_clusters": models.hotspot_clusters_job,
    "firearm_risk_model": models.firearm_risk_model_job,
    "arrest_outcome_model": models.arrest_outcome_model_job,
    "stream_daily_area_counts": report_streams.stream_daily_area_counts,
    "stream_firearm_feed": report_streams.stream_firearm_feed,
    "stream_latest_report_upsert": report_streams.stream_latest_report_upsert,
    "stream_occurrence_sessions": report_streams.stream_occurrence_sessions,
    "stream_watermarked_hourly_counts": report_streams.stream_watermarked_hourly_counts,
    "stream_late_filing_alerts": report_streams.stream_late_filing_alerts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description="Run one incident analytics job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    spark = SparkSession.builder.appName(f"blotter-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
