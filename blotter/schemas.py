"""Table layouts and fixed vocabularies of the incident data.

Column names are the source headers in snake case, in source order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of an incident report, in the order of the source exports.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

REPORT_NAMES: list[str] = [name for name, _ in REPORT_COLUMNS]

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])

# Every report field read as text, for parsing raw CSV records by position.
REPORT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in REPORT_NAMES])

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.IntegerType(), True),
        T.StructField("community", T.StringType(), True),
        T.StructField("estimated_median_income", T.StringType(), True),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("zipcode", T.StringType(), True),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("fid", T.IntegerType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("prec", T.IntegerType(), True),
    ]
)

# The two period tables of reports and the label each row carries after a union.
REPORT_TABLES: dict[str, str] = {"incidents_2010s": "2010s", "incidents_2020s": "2020s"}

# Victim descent codes and their readable labels; any other code reads as DESCENT_DEFAULT.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
DESCENT_DEFAULT = "Other"

# Parts of the day as (label, first hour, hour after the last); any other hour is DAY_PART_DEFAULT.
DAY_PARTS: list[tuple[str, int, int]] = [
    ("Πρωί", 5, 12),
    ("Απόγευμα", 12, 17),
    ("Βράδυ", 17, 21),
]
DAY_PART_DEFAULT = "Νύχτα"

# Case statuses that mean an arrest was made (adult or juvenile).
ARREST_STATUSES: tuple[str, ...] = ("AA", "JA")

# Weapon codes 100-199 denote firearms.
FIREARM_CODES: tuple[int, int] = (100, 199)

# Victim age bands as (label, lowest age, highest age); ages 0, negative or NULL are AGE_BAND_NONE.
AGE_BANDS: list[tuple[str, int, int | None]] = [
    ("0-17", 1, 17),
    ("18-34", 18, 34),
    ("35-54", 35, 54),
    ("55+", 55, None),
]
AGE_BAND_NONE = "none"

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
