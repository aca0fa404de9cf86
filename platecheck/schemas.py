"""Column lists, value domains and the warehouse's table types."""

from __future__ import annotations

from pyspark.sql import types as T

# The five borough names the feed may carry, compared case-sensitively.
VALID_BOROS = ["Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island"]
# The three critical-flag values.
VALID_FLAGS = ["Critical", "Not Critical", "Not Applicable"]
# Letter grades: A, B, C, N (not yet graded), P (pending), Z (grade pending).
VALID_GRADES = ["A", "B", "C", "N", "P", "Z"]
# Graded letters that count as a real grade in the analyses.
LETTER_GRADES = ["A", "B", "C"]
# City bounding box, inclusive: latitude and longitude ranges.
LAT_RANGE = (40.4, 41.0)
LON_RANGE = (-74.3, -73.6)
# Geography code columns, cleaned as text.
GEO_COLS = ["council_district", "community_board", "census_tract", "bin", "bbl", "nta"]
# Text that marks a restaurant that has never been inspected.
UNINSPECTED_SENTINEL = "1900-01-01 00:00:00"
# Reject reasons, in the order they are tested.
REJECT_REASONS = ["invalid_camis", "invalid_inspection_date", "future_inspection_date"]

ROW_ID = "_row_id"
LOADED_AT = "_loaded_at"
LOAD_DATE = "load_date"

# Raw text columns of a pull, in feed order.
RAW_TEXT_COLS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "grade", "grade_date",
    "record_date", "inspection_type", "latitude", "longitude",
    "community_board", "council_district", "census_tract", "bin", "bbl", "nta",
]
# Columns the cleaning rules cannot do without.
REQUIRED_COLS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "latitude",
    "longitude", "phone", "cuisine_description", "inspection_date",
    "inspection_type", "action", "score", "grade", "violation_code",
    "violation_description", "critical_flag",
]
# Columns that may be absent from a pull; they are added as NULL.
OPTIONAL_COLS = GEO_COLS + ["grade_date", "record_date"]

# Column order of a cleaned row (before quarantine), without _row_id.
CLEANED_COLS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "is_uninspected",
    "inspection_program", "inspection_type", "action", "is_closed", "score",
    "grade", "grade_date", "record_date", "violation_code",
    "violation_description", "critical_flag", "is_critical", "latitude",
    "longitude", "community_board", "council_district", "census_tract", "bin",
    "bbl", "nta", LOADED_AT, LOAD_DATE,
]

INSPECTION_KEY = ["camis", "inspection_date", "inspection_program", "inspection_type"]

DIM_RESTAURANT_ATTRS = [
    "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "latitude", "longitude",
]

FEED_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLS]
    + [
        T.StructField(
            "location",
            T.StructType([
                T.StructField("type", T.StringType()),
                T.StructField("coordinates", T.ArrayType(T.DoubleType())),
            ]),
        ),
        T.StructField(LOADED_AT, T.TimestampType()),
        T.StructField(LOAD_DATE, T.StringType()),
    ]
)

DIM_RESTAURANT = T.StructType([
    T.StructField("camis", T.StringType(), False),
    T.StructField("dba", T.StringType()),
    T.StructField("boro", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("cuisine_description", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

FCT_INSPECTION = T.StructType([
    T.StructField("inspection_id", T.LongType(), False),
    T.StructField("camis", T.StringType(), False),
    T.StructField("inspection_date", T.DateType()),
    T.StructField("inspection_program", T.StringType()),
    T.StructField("inspection_type", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("score", T.DecimalType(5, 1)),
    T.StructField("grade", T.StringType()),
    T.StructField("grade_date", T.DateType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("is_uninspected", T.BooleanType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

FCT_VIOLATION = T.StructType([
    T.StructField("violation_id", T.LongType(), False),
    T.StructField("source_row_id", T.LongType()),
    T.StructField("camis", T.StringType(), False),
    T.StructField("inspection_date", T.DateType()),
    T.StructField("inspection_program", T.StringType()),
    T.StructField("inspection_type", T.StringType()),
    T.StructField("violation_code", T.StringType(), False),
    T.StructField("violation_description", T.StringType()),
    T.StructField("critical_flag", T.StringType()),
    T.StructField("is_critical", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

QUARANTINE = T.StructType([
    T.StructField("quarantine_id", T.LongType(), False),
    T.StructField("source_row_id", T.LongType()),
    T.StructField("camis", T.StringType()),
    T.StructField("dba", T.StringType()),
    T.StructField("inspection_date", T.StringType()),
    T.StructField("reject_reason", T.StringType(), False),
    T.StructField("raw_record", T.StringType()),
    T.StructField("loaded_at", T.TimestampType(), False),
])

WAREHOUSE_TABLES = {
    "dim_restaurant": DIM_RESTAURANT,
    "fct_inspection": FCT_INSPECTION,
    "fct_violation": FCT_VIOLATION,
    "quarantine": QUARANTINE,
}

# Length limits in characters (VARCHAR / CHAR sizes) of the warehouse DDL.
LENGTH_LIMITS = {
    "dim_restaurant": {"camis": 12, "boro": 20, "building": 50, "zipcode": 5, "phone": 12},
    "fct_inspection": {"camis": 12, "grade": 1},
    "fct_violation": {"camis": 12, "violation_code": 10, "critical_flag": 20},
    "quarantine": {},
}
NOT_NULL = {
    table: [f.name for f in schema.fields if not f.nullable]
    for table, schema in WAREHOUSE_TABLES.items()
}
