"""Per-rule views of the latest pull: every raw row (copies included), keyed
by ``_row_id``, with the columns one cleaning rule produces.

They exist to inspect and test each rule on real pulls; the refresh applies
the same expressions to deduplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platecheck.operators import cleaning
from platecheck.plans.pipeline import PullRows
from platecheck.schemas import FEED_SCHEMA, GEO_COLS, ROW_ID


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_values(PullRows.latest(spark, data_dir).structured)


def _with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rows(PullRows.latest(spark, data_dir).structured)


def clean_camis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids: all-digit text kept, everything else NULL."""
    return _values(spark, data_dir).select(ROW_ID, "camis")


def clean_dba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names squished and upper-cased, missing ones filled from the same id."""
    return _with_backfill(spark, data_dir).select(ROW_ID, "dba")


def clean_boro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the five borough names survive."""
    return _values(spark, data_dir).select(ROW_ID, "boro")


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building and street squished and upper-cased."""
    return _values(spark, data_dir).select(ROW_ID, "building", "street")


def clean_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit zips, missing ones filled from the same id."""
    return _with_backfill(spark, data_dir).select(ROW_ID, "zipcode")


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate pairs inside the city box, else both NULL."""
    return _values(spark, data_dir).select(ROW_ID, "latitude", "longitude")


def clean_geography_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six geography codes as text without '.0', zero and blank."""
    return _values(spark, data_dir).select(ROW_ID, *GEO_COLS)


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-digit phones as ddd-ddd-dddd."""
    return _values(spark, data_dir).select(ROW_ID, "phone")


def clean_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisine labels squished, case kept."""
    return _values(spark, data_dir).select(ROW_ID, "cuisine_description")


def parse_inspection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection date parsed; the 1900-01-01 sentinel sets is_uninspected."""
    return _values(spark, data_dir).select(ROW_ID, "inspection_date", "is_uninspected")


def split_inspection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection type split into program and type at the first ' / '."""
    return _values(spark, data_dir).select(ROW_ID, "inspection_program", "inspection_type")


def clean_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action squished; is_closed flags closures."""
    return _values(spark, data_dir).select(ROW_ID, "action", "is_closed")


def clean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores parsed; unparseable and negative values NULL."""
    return _values(spark, data_dir).select(ROW_ID, "score")


def clean_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades upper-cased and limited to A, B, C, N, P, Z."""
    return _values(spark, data_dir).select(ROW_ID, "grade")


def parse_grade_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade and record dates parsed leniently, no sentinel rule."""
    return _values(spark, data_dir).select(ROW_ID, "grade_date", "record_date")


def clean_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation code and description squished, case kept."""
    return _values(spark, data_dir).select(ROW_ID, "violation_code", "violation_description")


def clean_critical_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three valid flags and the three-valued is_critical."""
    return _values(spark, data_dir).select(ROW_ID, "critical_flag", "is_critical")


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the newest pull, unchanged; fails when no pull exists."""
    raw = PullRows.latest(spark, data_dir).raw
    return raw.select(*[f.name for f in FEED_SCHEMA.fields])

