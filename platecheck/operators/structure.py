"""Structural steps that run before cleaning: column names, nested columns,
required columns and exact deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.schemas import OPTIONAL_COLS, REQUIRED_COLS, ROW_ID


class SchemaError(ValueError):
    """The input does not have the columns the cleaning rules need."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; two names that collide raise."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise SchemaError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def nested_columns(df: DataFrame) -> list[str]:
    """Columns whose type is a struct, array, map or variant.

    Decided from the schema, so a nested column is dropped even when every
    value in it happens to be NULL.
    """
    nested = (T.StructType, T.ArrayType, T.MapType, T.VariantType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, nested)]


def drop_nested_columns(df: DataFrame) -> DataFrame:
    """Drop every nested column."""
    return df.drop(*nested_columns(df))


def conform_columns(df: DataFrame) -> DataFrame:
    """Check the required columns and add absent optional ones as NULL text."""
    missing = [c for c in REQUIRED_COLS if c not in df.columns]
    if missing:
        raise SchemaError(f"required columns missing: {missing}")
    absent = [c for c in OPTIONAL_COLS if c not in df.columns]
    if absent:
        df = df.withColumns({c: F.lit(None).cast("string") for c in absent})
    return df


def structure(df: DataFrame) -> DataFrame:
    """Names normalised, nested columns gone, optional columns present."""
    return conform_columns(drop_nested_columns(normalize_column_names(df)))


def text_print(df: DataFrame, cols: list[str]) -> tuple[Column, list[str]]:
    """A SHA-256 of the text columns among ``cols``, and the other columns.

    Rows are equal in ``cols`` exactly when they are in these.  Each text goes
    in behind its length, and a NULL as a mark of its own, so that values can't
    run into each other.  32 bytes stand for any number of long texts wherever
    rows are only compared.
    """
    texts = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]
    return F.unhex(F.sha2(F.concat(F.lit(""), *parts).cast("binary"), 256)), [c for c in cols if c not in texts]


def dedup_exact_rows(df: DataFrame, order_col: str = ROW_ID, keep: list[str] | None = None) -> DataFrame:
    """Collapse rows equal in every column but ``order_col``.

    One row per group: the group's values, ``order_col`` = its least value
    (the first in source order) and ``copies`` = rows in the group.  NULLs
    are equal; text is compared exactly.  With ``keep``, all columns are
    compared, but only those are returned and sent through the shuffle.

    This is one hash aggregation with a map-side partial step, so a group of
    copies holding a large share of all rows is pre-aggregated in every input
    task before the shuffle and never lands whole in one task.
    """
    keys = [c for c in df.columns if c != order_col]
    first = [F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies")]
    if keep is None:
        return df.groupBy(*keys).agg(*first)
    texts, others = text_print(df, keys)
    others += [c for c in keep if c not in others]
    return df.withColumn("_print", texts).groupBy("_print", *others).agg(*first).select(*keep, order_col, "copies")
