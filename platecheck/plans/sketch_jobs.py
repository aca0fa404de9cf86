"""Approximate summaries of the published warehouse, cheap at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators.sketches import approx_distinct_per_key, approx_quantiles, heavy_hitters
from platecheck.sources.tables import read_table


def approx_restaurants_per_code(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct restaurants and exact citations per violation code."""
    v = read_table(spark, data_dir, "published_violation")
    est = approx_distinct_per_key(v, "violation_code", "camis", lg_k)
    return est.select("violation_code", F.col("distinct_estimate").alias("restaurants"), F.col("rows").alias("citations"))


def approx_top_violation_codes(
    spark: SparkSession, data_dir: str, support: float = 0.01, counters: int = 10_000
) -> DataFrame:
    """Heavy-hitter violation codes over the whole violation fact.

    Reports codes whose estimate reaches ``support`` of all rows.  With the
    defaults it is within 0.1% of all rows of the true count, so every code
    above 2% is reported and none below 0.5%.
    """
    v = read_table(spark, data_dir, "published_violation")
    hits = heavy_hitters(v, "violation_code", support, counters)
    return hits.select(F.col("value").alias("violation_code"), F.col("estimate").alias("citations"))


def approx_score_quantiles_by_boro(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile score per borough."""
    scored = read_table(spark, data_dir, "published_inspection").where(F.col("score").isNotNull())
    per_camis = scored.select("camis", F.col("score").cast("double").alias("score"))
    boros = read_table(spark, data_dir, "published_restaurant").where(F.col("boro").isNotNull()).select("camis", "boro")
    g = per_camis.join(boros, "camis").groupBy("boro").agg(
        F.count(F.lit(1)).cast("long").alias("scored"),
        approx_quantiles(F.col("score"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("boro", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
