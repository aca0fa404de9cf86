"""Analytical questions over the published warehouse.

Each job reads ``published_restaurant``, ``published_inspection`` and / or
``published_violation`` from ``data_dir``.  Facts are first pre-aggregated
per restaurant (partial aggregation before the shuffle, so a restaurant with
a large share of rows is collapsed in every input task), then joined to the
restaurant dimension; adaptive execution broadcasts the dimension when its
measured size is small and otherwise sort-merges with skew splitting.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platecheck.functions.rounding import rounded_mean, rounded_ratio
from platecheck.operators.ordering import latest_by, with_next_value
from platecheck.operators.quality import one_row_lookup
from platecheck.schemas import LETTER_GRADES
from platecheck.sources.tables import read_table


def _restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_restaurant")


def _inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_inspection")


def _violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_violation")


def _score_tenths(c: str = "score") -> F.Column:
    """decimal(5,1) score as an exact integer number of tenths."""
    return (F.col(c) * 10).cast("long")


# ------------------------------------------------------------------ grades


GRADES_BY_BOROUGH_SQL = """
WITH per_camis AS (
    SELECT camis,
           count(*) FILTER (WHERE grade = 'A') AS a,
           count(*) FILTER (WHERE grade = 'B') AS b,
           count(*) FILTER (WHERE grade = 'C') AS c
    FROM published_inspection
    WHERE grade IN ('A', 'B', 'C')
    GROUP BY camis
), per_boro AS (
    SELECT r.boro, CAST(sum(a) AS BIGINT) AS grade_a, CAST(sum(b) AS BIGINT) AS grade_b,
           CAST(sum(c) AS BIGINT) AS grade_c
    FROM per_camis p JOIN published_restaurant r ON r.camis = p.camis
    WHERE r.boro IS NOT NULL
    GROUP BY r.boro
)
SELECT boro, grade_a, grade_b, grade_c,
       grade_a + grade_b + grade_c AS graded_inspections,
       CAST((2000 * grade_a + (grade_a + grade_b + grade_c)) // (2 * (grade_a + grade_b + grade_c)) AS DOUBLE) / 10
           AS pct_a
FROM per_boro
ORDER BY boro DESC
"""


def grades_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """A, B and C counts and the share of A per borough, a restaurant
    counting under its current borough; ordered by borough descending."""
    return grades_by_borough_of(_inspections(spark, data_dir), _restaurants(spark, data_dir))


def grades_by_borough_of(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Grades by borough over any inspection fact and restaurant dimension."""
    graded = inspections.where(F.col("grade").isin(LETTER_GRADES))
    per_camis = graded.groupBy("camis").agg(
        *[F.count_if(F.col("grade") == g).alias(f"n_{g}") for g in LETTER_GRADES]
    )
    boros = restaurants.where(F.col("boro").isNotNull()).select("camis", "boro")
    per_boro = per_camis.join(boros, "camis").groupBy("boro").agg(
        *[F.sum(f"n_{g}").cast("long").alias(f"grade_{g.lower()}") for g in LETTER_GRADES]
    )
    graded_n = F.col("grade_a") + F.col("grade_b") + F.col("grade_c")
    return per_boro.select(
        "boro",
        "grade_a",
        "grade_b",
        "grade_c",
        graded_n.alias("graded_inspections"),
        rounded_ratio(F.col("grade_a"), graded_n, 1).alias("pct_a"),
    ).orderBy(F.col("boro").desc())


LATEST_GRADE_PER_RESTAURANT_SQL = """
SELECT camis, grade, graded_on, graded_inspections FROM (
    SELECT camis, grade, inspection_date AS graded_on,
           count(*) OVER (PARTITION BY camis) AS graded_inspections,
           row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC,
               inspection_program DESC NULLS FIRST, inspection_type DESC NULLS FIRST) AS rn
    FROM published_inspection
    WHERE grade IN ('A', 'B', 'C') AND inspection_date IS NOT NULL
) WHERE rn = 1
"""


def latest_grades(inspections: DataFrame) -> DataFrame:
    """(camis, grade, graded_on, graded_inspections) from the latest dated
    A/B/C inspection; ties to the last by program then type, NULLs last."""
    graded = inspections.where(F.col("grade").isin(LETTER_GRADES) & F.col("inspection_date").isNotNull())
    latest = latest_by(
        graded,
        "camis",
        ["inspection_date", "inspection_program", "inspection_type"],
        ["grade", "inspection_date"],
        nulls_last=["inspection_program", "inspection_type"],
    )
    counts = graded.groupBy("camis").agg(F.count(F.lit(1)).alias("graded_inspections"))
    return latest.join(counts, "camis").select(
        "camis", "grade", F.col("inspection_date").alias("graded_on"), "graded_inspections"
    )


def latest_grade_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's current letter grade."""
    return latest_grades(_inspections(spark, data_dir))


CURRENT_GRADE_BY_ZIP_SQL = """
WITH latest AS (
    SELECT camis, grade FROM (
        SELECT camis, grade,
               row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC,
                   inspection_program DESC NULLS FIRST, inspection_type DESC NULLS FIRST) AS rn
        FROM published_inspection
        WHERE grade IN ('A', 'B', 'C') AND inspection_date IS NOT NULL
    ) WHERE rn = 1
), z AS (
    SELECT r.zipcode, count(*) AS restaurants,
           count(*) FILTER (WHERE l.grade = 'A') AS grade_a,
           count(*) FILTER (WHERE l.grade = 'B') AS grade_b,
           count(*) FILTER (WHERE l.grade = 'C') AS grade_c
    FROM latest l JOIN published_restaurant r ON r.camis = l.camis
    WHERE r.zipcode IS NOT NULL
    GROUP BY r.zipcode
)
SELECT zipcode, CAST(restaurants AS BIGINT) AS restaurants, CAST(grade_a AS BIGINT) AS grade_a,
       CAST(grade_b AS BIGINT) AS grade_b, CAST(grade_c AS BIGINT) AS grade_c,
       CAST((2000 * grade_a + restaurants) // (2 * restaurants) AS DOUBLE) / 10 AS pct_a
FROM z
"""


def current_grade_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current letter grades of restaurants, counted per zip code."""
    latest = latest_grades(_inspections(spark, data_dir))
    zips = _restaurants(spark, data_dir).where(F.col("zipcode").isNotNull()).select("camis", "zipcode")
    per_zip = latest.join(zips, "camis").groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("restaurants"),
        *[F.count_if(F.col("grade") == g).alias(f"grade_{g.lower()}") for g in LETTER_GRADES],
    )
    return per_zip.select(
        "zipcode",
        F.col("restaurants").cast("long"),
        F.col("grade_a").cast("long"),
        F.col("grade_b").cast("long"),
        F.col("grade_c").cast("long"),
        rounded_ratio(F.col("grade_a"), F.col("restaurants"), 1).alias("pct_a"),
    )


def graded_sequence(inspections: DataFrame) -> DataFrame:
    """Dated A/B/C inspections with ``next_grade``: the grade of the same
    restaurant's following inspection by date, program, type (NULLs last).

    Rows are windowed per restaurant and month, so a restaurant with a huge
    share of inspections does not land in a single task.
    """
    graded = inspections.where(
        F.col("grade").isin(LETTER_GRADES) & F.col("inspection_date").isNotNull()
    ).select("camis", "inspection_date", "inspection_program", "inspection_type", "grade")
    return with_next_value(
        graded,
        "camis",
        ["inspection_date", "inspection_program", "inspection_type"],
        "grade",
        chunk=F.trunc("inspection_date", "month"),
        out_col="next_grade",
    )


GRADE_RECOVERY_SQL = """
WITH graded AS (
    SELECT grade,
           lead(grade) OVER (PARTITION BY camis ORDER BY inspection_date,
               inspection_program NULLS LAST, inspection_type NULLS LAST) AS next_grade
    FROM published_inspection
    WHERE grade IN ('A', 'B', 'C') AND inspection_date IS NOT NULL
), g AS (
    SELECT grade AS starting_grade,
           count(*) FILTER (WHERE next_grade IS NOT NULL) AS with_followup,
           count(*) FILTER (WHERE next_grade = 'A') AS improved_to_a
    FROM graded WHERE grade IN ('B', 'C') GROUP BY grade
)
SELECT starting_grade, CAST(with_followup AS BIGINT) AS with_followup,
       CAST(improved_to_a AS BIGINT) AS improved_to_a,
       CASE WHEN with_followup > 0
            THEN CAST((2000 * improved_to_a + with_followup) // (2 * with_followup) AS DOUBLE) / 10 END AS pct_to_a
FROM g ORDER BY starting_grade
"""


def grade_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a B or C is followed by an A at the next graded inspection."""
    seq = graded_sequence(_inspections(spark, data_dir)).where(F.col("grade").isin("B", "C"))
    g = seq.groupBy(F.col("grade").alias("starting_grade")).agg(
        F.count_if(F.col("next_grade").isNotNull()).cast("long").alias("with_followup"),
        F.count_if(F.col("next_grade") == "A").cast("long").alias("improved_to_a"),
    )
    return g.withColumn("pct_to_a", rounded_ratio(F.col("improved_to_a"), F.col("with_followup"), 1)).orderBy(
        "starting_grade"
    )


GRADE_TRANSITION_MATRIX_SQL = """
WITH graded AS (
    SELECT grade,
           lead(grade) OVER (PARTITION BY camis ORDER BY inspection_date,
               inspection_program NULLS LAST, inspection_type NULLS LAST) AS next_grade
    FROM published_inspection
    WHERE grade IN ('A', 'B', 'C') AND inspection_date IS NOT NULL
), t AS (
    SELECT grade AS from_grade, next_grade AS to_grade, count(*) AS transitions
    FROM graded WHERE next_grade IS NOT NULL GROUP BY 1, 2
), tt AS (
    SELECT *, sum(transitions) OVER (PARTITION BY from_grade) AS total FROM t
)
SELECT from_grade, to_grade, CAST(transitions AS BIGINT) AS transitions,
       CAST((2000 * transitions + total) // (2 * total) AS DOUBLE) / 10 AS share
FROM tt
"""


def grade_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between consecutive letter grades of a restaurant."""
    seq = graded_sequence(_inspections(spark, data_dir)).where(F.col("next_grade").isNotNull())
    t = seq.groupBy(F.col("grade").alias("from_grade"), F.col("next_grade").alias("to_grade")).agg(
        F.count(F.lit(1)).cast("long").alias("transitions")
    )
    # At most nine (from, to) pairs: the per-row total is a window over a tiny table.
    total = F.sum("transitions").over(Window.partitionBy("from_grade"))
    return t.select("from_grade", "to_grade", "transitions", rounded_ratio(F.col("transitions"), total, 1).alias("share"))


SCORE_BAND_BY_GRADE_SQL = """
SELECT grade,
       CASE WHEN score <= 13 THEN '0-13' WHEN score <= 27 THEN '14-27' ELSE '28+' END AS score_band,
       CAST(count(*) AS BIGINT) AS inspections
FROM published_inspection
WHERE score IS NOT NULL AND grade IS NOT NULL
GROUP BY 1, 2
"""


def score_band_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter grades against score bands 0-13, 14-27 and 28+."""
    rows = _inspections(spark, data_dir).where(F.col("score").isNotNull() & F.col("grade").isNotNull())
    band = F.when(F.col("score") <= 13, "0-13").when(F.col("score") <= 27, "14-27").otherwise("28+")
    return rows.groupBy("grade", band.alias("score_band")).agg(F.count(F.lit(1)).cast("long").alias("inspections"))


INSPECTION_GAPS_SQL = """
SELECT camis, CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(DISTINCT inspection_date) AS BIGINT) AS distinct_dates,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       CASE WHEN count(DISTINCT inspection_date) > 1
            THEN CAST(max(inspection_date) - min(inspection_date) AS DOUBLE) / (count(DISTINCT inspection_date) - 1)
       END AS mean_gap_days
FROM published_inspection
WHERE inspection_date IS NOT NULL
GROUP BY camis
"""


def inspection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average days between a restaurant's distinct inspection dates."""
    rows = _inspections(spark, data_dir).where(F.col("inspection_date").isNotNull())
    per_day = rows.groupBy("camis", "inspection_date").agg(F.count(F.lit(1)).alias("_n"))
    g = per_day.groupBy("camis").agg(
        F.sum("_n").cast("long").alias("inspections"),
        F.count(F.lit(1)).cast("long").alias("distinct_dates"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    )
    gap = F.datediff("last_date", "first_date").cast("double") / (F.col("distinct_dates") - 1).cast("double")
    return g.withColumn("mean_gap_days", F.when(F.col("distinct_dates") > 1, gap))


# ---------------------------------------------------------- score by cuisine


SCORE_BY_CUISINE_SQL = """
WITH per_camis AS (
    SELECT camis, count(*) AS n, sum(CAST(score * 10 AS BIGINT)) AS tenths,
           count(*) FILTER (WHERE grade = 'A') AS a,
           count(*) FILTER (WHERE grade IN ('A', 'B', 'C')) AS abc
    FROM published_inspection WHERE score IS NOT NULL GROUP BY camis
), c AS (
    SELECT r.cuisine_description, count(*) AS restaurants, sum(n) AS inspections,
           sum(tenths) AS tenths, sum(a) AS a, sum(abc) AS abc
    FROM per_camis p JOIN published_restaurant r ON r.camis = p.camis
    WHERE r.cuisine_description IS NOT NULL
    GROUP BY r.cuisine_description
), s AS (
    SELECT cuisine_description, CAST(restaurants AS BIGINT) AS restaurants,
           CAST(inspections AS BIGINT) AS inspections,
           CAST((2 * tenths + inspections) // (2 * inspections) AS DOUBLE) / 10 AS avg_score,
           CASE WHEN abc > 0 THEN CAST((2000 * a + abc) // (2 * abc) AS DOUBLE) / 10 END AS pct_a
    FROM c WHERE restaurants >= 50
)
SELECT * FROM s ORDER BY avg_score DESC, cuisine_description LIMIT 15
"""


def score_by_cuisine(spark: SparkSession, data_dir: str, min_restaurants: int = 50, limit: int = 15) -> DataFrame:
    """Mean score and share of A per cuisine with at least
    ``min_restaurants`` restaurants; the ``limit`` highest rounded means."""
    scored = _inspections(spark, data_dir).where(F.col("score").isNotNull())
    per_camis = scored.groupBy("camis").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_score_tenths()).alias("_tenths"),
        F.count_if(F.col("grade") == "A").alias("_a"),
        F.count_if(F.col("grade").isin(LETTER_GRADES)).alias("_abc"),
    )
    cuisines = _restaurants(spark, data_dir).where(F.col("cuisine_description").isNotNull())
    c = per_camis.join(cuisines.select("camis", "cuisine_description"), "camis").groupBy("cuisine_description").agg(
        F.count(F.lit(1)).cast("long").alias("restaurants"),
        F.sum("_n").cast("long").alias("inspections"),
        F.sum("_tenths").alias("_tenths"),
        F.sum("_a").alias("_a"),
        F.sum("_abc").alias("_abc"),
    )
    out = c.where(F.col("restaurants") >= min_restaurants).select(
        "cuisine_description",
        "restaurants",
        "inspections",
        rounded_mean(F.col("_tenths"), F.col("inspections"), 1).alias("avg_score"),
        rounded_ratio(F.col("_a"), F.col("_abc"), 1).alias("pct_a"),
    )
    return out.orderBy(F.col("avg_score").desc(), F.col("cuisine_description").asc()).limit(limit)


# --------------------------------------------------------------- violations


TOP_CRITICAL_VIOLATIONS_SQL = """
WITH c AS (
    SELECT violation_code, min(violation_description) AS description, count(*) AS times_cited
    FROM published_violation WHERE is_critical GROUP BY violation_code
), t AS (SELECT sum(times_cited) AS total FROM c)
SELECT violation_code, description, CAST(times_cited AS BIGINT) AS times_cited,
       CAST((20000 * times_cited + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_critical
FROM c, t
ORDER BY times_cited DESC, violation_code
LIMIT 10
"""


def top_critical_violations(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The most cited critical violation codes with their share of all
    critical citations (taken before the limit)."""
    critical = _violations(spark, data_dir).where(F.col("is_critical").eqNullSafe(True))
    per_code = critical.groupBy("violation_code").agg(
        F.min("violation_description").alias("description"),
        F.count(F.lit(1)).cast("long").alias("times_cited"),
    )
    total = per_code.agg(F.sum("times_cited").alias("_total"))
    out = one_row_lookup(per_code, total).select(
        "violation_code",
        "description",
        "times_cited",
        rounded_ratio(F.col("times_cited"), F.col("_total"), 2).alias("pct_of_critical"),
    )
    return out.orderBy(F.col("times_cited").desc(), F.col("violation_code").asc()).limit(limit)


CRITICAL_SHARE_BY_CUISINE_SQL = """
WITH c AS (
    SELECT r.cuisine_description, count(*) AS violations,
           count(*) FILTER (WHERE v.is_critical) AS critical,
           count(DISTINCT v.camis) AS restaurants_cited
    FROM published_violation v JOIN published_restaurant r ON r.camis = v.camis
    WHERE r.cuisine_description IS NOT NULL
    GROUP BY r.cuisine_description
)
SELECT cuisine_description, CAST(violations AS BIGINT) AS violations, CAST(critical AS BIGINT) AS critical,
       CAST((2000 * critical + violations) // (2 * violations) AS DOUBLE) / 10 AS critical_pct,
       CAST(restaurants_cited AS BIGINT) AS restaurants_cited
FROM c
"""


def critical_share_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cited violations that are critical, per cuisine."""
    per_camis = _violations(spark, data_dir).groupBy("camis").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_critical").eqNullSafe(True)).alias("_crit")
    )
    cuisines = _restaurants(spark, data_dir).where(F.col("cuisine_description").isNotNull())
    c = per_camis.join(cuisines.select("camis", "cuisine_description"), "camis").groupBy("cuisine_description").agg(
        F.sum("_n").cast("long").alias("violations"),
        F.sum("_crit").cast("long").alias("critical"),
        F.count(F.lit(1)).cast("long").alias("restaurants_cited"),
    )
    return c.select(
        "cuisine_description",
        "violations",
        "critical",
        rounded_ratio(F.col("critical"), F.col("violations"), 1).alias("critical_pct"),
        "restaurants_cited",
    )


def _top_codes_per(spark: SparkSession, data_dir: str, attr: str, k: int) -> DataFrame:
    per_camis_code = _violations(spark, data_dir).groupBy("camis", "violation_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    dims = _restaurants(spark, data_dir).where(F.col(attr).isNotNull()).select("camis", attr)
    counts = per_camis_code.join(dims, "camis").groupBy(attr, "violation_code").agg(
        F.sum("_n").cast("long").alias("citations")
    )
    order = Window.partitionBy(attr).orderBy(F.col("citations").desc(), F.col("violation_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(attr, "violation_code", "citations", F.col("rank").cast("int"))


VIOLATION_CODES_BY_BOROUGH_SQL = """
SELECT boro, violation_code, citations, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT r.boro, v.violation_code, CAST(count(*) AS BIGINT) AS citations,
           row_number() OVER (PARTITION BY r.boro ORDER BY count(*) DESC, v.violation_code) AS rnk
    FROM published_violation v JOIN published_restaurant r ON r.camis = v.camis
    WHERE r.boro IS NOT NULL
    GROUP BY r.boro, v.violation_code
) WHERE rnk <= 5
"""


def violation_codes_by_borough(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most cited violation codes in each borough."""
    return _top_codes_per(spark, data_dir, "boro", k)


CUISINE_TOP_VIOLATIONS_SQL = """
SELECT cuisine_description, violation_code, citations, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT r.cuisine_description, v.violation_code, CAST(count(*) AS BIGINT) AS citations,
           row_number() OVER (PARTITION BY r.cuisine_description ORDER BY count(*) DESC, v.violation_code) AS rnk
    FROM published_violation v JOIN published_restaurant r ON r.camis = v.camis
    WHERE r.cuisine_description IS NOT NULL
    GROUP BY r.cuisine_description, v.violation_code
) WHERE rnk <= 3
"""


def cuisine_top_violations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most cited violation codes for each cuisine."""
    return _top_codes_per(spark, data_dir, "cuisine_description", k)


REPEAT_CRITICAL_OFFENDERS_SQL = """
WITH c AS (
    SELECT camis, count(*) AS critical_violations,
           count(DISTINCT (inspection_date, inspection_program, inspection_type)) AS critical_inspections
    FROM published_violation WHERE is_critical GROUP BY camis
    ORDER BY critical_violations DESC, camis LIMIT 100
)
SELECT c.camis, r.dba, r.boro, CAST(c.critical_violations AS BIGINT) AS critical_violations,
       CAST(c.critical_inspections AS BIGINT) AS critical_inspections
FROM c LEFT JOIN published_restaurant r ON r.camis = c.camis
"""


def repeat_critical_offenders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` restaurants with the most critical violations cited."""
    critical = _violations(spark, data_dir).where(F.col("is_critical").eqNullSafe(True))
    per_insp = critical.groupBy("camis", "inspection_date", "inspection_program", "inspection_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_camis = per_insp.groupBy("camis").agg(
        F.sum("_n").cast("long").alias("critical_violations"),
        F.count(F.lit(1)).cast("long").alias("critical_inspections"),
    )
    top = per_camis.orderBy(F.col("critical_violations").desc(), F.col("camis").asc()).limit(k)
    # ``top`` holds at most k rows: it is broadcast to pick the k names out
    # of the dimension, and those k names are broadcast back.
    names = _restaurants(spark, data_dir).select("camis", "dba", "boro")
    names = names.join(F.broadcast(top.select("camis")), "camis", "left_semi")
    return top.join(F.broadcast(names), "camis", "left").select(
        "camis", "dba", "boro", "critical_violations", "critical_inspections"
    )


# ---------------------------------------------------------------- by month


MONTHLY_INSPECTION_TREND_SQL = """
WITH m AS (
    SELECT strftime(i.inspection_date, '%Y-%m') AS month, r.boro,
           count(*) AS inspections, count(i.score) AS scored,
           sum(CAST(i.score * 10 AS BIGINT)) AS tenths,
           count(*) FILTER (WHERE i.grade IN ('A', 'B', 'C')) AS graded,
           count(*) FILTER (WHERE i.grade = 'A') AS a
    FROM published_inspection i LEFT JOIN published_restaurant r ON r.camis = i.camis
    WHERE i.inspection_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, boro, CAST(inspections AS BIGINT) AS inspections, CAST(scored AS BIGINT) AS scored,
       CASE WHEN scored > 0 THEN CAST((20 * tenths + scored) // (2 * scored) AS DOUBLE) / 100 END AS avg_score,
       CAST(graded AS BIGINT) AS graded,
       CASE WHEN graded > 0 THEN CAST((2000 * a + graded) // (2 * graded) AS DOUBLE) / 10 END AS pct_a
FROM m
"""


def monthly_inspection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inspections, mean score and share of A per borough."""
    rows = _inspections(spark, data_dir).where(F.col("inspection_date").isNotNull())
    month = F.date_format("inspection_date", "yyyy-MM").alias("month")
    per_camis = rows.groupBy("camis", month).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("score").alias("_scored"),
        F.sum(_score_tenths()).alias("_tenths"),
        F.count_if(F.col("grade").isin(LETTER_GRADES)).alias("_graded"),
        F.count_if(F.col("grade") == "A").alias("_a"),
    )
    boros = _restaurants(spark, data_dir).select("camis", "boro")
    m = per_camis.join(boros, "camis", "left").groupBy("month", "boro").agg(
        F.sum("_n").cast("long").alias("inspections"),
        F.sum("_scored").cast("long").alias("scored"),
        F.sum("_tenths").alias("_tenths"),
        F.sum("_graded").cast("long").alias("graded"),
        F.sum("_a").alias("_a"),
    )
    return m.select(
        "month",
        "boro",
        "inspections",
        "scored",
        rounded_mean(F.col("_tenths"), F.col("scored"), 2).alias("avg_score"),
        "graded",
        rounded_ratio(F.col("_a"), F.col("graded"), 1).alias("pct_a"),
    )


CLOSURES_BY_MONTH_SQL = """
SELECT strftime(i.inspection_date, '%Y-%m') AS month, r.boro,
       CAST(count(*) AS BIGINT) AS inspections,
       CAST(count(*) FILTER (WHERE i.is_closed) AS BIGINT) AS closures,
       CAST(count(DISTINCT i.camis) FILTER (WHERE i.is_closed) AS BIGINT) AS restaurants_closed
FROM published_inspection i LEFT JOIN published_restaurant r ON r.camis = i.camis
WHERE i.inspection_date IS NOT NULL
GROUP BY 1, 2
"""


def closures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closures ordered by inspectors per month and borough."""
    rows = _inspections(spark, data_dir).where(F.col("inspection_date").isNotNull())
    month = F.date_format("inspection_date", "yyyy-MM").alias("month")
    per_camis = rows.groupBy("camis", month).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_closed").eqNullSafe(True)).alias("_closed")
    )
    boros = _restaurants(spark, data_dir).select("camis", "boro")
    return per_camis.join(boros, "camis", "left").groupBy("month", "boro").agg(
        F.sum("_n").cast("long").alias("inspections"),
        F.sum("_closed").cast("long").alias("closures"),
        F.count_if(F.col("_closed") > 0).cast("long").alias("restaurants_closed"),
    )


# ------------------------------------------------------------------ others


UNINSPECTED_RESTAURANTS_SQL = """
SELECT r.camis, r.dba, r.boro, r.cuisine_description
FROM published_restaurant r
JOIN (
    SELECT camis FROM published_inspection GROUP BY camis
    HAVING bool_or(is_uninspected) AND NOT bool_or(inspection_date IS NOT NULL)
) u ON u.camis = r.camis
"""


def uninspected_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants marked never inspected and with no dated inspection."""
    flags = _inspections(spark, data_dir).groupBy("camis").agg(
        F.bool_or("is_uninspected").alias("_never"), F.bool_or(F.col("inspection_date").isNotNull()).alias("_dated")
    )
    ids = flags.where(F.col("_never") & ~F.col("_dated")).select("camis")
    return _restaurants(spark, data_dir).join(ids, "camis", "left_semi").select(
        "camis", "dba", "boro", "cuisine_description"
    )
