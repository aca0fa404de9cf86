"""Tables for dashboards and inspectors: scorecards, recurring violations, nearby pests, and the values the source sends.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platecheck.functions.rounding import rounded_ratio
from platecheck.functions.text import squish
from platecheck.operators import cleaning
from platecheck.operators.nearest import nearest_elsewhere
from platecheck.operators.ordering import asc_nulls_last_key
from platecheck.plans.feed_sql import squished_sql, stripped_sql
from platecheck.plans.history_jobs import all_pulls
from platecheck.schemas import LETTER_GRADES, LOAD_DATE, VALID_BOROS, VALID_FLAGS, VALID_GRADES
from platecheck.sinks.shared import own_folder, shared_work_dir
from platecheck.sources.tables import read_table

RESTAURANT_SCORECARD_SQL = """
WITH i AS (SELECT * FROM published_inspection WHERE inspection_date IS NOT NULL),
v AS (SELECT camis, violation_code FROM published_violation WHERE inspection_date IS NOT NULL AND is_critical),
graded AS (
    SELECT DISTINCT ON (camis) camis, grade FROM i WHERE grade IN ('A', 'B', 'C')
    ORDER BY camis, inspection_date DESC, inspection_program DESC NULLS FIRST, inspection_type DESC NULLS FIRST, inspection_id DESC
), scored AS (
    SELECT DISTINCT ON (camis) camis, score FROM i WHERE score IS NOT NULL
    ORDER BY camis, inspection_date DESC, inspection_program DESC NULLS FIRST, inspection_type DESC NULLS FIRST, inspection_id DESC
), totals AS (
    SELECT camis, count(*) AS inspections, max(inspection_date) AS last_inspection_date, avg(score) AS avg_score,
           count(*) FILTER (WHERE is_closed) AS closures
    FROM i GROUP BY camis
), cuisines AS (
    SELECT cuisine_description, avg(score) AS cuisine_avg_score FROM i JOIN published_restaurant USING (camis) GROUP BY ALL
), codes AS (
    SELECT DISTINCT ON (camis) camis, violation_code FROM (SELECT camis, violation_code, count(*) AS n FROM v GROUP BY ALL)
    ORDER BY camis, n DESC, violation_code
), critical AS (SELECT camis, count(*) AS n FROM v GROUP BY camis)
SELECT r.camis, r.dba, r.boro, r.cuisine_description, coalesce(t.inspections, 0) AS inspections, t.last_inspection_date,
       g.grade AS current_grade, s.score AS last_score, t.avg_score, c.cuisine_avg_score, coalesce(t.closures, 0) AS closures,
       coalesce(k.n, 0) AS critical_violations, o.violation_code AS top_critical_code
FROM published_restaurant r LEFT JOIN totals t USING (camis) LEFT JOIN graded g USING (camis) LEFT JOIN scored s USING (camis)
LEFT JOIN critical k USING (camis) LEFT JOIN codes o USING (camis) LEFT JOIN cuisines c ON c.cuisine_description = r.cuisine_description
"""


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per restaurant: current grade, scores against its cuisine, closures and critical violations.

    Inspections and violations without a date don't count.
    """
    latest = [k.alias(f"k{n}") for n, k in enumerate(asc_nulls_last_key("inspection_date", "inspection_program", "inspection_type", "inspection_id"))]
    pick = lambda condition, value: F.max(F.when(condition, F.struct(*latest, F.col(value)))).getField(value)
    inspections = read_table(spark, data_dir, "published_inspection").where("inspection_date IS NOT NULL").groupBy("camis").agg(
        F.count("*").alias("inspections"), F.max("inspection_date").alias("last_inspection_date"),
        pick(F.col("grade").isin(LETTER_GRADES), "grade").alias("current_grade"), pick(F.col("score").isNotNull(), "score").alias("last_score"),
        F.sum("score").alias("total"), F.count("score").alias("scored"), F.count_if("is_closed").alias("closures"),
    )
    critical = read_table(spark, data_dir, "published_violation").where("inspection_date IS NOT NULL AND is_critical")
    critical = critical.groupBy("camis", "violation_code").count().groupBy("camis").agg(
        F.sum("count").alias("critical_violations"), F.min(F.struct(-F.col("count"), "violation_code")).getField("violation_code").alias("top_critical_code")
    )
    restaurants = read_table(spark, data_dir, "published_restaurant").select("camis", "dba", "boro", "cuisine_description")
    cards = restaurants.join(inspections, "camis", "left").join(critical, "camis", "left")
    cuisines = restaurants.join(inspections, "camis").groupBy("cuisine_description").agg((F.sum("total").cast("double") / F.sum("scored")).alias("cuisine_avg_score"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return cards.join(cuisines, "cuisine_description", "left").select(
        "camis", "dba", "boro", "cuisine_description", zero("inspections"), "last_inspection_date", "current_grade", "last_score",
        (F.col("total").cast("double") / F.col("scored")).alias("avg_score"), "cuisine_avg_score", zero("closures"), zero("critical_violations"), "top_critical_code",
    )


VIOLATION_RECURRENCE_SQL = """
WITH cited AS (SELECT DISTINCT camis, inspection_program, inspection_date, violation_code FROM published_violation WHERE inspection_date IS NOT NULL),
visits AS (
    SELECT camis, inspection_program, inspection_date,
           lead(inspection_date) OVER (PARTITION BY camis, inspection_program ORDER BY inspection_date) AS next_date
    FROM (SELECT camis, inspection_program, inspection_date FROM cited UNION
          SELECT camis, inspection_program, inspection_date FROM published_inspection WHERE inspection_date IS NOT NULL)
), follow AS (
    SELECT c.violation_code, v.next_date, a.camis IS NOT NULL AS again
    FROM cited c JOIN visits v ON v.camis = c.camis AND v.inspection_program IS NOT DISTINCT FROM c.inspection_program
                              AND v.inspection_date = c.inspection_date
    LEFT JOIN cited a ON a.camis = c.camis AND a.inspection_program IS NOT DISTINCT FROM c.inspection_program
                     AND a.inspection_date = v.next_date AND a.violation_code = c.violation_code
), counts AS (
    SELECT violation_code, count(*) AS times_cited, count(next_date) AS with_next, count(*) FILTER (WHERE again) AS cited_again
    FROM follow GROUP BY violation_code
), names AS (SELECT violation_code, min(violation_description) AS violation_description FROM published_violation WHERE inspection_date IS NOT NULL GROUP BY ALL)
SELECT violation_code, violation_description, times_cited, with_next, cited_again,
       CASE WHEN with_next > 0 THEN CAST((2000 * cited_again + with_next) // (2 * with_next) AS DOUBLE) / 10 END AS pct_again
FROM counts JOIN names USING (violation_code)
"""


def violation_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a code cited at one visit is cited again at the restaurant's next visit of the same program.

    A visit is one date of a restaurant and program, with citations or without.
    """
    visit = ["camis", "inspection_program", "inspection_date"]
    cited = read_table(spark, data_dir, "published_violation").where("inspection_date IS NOT NULL")
    seen = read_table(spark, data_dir, "published_inspection").where("inspection_date IS NOT NULL")
    every = cited.select(*visit, "violation_code").union(seen.select(*visit, F.lit(None).cast("string")))
    # One row per visit first, so that a restaurant's window holds dates, not citations.
    visits = every.groupBy(*visit).agg(F.collect_set("violation_code").alias("codes"))
    following = F.lead("codes").over(Window.partitionBy("camis", "inspection_program").orderBy("inspection_date"))
    follow = visits.withColumn("next_codes", following).select("next_codes", F.explode("codes").alias("violation_code"))
    counts = follow.groupBy("violation_code").agg(
        F.count("*").alias("times_cited"), F.count("next_codes").alias("with_next"),
        F.count_if(F.array_contains("next_codes", F.col("violation_code"))).alias("cited_again"),
    )
    names = cited.groupBy("violation_code").agg(F.min("violation_description").alias("violation_description"))
    return counts.join(names, "violation_code").select(
        "violation_code", "violation_description", "times_cited", "with_next", "cited_again",
        rounded_ratio(F.col("cited_again"), F.col("with_next"), 1).alias("pct_again"),
    )


#: Columns with coded values.
WATCHED_COLS = ["boro", "cuisine_description", "action", "violation_code", "critical_flag", "grade", "inspection_type"]

SOURCE_VALUE_DRIFT_SQL = f"""
WITH pulls AS (SELECT load_date, {', '.join(WATCHED_COLS)} FROM inspection_feed UNION ALL SELECT load_date, {', '.join(WATCHED_COLS)} FROM archived_pulls),
sent AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {squished_sql(c)} AS value, load_date FROM pulls" for c in WATCHED_COLS)})
SELECT column_name, value, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(DISTINCT load_date) AS pulls, count(*) AS rows,
       CASE column_name WHEN 'boro' THEN value IN {tuple(VALID_BOROS)} WHEN 'critical_flag' THEN value IN {tuple(VALID_FLAGS)}
            WHEN 'grade' THEN upper({stripped_sql('value')}) IN {tuple(VALID_GRADES)} ELSE true END AS accepted
FROM sent WHERE value IS NOT NULL GROUP BY column_name, value
"""


def source_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values of all raw pulls: since when they are sent, how often, and whether cleaning keeps them.

    Values count without outer white space and with single inner spaces.
    """
    pulls = all_pulls(spark, data_dir).select(LOAD_DATE, *WATCHED_COLS)
    # Raw values are counted first: few are distinct, so white space is handled once for each.
    raw = pulls.unpivot([LOAD_DATE], WATCHED_COLS, "column_name", "raw").where("raw IS NOT NULL").groupBy(LOAD_DATE, "column_name", "raw").count()
    values = raw.select(LOAD_DATE, "column_name", squish("raw").alias("value"), "count").where("value IS NOT NULL")
    value = F.col("value")
    rules: dict[str, Column] = {"boro": cleaning.boro(value), "critical_flag": cleaning.critical_flag(value)[0], "grade": cleaning.grade(value)}
    accepted = F.lit(True)
    for name, cleaned in rules.items():
        accepted = F.when(F.col("column_name") == name, cleaned.isNotNull()).otherwise(accepted)
    per_pull = values.groupBy("column_name", "value", LOAD_DATE).agg(F.sum("count").alias("count"))
    return per_pull.groupBy("column_name", "value").agg(
        F.min(LOAD_DATE).alias("first_load_date"), F.max(LOAD_DATE).alias("last_load_date"),
        F.count("*").alias("pulls"), F.sum("count").alias("rows"),
    ).withColumn("accepted", accepted)


PEST_WORDS = ["mice", "roaches", "pests"]


def nearest_pest_case(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """For every restaurant on the map, the nearest other one cited for pests in the last ``days`` days of the data."""
    violations = read_table(spark, data_dir, "published_violation").select("camis", "inspection_date", "violation_description")
    newest = violations.agg(F.max("inspection_date")).first()[0]
    described = F.lower("violation_description")
    pests = F.lit(False)
    for word in PEST_WORDS:
        pests |= described.contains(word)
    cited = violations.where(pests & (F.datediff(F.lit(newest), "inspection_date") < days)).groupBy("camis").agg(F.max("inspection_date").alias("cited_on"))

    spot = ["latitude", "longitude"]
    restaurants = read_table(spark, data_dir, "published_restaurant").dropna(subset=spot).select("camis", *spot)
    # Written once, because every step of the search starts from these rows.  The
    # joins merge: tables that grow with the city don't pass through the driver.
    path = own_folder(f"{shared_work_dir(spark)}/pest-cases-{uuid.uuid4().hex}")
    restaurants.join(cited.hint("merge"), "camis", "left").write.parquet(path)
    placed = spark.read.parquet(path)
    cases = placed.where("cited_on IS NOT NULL")
    # The first two cases of a spot are enough: at most one of them is the restaurant itself.
    firsts = cases.withColumn("nth", F.row_number().over(Window.partitionBy(*spot).orderBy("camis"))).where("nth <= 2")
    here = firsts.groupBy(*spot).agg(F.array_sort(F.collect_list(F.struct("camis", "cited_on"))).alias("cases"))
    beside = placed.join(here.hint("merge"), spot, "left").withColumn("other", F.get(F.filter("cases", lambda c: c["camis"] != F.col("camis")), F.lit(0)))
    alone = beside.where("other IS NULL").select(*spot).distinct()
    away = nearest_elsewhere(alone, firsts.where("nth = 1").select(*spot, F.col("camis").alias("nearest_camis")), "nearest_camis")
    dates = cases.groupBy(F.col("camis").alias("nearest_camis")).agg(F.max("cited_on").alias("nearest_cited_on"))
    away = away.join(dates.hint("merge"), "nearest_camis")
    return beside.join(away.hint("merge"), spot, "left").select(
        "camis", F.col("cited_on").isNotNull().alias("has_case"), F.coalesce("other.camis", "nearest_camis").alias("nearest_camis"),
        F.when(F.col("other").isNotNull(), 0.0).otherwise(F.col("distance_m")).alias("distance_m"),
        F.coalesce("other.cited_on", F.when(F.col("other").isNull(), F.col("nearest_cited_on"))).alias("nearest_cited_on"),
    )
