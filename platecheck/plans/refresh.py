"""The scheduled refresh: one raw pull to a validated, atomically published
star schema.

Steps, each a Spark job:

1. Read only the pull's partition (literal ``load_date`` filter).
2. Normalise, drop nested columns, deduplicate exactly, clean, backfill and
   route rows; the routed rows are written once into the session's shared
   checkpoint folder (``spark.checkpoint.dir``), which cuts the lineage (a
   lost executor recomputes from that file, not from the raw pull) and feeds
   all four builders.
3. Gate: every raw row (counted independently) must be kept, quarantined or
   a duplicate.
4. Build the four tables, stamp them with one load time and cast them to the
   warehouse types (ANSI casts make an overflow fail the load), write them
   into the uncommitted version.
5. Gate on the written tables: grain, referential integrity and column
   constraints; verify stored row counts against the rows the writes sent.
6. Commit: the version becomes visible.  Any failure before this leaves the
   previous version as the published one.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.operators import model, quality
from platecheck.operators.quality import GateError, require_ok
from platecheck.operators.quarantine import quarantine_records
from platecheck.plans.pipeline import PullRows
from platecheck.schemas import INSPECTION_KEY, LENGTH_LIMITS, NOT_NULL, VALID_FLAGS, VALID_GRADES, WAREHOUSE_TABLES
from platecheck.sinks.shared import own_folder, remove_own_folder, shared_work_dir
from platecheck.sinks.versioned import VersionedWarehouse, default_root, new_version_id

PUBLISH_ORDER = ["dim_restaurant", "fct_inspection", "fct_violation", "quarantine"]

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str, version: str):
    start = time.perf_counter()
    yield
    log.info("refresh %s: %s took %.2fs", version, name, time.perf_counter() - start)


@contextmanager
def short_methods(spark: SparkSession):
    """Have Spark split up generated code that the JVM would not compile.

    HotSpot interprets methods of more than 8000 bytes, row by row.  Cleaning
    all columns of a pull makes longer ones.  A limit of the session's own stays.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.unset(limit)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the warehouse types in the warehouse's column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stamp(df: DataFrame, name: str, run_ts: dt.datetime) -> DataFrame:
    """Add the load time: UTC wall time for the model, an instant for the quarantine."""
    if name == "quarantine":
        return df.withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))
    naive = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return df.withColumn("loaded_at", F.lit(naive).cast("timestamp_ntz"))


def inspection_gates(table: DataFrame) -> DataFrame:
    """Grain and column constraints of an inspection table, as (check, violations, ok) rows."""
    name = "fct_inspection"
    grain = quality.grain_report(table, name, INSPECTION_KEY).select(
        F.lit("grain").alias("check"), F.col("excess_rows").alias("violations"), "ok"
    )
    checks = {
        **quality.not_null_checks(NOT_NULL[name]),
        **quality.length_checks(LENGTH_LIMITS[name]),
        "score_non_negative": F.coalesce(F.col("score") < 0, F.lit(False)),
        "grade_valid": quality.domain_violation("grade", VALID_GRADES),
    }
    constraints = quality.constraint_report(table, name, checks)
    return grain.unionByName(constraints.select(F.col("constraint_name").alias("check"), "violations", "ok"))


def warehouse_gates(tables: dict[str, DataFrame]) -> DataFrame:
    """Grain, referential and column-constraint checks over built tables,
    as (check, violations, ok) rows."""
    dim, insp, viol, quar = (tables[n] for n in PUBLISH_ORDER)
    grain = quality.grain_report(dim, "dim_restaurant", ["camis"]).unionByName(
        quality.grain_report(insp, "fct_inspection", INSPECTION_KEY)
    )
    grain = grain.select(F.concat_ws(".", "table_name", F.lit("grain")).alias("check"),
                         F.col("excess_rows").alias("violations"), "ok")
    refs = quality.orphan_report(insp, "fct_inspection", dim).unionByName(
        quality.orphan_report(viol, "fct_violation", dim)
    )
    refs = refs.select(F.concat_ws(".", "table_name", F.lit("references_dim_restaurant")).alias("check"),
                       F.col("orphan_rows").alias("violations"), "ok")
    extra = {
        "fct_inspection": {
            "score_non_negative": F.coalesce(F.col("score") < 0, F.lit(False)),
            "grade_valid": quality.domain_violation("grade", VALID_GRADES),
        },
        "fct_violation": {"critical_flag_valid": quality.domain_violation("critical_flag", VALID_FLAGS)},
    }
    constraints = None
    for name in PUBLISH_ORDER:
        checks = {
            **quality.not_null_checks(NOT_NULL[name]),
            **quality.length_checks(LENGTH_LIMITS[name]),
            **extra.get(name, {}),
        }
        part = quality.constraint_report(tables[name], name, checks)
        constraints = part if constraints is None else constraints.unionByName(part)
    constraints = constraints.select(
        F.concat_ws(".", "table_name", "constraint_name").alias("check"), "violations", "ok"
    )
    return grain.unionByName(refs).unionByName(constraints)


def stage_folder(spark: SparkSession, version: str) -> str:
    """Where the refresh of ``version`` keeps its intermediate tables until it is published."""
    return f"{shared_work_dir(spark)}/refresh/{version}"


def stage_routed(spark: SparkSession, pull_rows: PullRows, version: str) -> tuple[DataFrame, dict[str, int]]:
    """The pull's routed rows, written once, and what cleaning and routing did to them.

    The counters come from the pass that reconciles the rows.  Raises when the
    raw rows, counted on their own, don't all reappear.
    """
    staged_path = f"{own_folder(stage_folder(spark, version))}/routed"
    with _step("stage routed rows", version), short_methods(spark):
        pull_rows.audited.write.mode("errorifexists").parquet(staged_path)
    routed = spark.read.parquet(staged_path)

    with _step("reconcile", version):
        raw_rows = pull_rows.raw.count()
        counters = routed.agg(*[c.alias(name) for name, c in quality.run_counters().items()]).first().asDict()
    log.info("refresh %s: %s", version, counters)
    copies = counters["raw_rows"]
    if copies != raw_rows:
        surplus = copies - raw_rows
        raise GateError(
            f"version {version} of pull {pull_rows.load_date} was not published: "
            f"{abs(surplus)} rows {'too many' if surplus > 0 else 'missing'} after routing"
        )
    return routed, counters


def build_tables(routed: DataFrame, bounds: tuple[int, ...] | None, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The four warehouse tables of staged routed rows, stamped and in warehouse types."""
    kept = routed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = routed.where(F.col("reject_reason").isNotNull())
    built = {
        "dim_restaurant": model.build_dim_restaurant(kept),
        "fct_inspection": model.build_fct_inspection(kept, bounds),
        "fct_violation": model.build_fct_violation(kept, bounds),
        "quarantine": quarantine_records(rejected, bounds),
    }
    return {name: conform(stamp(built[name], name, run_ts), WAREHOUSE_TABLES[name]) for name in PUBLISH_ORDER}


def publish_tables(store: VersionedWarehouse, version: str, tables: dict[str, DataFrame],
                   stored_names: dict[str, str] | None = None, built_from: str | None = None,
                   counters: dict[str, int] | None = None) -> dict[str, int]:
    """Write the tables, check them as stored and commit them as one version.

    ``built_from`` guards the commit against other writers and ``counters`` go
    into its record; see :meth:`VersionedWarehouse.commit`.

    ``tables`` has the names of ``PUBLISH_ORDER``; ``stored_names`` may give
    some another name in the store.  Returns the stored rows by table.  Any
    failure leaves the version before as the published one.
    """
    place = {name: (stored_names or {}).get(name, name) for name in PUBLISH_ORDER}
    # The four writes are independent jobs; submitting them together lets
    # the scheduler fill the cluster instead of running them one by one.
    with _step("write tables", version), ThreadPoolExecutor(max_workers=len(PUBLISH_ORDER)) as pool:
        futures = {place[name]: pool.submit(store.write_table, version, place[name], tables[name]) for name in PUBLISH_ORDER}
        sent = {name: f.result() for name, f in futures.items()}

    written = {name: store.read(place[name], version) for name in PUBLISH_ORDER}
    with _step("gates", version):
        require_ok(store.spark, warehouse_gates(written), "warehouse gates")

    with _step("verify", version):
        stored = store.stored_counts(version, list(sent))
    if stored != sent:
        raise GateError(f"stored row counts {stored} differ from rows sent {sent}")

    with _step("commit", version):
        store.commit(version, stored, dt.datetime.now(dt.timezone.utc), built_from, counters)
    return {name: stored[place[name]] for name in PUBLISH_ORDER}


def publish_pull(
    spark: SparkSession,
    pull_rows: PullRows,
    root: str | None = None,
    run_ts: dt.datetime | None = None,
    built_from: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Refresh the warehouse at ``root`` from one pull; returns
    (table_name, row_count) of the committed version.

    The version's id holds ``label``, by default the pull's date.  What the run
    counted is stored with the commit.  Intermediate tables are removed once
    the version is published.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    store = VersionedWarehouse(spark, root or default_root(spark))
    version = new_version_id(run_ts, label or pull_rows.load_date)
    routed, counters = stage_routed(spark, pull_rows, version)
    stored = publish_tables(
        store, version, build_tables(routed, pull_rows.row_id_bounds, run_ts), built_from=built_from, counters=counters
    )
    remove_own_folder(spark, stage_folder(spark, version))
    return spark.createDataFrame(list(stored.items()), "table_name string, row_count bigint")


def daily_warehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse from the newest pull of ``data_dir``."""
    return publish_pull(spark, PullRows.latest(spark, data_dir), root)


def replay_snapshot(
    spark: SparkSession, data_dir: str, load_date: str = "2026-08-31", root: str | None = None
) -> DataFrame:
    """Rebuild and republish the warehouse from the pull of ``load_date``;
    fails when that pull has no rows."""
    return publish_pull(spark, PullRows.named(spark, data_dir, load_date), root)
