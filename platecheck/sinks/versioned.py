"""A warehouse of Parquet tables published as atomic versions.

Layout under ``root``::

    version=<id>/<table>/part-*.parquet    tables of one version
    _commits/<number>.json                 one commit record per published version

A version becomes visible only when its commit record exists, and the record
appears whole or not at all.  Readers resolve the newest committed version
once and read every table from it, so they never mix versions, and a run that
fails before committing leaves the previous version as the one readers see.

Commit numbers ascend without gaps, and no record is ever replaced.  So of two
writers that want the same number one fails.  A writer that changes an earlier
version names it (``built_from``) and can commit only while that is the
newest; a writer that replaces everything takes the next free number.

Superseded versions can be removed; see :meth:`VersionedWarehouse.expire`.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platecheck.sinks.shared import own_folder, path_exists, put_if_absent, remove_own_folder

COMMIT_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("counters", T.MapType(T.StringType(), T.LongType())),
])


class CommitConflictError(RuntimeError):
    """Another version was committed since the one that this one was built from."""


def version_states(records: DataFrame, as_of: dt.datetime | None = None, grace_days: float = 7) -> DataFrame:
    """Which versions are still needed, from their stores' commit records.

    ``records`` has ``store_id``, ``version``, ``status`` and ``recorded_at``;
    repeats and order don't matter.  A version with a record ``committed`` is
    ``current`` if no greater one of its store is, else ``superseded`` and last
    needed when its successor was committed.  Others are ``uncommitted`` and
    last needed at their latest record.  ``expired`` ones were last needed more
    than ``grace_days`` before ``as_of`` (default: the latest record of all);
    until then, readers and writers may still use them.
    """
    if as_of is None:
        as_of = records.agg(F.max("recorded_at")).first()[0]
    versions = records.groupBy("store_id", "version").agg(
        F.min(F.when(F.col("status") == "committed", F.col("recorded_at"))).alias("committed_at"), F.max("recorded_at").alias("latest")
    )
    later = Window.partitionBy("store_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    followed = versions.withColumn("replaced_at", F.first("committed_at", ignorenulls=True).over(later))
    committed = F.col("committed_at").isNotNull()
    last_needed = F.when(~committed, F.col("latest")).otherwise(F.col("replaced_at"))
    grace = F.lit(dt.timedelta(days=grace_days))
    return followed.select(
        "store_id", "version",
        F.when(~committed, "uncommitted").when(F.col("replaced_at").isNull(), "current").otherwise("superseded").alias("state"),
        last_needed.alias("last_needed_at"),
        F.coalesce(last_needed < F.lit(as_of).cast("timestamp") - grace, F.lit(False)).alias("expired"),
    )


def default_root(spark: SparkSession, name: str = "inspection_warehouse") -> str:
    """``platecheck.warehouse.dir`` if set, else a folder of the session's
    ``spark.sql.warehouse.dir`` (shared storage on a cluster)."""
    configured = spark.conf.get("platecheck.warehouse.dir", None)
    if configured:
        return configured
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def new_version_id(run_ts: dt.datetime, label: str = "") -> str:
    stamp = run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    suffix = f"_{label}" if label else ""
    return f"{stamp}{suffix}_{uuid.uuid4().hex[:8]}"


class VersionedWarehouse:
    """Write, verify, commit and read versions of a set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: str) -> str:
        return f"{self.root}/version={version}"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.version_path(version)}/{name}"

    def commits(self) -> DataFrame:
        """Commit records of every published version (empty when none)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def newest(self) -> tuple[int, str | None]:
        """Number and id of the newest committed version; 0 and None when there is none."""
        row = self.commits().agg(F.max(F.struct("number", "version")).alias("newest")).first()["newest"]
        return (row["number"], row["version"]) if row else (0, None)

    def latest_version(self) -> str | None:
        return self.newest()[1]

    def counters(self, version: str) -> dict[str, int]:
        """What the run that built ``version`` counted."""
        row = self.commits().where(F.col("version") == version).select("counters").first()
        return dict(row["counters"] or {}) if row else {}

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """One table of a committed version (the newest by default)."""
        version = version or self.latest_version()
        if version is None:
            raise LookupError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.table_path(version, name))

    def write_table(self, version: str, name: str, df: DataFrame) -> int:
        """Write one table of an uncommitted version; returns the rows sent,
        counted by the write job itself."""
        own_folder(self.version_path(version))
        sent = Observation(f"sent_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(sent, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            self.table_path(version, name)
        )
        return int(sent.get["rows"])

    def stored_counts(self, version: str, names: list[str]) -> dict[str, int]:
        """Row counts read back from storage (one small job per table, run
        together)."""
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            futures = {n: pool.submit(lambda n=n: self.spark.read.parquet(self.table_path(version, n)).count())
                       for n in names}
            return {n: f.result() for n, f in futures.items()}

    def commit(self, version: str, counts: dict[str, int], committed_at: dt.datetime,
               built_from: str | None = None, counters: dict[str, int] | None = None) -> None:
        """Make ``version`` visible by writing its commit record.

        With ``built_from``, the version must still be the newest (``""``: the
        store must still be empty), else :class:`CommitConflictError` is raised
        and nothing changes.
        """
        while True:
            number, newest = self.newest()
            if built_from is not None and built_from != (newest or ""):
                raise CommitConflictError(f"{version} was built from {built_from or 'an empty store'}, but {newest} is the newest by now")
            rows = [
                {"number": number + 1, "version": version, "committed_at": committed_at.isoformat(), "table_name": name,
                 "row_count": int(n), "counters": counters or {}}
                for name, n in counts.items()
            ]
            text = "".join(json.dumps(row) + "\n" for row in rows)
            if put_if_absent(self.spark, f"{self.root}/_commits/{number + 1:012d}.json", text, f"{self.root}/_drafts/{version}.json"):
                return
            # Another writer took this number just now.

    def expire(self, as_of: dt.datetime | None = None, grace_days: float = 7, keep: int = 1) -> DataFrame:
        """Remove versions that were superseded more than ``grace_days`` before ``as_of`` (default: now).

        The ``keep`` newest versions always stay.  Only folders that this
        process wrote are removed; expired versions of earlier runs are
        reported for the storage's own clean-up.  A stopped call can be
        repeated.  Returns ``version``, ``state``, ``last_needed_at``,
        ``expired`` and ``removed`` of all versions with a commit record.
        """
        commits = self.commits().select("number", "version", F.col("committed_at").alias("recorded_at")).distinct()
        names = {r["number"]: r["version"] for r in commits.collect()}
        records = commits.select(F.lit(self.root).alias("store_id"), F.col("number").alias("version"), F.lit("committed").alias("status"), "recorded_at")
        states = version_states(records, as_of or dt.datetime.now(dt.timezone.utc), grace_days).collect()
        rows = []
        for r in sorted(states, key=lambda r: r["version"]):
            expired = r["expired"] and r["version"] <= max(names) - keep
            path = self.version_path(names[r["version"]])
            removed = expired and (remove_own_folder(self.spark, path) or not path_exists(self.spark, path))
            rows.append((names[r["version"]], r["state"], r["last_needed_at"], expired, removed))
        return self.spark.createDataFrame(rows, "version string, state string, last_needed_at timestamp, expired boolean, removed boolean")
