"""The paged JSON API of the inspection feed.

A pull requests pages of records by ``offset`` / ``limit`` in source order.
Responses are kept as rows (request_offset, request_limit, requested_at,
http_status, body), one per attempt; a page may be retried after an error.

* :func:`page_audit` - attempts, final status and record count per offset.
* :func:`page_records` - the records of each offset's final successful
  response, as raw feed rows with ``_row_id = offset + position``.
* :func:`whole_records` - the same for a complete pull, with every key the
  records hold.
* :class:`PagedJsonDataSource` - a Spark Python data source that fetches
  pages in parallel, one input partition per page, through a pluggable
  fetch function.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from platecheck.schemas import RAW_TEXT_COLS, ROW_ID

LOCATION_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])


class IncompletePullError(RuntimeError):
    """A page of the pull was never answered successfully."""


def page_audit(pages: DataFrame) -> DataFrame:
    """One row per request offset: attempts, the status and record count of
    the latest attempt, first and last request times, and whether it was
    retried."""
    records = F.when(F.col("http_status") == 200, F.json_array_length("body")).cast("long")
    latest = F.max_by(F.struct(F.col("http_status").alias("s"), records.alias("n")), F.col("requested_at"))
    g = pages.groupBy("request_offset").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        latest.alias("_last"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return g.select(
        "request_offset",
        "attempts",
        F.col("_last.s").alias("final_status"),
        F.col("_last.n").alias("records"),
        "first_requested_at",
        "last_requested_at",
        (F.col("attempts") > 1).alias("retried"),
    )


def page_records(pages: DataFrame, extra_keys: bool = False) -> DataFrame:
    """Records of each offset's latest response when it succeeded.

    Every record becomes one row of raw text columns; a key missing from a
    record is NULL, ``location`` is parsed as a point, and
    ``_row_id = request_offset + position in the page``.  With
    ``extra_keys`` the whole record is also kept as a map, so keys outside
    the known columns are not lost.
    """
    final = pages.groupBy("request_offset").agg(
        F.max_by(F.struct("http_status", "body"), F.col("requested_at")).alias("_last")
    )
    ok = final.where(F.col("_last.http_status") == 200)
    as_maps = F.from_json(F.col("_last.body"), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    exploded = ok.select("request_offset", F.posexplode(as_maps).alias("_pos", "_rec"))
    cols = [
        (F.col("request_offset") + F.col("_pos")).cast("long").alias(ROW_ID),
        *[F.col("_rec").getItem(c).alias(c) for c in RAW_TEXT_COLS],
        F.from_json(F.col("_rec").getItem("location"), LOCATION_TYPE).alias("location"),
    ]
    if extra_keys:
        cols.append(F.col("_rec").alias("record"))
    return exploded.select(*cols)


def whole_records(pages: DataFrame) -> DataFrame:
    """Every record of the pull with the union of the records' keys as columns.

    Raises :class:`IncompletePullError` when an offset's latest response
    failed.  The known columns are always there and ``location`` is a point.
    Other keys are text, or variants where any record nests a value in them;
    a key missing from a record is NULL.  Only the key names, as many as the
    source has fields, come to the driver.
    """
    failed = page_audit(pages).where("final_status is null or final_status <> 200")
    if open_offsets := [r.request_offset for r in failed.select("request_offset").orderBy("request_offset").limit(10).collect()]:
        raise IncompletePullError(f"the latest responses failed at offsets {open_offsets} (the first ten are listed)")
    records = page_records(pages, extra_keys=True)
    nested = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).rlike("^(OBJECT|ARRAY)"), F.lit(False))
    keys = (
        records.select(F.explode("record")).where(~F.col("key").isin([*RAW_TEXT_COLS, "location"]))
        .groupBy("key").agg(F.bool_or(nested).alias("nested")).orderBy("key").collect()
    )
    value = {k.key: F.col("record").getItem(k.key) for k in keys}
    extra = [
        (F.coalesce(F.try_parse_json(value[k.key]), value[k.key].cast("variant")) if k.nested else value[k.key]).alias(k.key)
        for k in keys
    ]
    return records.select(*[c for c in records.columns if c != "record"], *extra)


class _Page(InputPartition):
    """One page; with ``onward``, also those after it until a short one."""

    def __init__(self, offset: int, limit: int, onward: bool):
        self.offset = offset
        self.limit = limit
        self.onward = onward


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = options
        self.schema = schema

    def partitions(self):
        limit = int(self.options.get("pageSize", "1000"))
        total = int(self.options["totalRecords"])
        # The count is only a plan: the last partition reads on to the source's true end.
        offsets = range(0, max(total, 1), limit)
        return [_Page(o, limit, o == offsets[-1]) for o in offsets]

    def read(self, partition: _Page) -> Iterator[tuple]:
        fetch = resolve_function(self.options["fetcher"])
        names = [f.name for f in self.schema.fields if f.name != ROW_ID]
        offset = partition.offset
        while True:
            records = fetch(offset, partition.limit, self.options)
            for pos, rec in enumerate(records):
                yield (offset + pos, *[_as_text(rec.get(n)) for n in names])
            offset += partition.limit
            if not partition.onward or len(records) < partition.limit:
                break


def _as_text(v) -> str | None:
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def resolve_function(path: str) -> Callable:
    """The function at a dotted path."""
    module, _, name = path.rpartition(".")
    return getattr(__import__(module, fromlist=[name]), name)


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")``: one partition per page.

    Options: ``fetcher`` (dotted path of a function ``(offset, limit,
    options) -> list[dict]`` that performs one request and raises on an
    error status), ``pageSize`` and ``totalRecords`` (a record count
    taken up front so pages can be planned in parallel; records added since
    are read too).  Every value is
    read as text; nested values are kept as JSON text.  Tokens belong in
    the fetcher's environment, not in options, so they are never logged.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return ", ".join([f"{ROW_ID} bigint"] + [f"`{c}` string" for c in RAW_TEXT_COLS] + ["location string"])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _PagedReader(self.options, schema)
