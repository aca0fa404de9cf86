"""A live pull of the paged inspection API, as whole responses.

``spark.read.format("api_responses")`` requests the pages in parallel, one
input partition per page, and returns every response as a row: the columns
that :mod:`platecheck.sources.paged_api` reads.  Nothing of a record is lost,
whatever its keys, and a page that failed and was asked again has a row for
each attempt.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from platecheck.sources.paged_api import resolve_function

#: Header of the API's application token.
TOKEN_HEADER = "X-App-Token"


class SourceCountError(RuntimeError):
    """The source did not say how many records it has."""


def http_get(url: str, headers: dict[str, str], timeout: float) -> tuple[int | None, str | None]:
    """Status and body of one request; without a status when no answer came in time."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except OSError:
        return None, None


class _Page(InputPartition):
    """One page; with ``onward``, also those after it until the source ends."""

    def __init__(self, offset: int, onward: bool):
        self.offset = offset
        self.onward = onward


class _ResponseReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.request: Callable = resolve_function(options.get("request", f"{__name__}.http_get"))
        self.size = int(options.get("pagesize", "1000"))
        self.attempts = int(options.get("attempts", "4"))
        self.pause = float(options.get("pause", "2"))
        self.timeout = float(options.get("timeout", "40"))
        # Read here, where the job starts, so that workers need no token of their own and options show none.
        token = os.environ.get(options.get("tokenvariable", "APP_TOKEN"))
        self.headers = {TOKEN_HEADER: token} if token else {}

    def _attempts(self, query: dict[str, object]) -> Iterator[tuple[dt.datetime, int | None, str | None]]:
        """The responses to a query until one succeeds, with growing pauses."""
        for k in range(self.attempts):
            if k:
                time.sleep(self.pause * 2 ** (k - 1))
            asked = dt.datetime.now(dt.timezone.utc)
            status, body = self.request(f"{self.url}?{urllib.parse.urlencode(query)}", self.headers, self.timeout)
            yield asked, status, body
            if status == 200:
                return

    def partitions(self) -> list[_Page]:
        *_, (_, status, body) = self._attempts({"$select": "count(*) as records"})
        if status != 200:
            raise SourceCountError(f"{self.url} answered {status} when asked for its number of records")
        # The count is only a plan: the last partition reads on to the source's true end.
        offsets = range(0, max(int(json.loads(body)[0]["records"]), 1), self.size)
        return [_Page(offset, offset == offsets[-1]) for offset in offsets]

    def read(self, partition: _Page) -> Iterator[tuple]:
        offset, onward = partition.offset, True
        while onward:
            # The order keeps pages apart while records are added.
            for asked, status, body in self._attempts({"$offset": offset, "$limit": self.size, "$order": ":id"}):
                yield offset, self.size, asked, status, body
            onward = partition.onward and status == 200 and len(json.loads(body)) >= self.size
            offset += self.size


class ApiResponseSource(DataSource):
    """``spark.read.format("api_responses")``: one row per response.

    Options: ``url``; ``pageSize`` (default 1000); ``timeout`` in seconds (40);
    ``attempts`` per page (4) and the first ``pause`` between them (2 s, then
    doubled); ``tokenVariable``, the environment variable with the application
    token (``APP_TOKEN``), set where the job starts and before Spark does; ``request``,
    the dotted path of a function like :func:`http_get`.
    """

    @classmethod
    def name(cls) -> str:
        return "api_responses"

    def schema(self) -> str:
        return "request_offset bigint, request_limit int, requested_at timestamp, http_status int, body string"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _ResponseReader({k.lower(): v for k, v in self.options.items()})


def fetch_responses(spark: SparkSession, url: str, path: str, **options: str) -> DataFrame:
    """Pull all pages once, store the responses at ``path`` and read them back.

    Every later step reads the stored responses; reading the source itself
    again would ask for all pages again.
    """
    spark.dataSource.register(ApiResponseSource)
    spark.read.format("api_responses").options(url=url, **options).load().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
