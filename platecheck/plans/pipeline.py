"""The refresh pipeline's stages as lazily composed DataFrames.

``PullRows`` holds one raw pull and derives each later stage from it on
demand: structured, deduplicated, cleaned, routed, kept and rejected rows,
and the four warehouse tables.  Nothing runs until an action; Catalyst
prunes whatever a job does not select.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators import cleaning, model, quarantine, structure
from platecheck.operators.sequence import value_bounds
from platecheck.schemas import LOAD_DATE, ROW_ID
from platecheck.sources.snapshots import latest_pull, named_pull, read_feed


@dataclass
class PullRows:
    """One raw pull of the feed and the stages derived from it.

    Several pulls can be handled in one plan when ``within`` names the column
    that tells them apart; the rows of each are then cleaned and routed as if
    it were alone.

    A job that needs few raw columns names them in ``columns``.  Copies are
    still told by all columns, but the others are NULL from then on.
    """

    raw: DataFrame
    load_date: str | None
    bounds: tuple[int, ...] | None = field(default=None, repr=False)
    within: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    @classmethod
    def latest(cls, spark: SparkSession, data_dir: str) -> "PullRows":
        """The newest pull.  Its date comes first, from ``load_date`` alone,
        so that everything else reads only that pull."""
        return cls(*latest_pull(read_feed(spark, data_dir)))

    @classmethod
    def named(cls, spark: SparkSession, data_dir: str, load_date: str) -> "PullRows":
        return cls(named_pull(read_feed(spark, data_dir), load_date), load_date)

    @cached_property
    def structured(self) -> DataFrame:
        """Names normalised, nested columns dropped, every row kept."""
        return structure.structure(self.raw)

    @cached_property
    def deduplicated(self) -> DataFrame:
        """One row per group of exact copies, with ``copies``."""
        if not self.columns:
            return structure.dedup_exact_rows(self.structured, ROW_ID)
        rows = structure.dedup_exact_rows(self.structured, ROW_ID, keep=[*self.columns, LOAD_DATE])
        return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in self.structured.schema if f.name not in rows.columns})

    @cached_property
    def cleaned(self) -> DataFrame:
        """Deduplicated rows after every cleaning rule (before quarantine).

        Backfill donors come from the raw pull (same first values, four
        columns read) so the wide deduplication runs once.
        """
        return cleaning.clean_rows(self.deduplicated, donor_rows=self.structured, within=self.within)

    @cached_property
    def routed(self) -> DataFrame:
        """Cleaned rows with ``reject_reason`` (NULL means kept)."""
        return quarantine.route(self.cleaned)

    @cached_property
    def audited(self) -> DataFrame:
        """``routed`` with ``changes``, what cleaning nulled in each row."""
        return quarantine.route(cleaning.clean_rows(self.deduplicated, donor_rows=self.structured, changes=True, within=self.within))

    @property
    def kept(self) -> DataFrame:
        return quarantine.kept(self.routed)

    @property
    def rejected(self) -> DataFrame:
        return quarantine.rejected(self.routed)

    @cached_property
    def row_id_bounds(self) -> tuple[int, ...] | None:
        """Values that cut the pull's ``_row_id`` into even ranges, read from that
        column alone unless already known."""
        return self.bounds if self.bounds is not None else value_bounds(self.raw.select(ROW_ID), ROW_ID)

    def dim_restaurant(self, kept_rows: DataFrame | None = None) -> DataFrame:
        return model.build_dim_restaurant(self.kept if kept_rows is None else kept_rows, self.within)

    def fct_inspection(self, kept_rows: DataFrame | None = None) -> DataFrame:
        return model.build_fct_inspection(self.kept if kept_rows is None else kept_rows, self.row_id_bounds)

    def fct_violation(self, kept_rows: DataFrame | None = None) -> DataFrame:
        return model.build_fct_violation(self.kept if kept_rows is None else kept_rows, self.row_id_bounds)

    def quarantine(self, rejected_rows: DataFrame | None = None) -> DataFrame:
        rows = self.rejected if rejected_rows is None else rejected_rows
        return quarantine.quarantine_records(rows, self.row_id_bounds)
