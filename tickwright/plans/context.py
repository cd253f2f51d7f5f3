"""Shared lazy DataFrames of one landed folder.

Jobs built from the same folder reuse these plans; when a plan appears
twice in one query, Spark's exchange reuse runs the shared part once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import adjust, bars, documents, splits
from tickwright.schemas import FACT_COLUMNS
from tickwright.session import apply_job_conf, materialize
from tickwright.sources.tables import Landed


class QuoteBook:
    """Lazy views over one folder of landed tables.

    ``as_of`` limits documents to run dates at most that day (a literal
    date string or Column); ``known_by`` additionally limits documents and
    split records to what had landed before the end of that day. ``reuse``
    says the job reads the fact table more than once, so it is checkpointed
    after its first computation; a job that reads it once leaves it lazy.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None,
                 known_by: str | None = None, reuse: bool = True):
        apply_job_conf(spark)
        self.spark = spark
        self.landed = Landed(spark, root)
        self._as_of = as_of
        self._known_by = known_by
        self._reuse = reuse

    # ---- landed inputs -------------------------------------------------
    @cached_property
    def docs(self) -> DataFrame:
        d = self.landed.quote_docs()
        if self._as_of is not None:
            d = d.where(F.col("run_date") <= F.lit(self._as_of).cast("date"))
        if self._known_by is not None:
            from tickwright.functions.dates import start_of_utc_day_after
            d = d.where(F.col("fetched_at") < start_of_utc_day_after(
                F.lit(self._known_by).cast("date")))
        return d

    @cached_property
    def split_events(self) -> DataFrame:
        e = self.landed.split_events()
        if self._known_by is not None:
            from tickwright.functions.dates import start_of_utc_day_after
            e = e.where(F.col("recorded_at") < start_of_utc_day_after(
                F.lit(self._known_by).cast("date")))
        return e

    def as_of(self) -> Column:
        """The return anchor: the given day, else the greatest run date landed."""
        if self._as_of is not None:
            return F.lit(self._as_of).cast("date")
        return self.landed.quote_docs().agg(F.max("run_date")).scalar()

    # ---- documents and bars --------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return documents.parse_documents(documents.spread_for_parse(self.docs))

    @cached_property
    def parsed_once(self) -> DataFrame:
        """Parsed documents without repeated landings, for jobs that return rows per document."""
        return documents.parse_documents(documents.spread_for_parse(documents.first_landings(self.docs)))

    @cached_property
    def bars(self) -> DataFrame:
        """Extracted bars, repeated landings not yet removed."""
        return bars.extract_bars(self.parsed)

    @cached_property
    def fact_full(self) -> DataFrame:
        """The fact table, computed once and checkpointed.

        Adjusted prices, first dates, the latest date and the returns all
        read it; without the checkpoint each of them would parse every
        document again.
        """
        fact = bars.latest_bars(self.bars)
        return materialize(fact) if self._reuse else fact

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_full.select(*FACT_COLUMNS)

    # ---- splits and adjusted prices --------------------------------------
    @cached_property
    def splits(self) -> DataFrame:
        return splits.clean_splits(self.split_events)

    @cached_property
    def first_dates(self) -> DataFrame:
        return splits.first_bar_dates(self.fact)

    def ranges(self, drop_single_day: bool = True, factor_scale: int | None = None):
        return splits.split_ranges(self.splits, self.first_dates, drop_single_day, factor_scale)

    @cached_property
    def adjusted(self) -> DataFrame:
        return adjust.adjust_closes(self.fact, self.ranges())
