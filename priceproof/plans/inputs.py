"""Input tables of a data directory and the derived views shared across jobs."""

import copy
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceproof.functions.dates import utc_day, within_utc_days
from priceproof.operators import catalog, listings, replies, worklist
from priceproof.operators.relational import collect_distinct_days
from priceproof.sources.output import filter_accepted
from priceproof.sources.tables import read_table, repartition_if_small


class Inputs:
    """Lazy views of the input tables. A table is read only when a view that depends on it is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def with_lines(self, lines: DataFrame) -> "Inputs":
        """Return a copy that uses the given cleaned lines instead of the watchlist table."""
        updated = copy.copy(self)
        updated.lines = lines
        return updated

    def with_assignments(self, assignments: DataFrame) -> "Inputs":
        """Return a copy that uses the given category and file assignments instead of the recorded ones."""
        updated = copy.copy(self)
        updated.assignments = assignments
        return updated

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def table_to_parse(self, name: str) -> DataFrame:
        return repartition_if_small(self.table(name), self.data_dir, name)

    @cached_property
    def routes(self) -> DataFrame:
        return self.table("source_routes")

    @cached_property
    def replies(self) -> DataFrame:
        return self.table("model_replies")

    @cached_property
    def price_rows(self) -> DataFrame:
        return self.table_to_parse("price_rows")

    @cached_property
    def captures(self) -> DataFrame:
        return self.table_to_parse("page_captures")

    @cached_property
    def downloads(self) -> DataFrame:
        return self.table_to_parse("downloads")

    @cached_property
    def messages(self) -> DataFrame:
        return self.table_to_parse("mail_messages")

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned watchlist lines that identify a series."""
        return filter_accepted(
            catalog.clean_watchlist(self.table_to_parse("watchlist"))
        )

    @cached_property
    def metadata(self) -> DataFrame:
        return catalog.flatten_metadata(self.table("index_meta"))

    @cached_property
    def matchings(self) -> DataFrame:
        return filter_accepted(
            catalog.flatten_matchings(self.table("scrape_matchings"))
        )

    @cached_property
    def specs(self) -> DataFrame:
        return catalog.get_current_specs(self.matchings)

    @cached_property
    def assignments(self) -> DataFrame:
        return replies.assignments(self.replies)

    def catalog(self, with_specs: bool = True) -> DataFrame:
        return catalog.build_catalog(
            self.lines, self.metadata, self.specs if with_specs else None
        )

    def worklist(
        self, with_specs: bool = True, with_assignments: bool = True
    ) -> DataFrame:
        """Return all worklist rows, regardless of readiness, with their catalog columns and source settings."""
        assignments = self.assignments if with_assignments else None
        return worklist.build_worklist(
            self.catalog(with_specs), self.routes, assignments
        )

    def ready(self, with_specs: bool = True) -> DataFrame:
        return self.worklist(with_specs).filter("readiness = 'ready'")

    def ready_feed_rows(self) -> DataFrame:
        """Return the ready worklist rows for sources that deliver tabular feeds."""
        return self.ready().filter("channel = 'rows'")

    def run_dates(self) -> list[dt.date]:
        """Return the distinct UTC dates of the model's price replies."""
        return collect_distinct_days(
            self.replies.filter("task = 'prices'"), utc_day("replied_at")
        )

    def checked_items(self, run_dates: list[dt.date] | None = None) -> DataFrame:
        """Apply ``replies.price_items`` to the replies for ``run_dates``, or to all replies if None."""
        raw_replies = self.table_to_parse("model_replies")
        if run_dates is None:
            return replies.price_items(raw_replies)
        in_range = (
            within_utc_days("replied_at", min(run_dates), max(run_dates))
            if run_dates
            else lit(False)
        )
        return replies.price_items(
            raw_replies.filter(in_range & utc_day("replied_at").isin(run_dates))
        )

    def items(self, run_dates: list[dt.date] | None = None) -> DataFrame:
        """Return the items from valid price replies."""
        return filter_accepted(self.checked_items(run_dates)).drop("body")

    @cached_property
    def dated_rows(self) -> DataFrame:
        """Price rows that have a product and a date, before normalization and including redelivered duplicates."""
        return filter_accepted(listings.parse_row_dates(self.price_rows))

    @cached_property
    def usable_rows(self) -> DataFrame:
        """``dated_rows`` normalized into typed columns."""
        return listings.normalize_rows(self.dated_rows)
