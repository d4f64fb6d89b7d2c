"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from priceproof.sources.folders import materialize


@dataclass(frozen=True)
class SlicedWindow:
    """Skew-tolerant alternative to ``Window.partitionBy(keys).orderBy(order)`` that can split a group across tasks.

    ``slice`` range-partitions the rows by keys and order, which leaves small groups intact and splits
    large ones into consecutive slices. A running aggregate then combines a window within each slice
    with a window over one summary row per slice. Keys must not be null, and the order
    must have no ties within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``slice_no`` and materialize the result so that recomputed tasks see the same partition boundaries."""
        # Range partitioning needs a sampling pass. Shuffling first avoids computing the input twice.
        partitioned = df.hint("rebalance", *self.keys, *self.order).repartitionByRange(
            *self.keys, *self.order
        )
        return materialize(partitioned.withColumn("slice_no", spark_partition_id()))

    def sum_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword argument with its sum over the group's preceding rows, or 0 for the first row."""
        return self._before(
            sliced,
            values,
            F.sum,
            F.sum,
            lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )

    def last_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword argument with its last non-null value in the group's preceding rows."""

        def get_last_in_slice(value: Column) -> Column:
            return max_by(value, when(value.isNotNull(), struct(*self.order)))

        return self._before(
            sliced,
            values,
            lambda value: last(value, ignorenulls=True),
            get_last_in_slice,
            coalesce,
        )

    def _before(
        self,
        sliced: DataFrame,
        values: dict[str, Column],
        running_agg: Callable[[Column], Column],
        slice_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        slice_keys = [*self.keys, "slice_no"]
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_rows = preceding_frame.partitionBy(*slice_keys).orderBy(*self.order)
        preceding_slices = preceding_frame.partitionBy(*self.keys).orderBy("slice_no")

        summaries = sliced.groupBy(*slice_keys).agg(
            *(slice_agg(value).alias(name) for name, value in values.items())
        )
        carryover = summaries.select(
            *slice_keys,
            struct(
                *(
                    running_agg(col(name)).over(preceding_slices).alias(name)
                    for name in values
                )
            ).alias("carried"),
            count("*").over(preceding_slices).alias("n_earlier"),
        )
        local_results = sliced.withColumns(
            {
                name: running_agg(value).over(preceding_rows)
                for name, value in values.items()
            }
        )
        return (
            local_results.join(carryover.filter("n_earlier > 0"), slice_keys, "left")
            .withColumns(
                {name: combine(col(name), col(f"carried.{name}")) for name in values}
            )
            .drop("carried", "n_earlier")
        )
