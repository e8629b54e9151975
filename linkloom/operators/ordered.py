"""Skew-tolerant running sums, row numbers and lag values over ordered groups.

A window function sorts an entire group in one task. To avoid that, hot groups are range-partitioned
into slices of consecutive rows. The window runs within each slice, and carry-over values from
earlier slices are joined in from a table with one row per slice. Without hot groups, the plan is a
plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from linkloom.functions.integers import trunc_div
from linkloom.operators.sizing import in_tasks
from linkloom.operators.skew import (
    Expansion,
    find_hot_keys,
    get_shuffle_partitions,
    skew_join,
    unchanged,
)
from linkloom.workspace import discard, materialize

_SLICE_COL = "_slice"
_CARRY_COL = "_carry"
_GLOBAL_GROUP_COL = "_whole_table"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Construct with ``OrderedGroups.of``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
        expand: Expansion = unchanged,
    ) -> "OrderedGroups":
        """Group ``expand(df)`` and slice the hot groups. Without keys, all rows form one group."""
        if not keys:
            df = df.withColumn(_GLOBAL_GROUP_COL, lit(True))
            keys = [_GLOBAL_GROUP_COL]
        groups = cls(expand(df), keys, order, descending)
        hot_keys = find_hot_keys(df, keys, expand)
        return (
            groups
            if hot_keys is None
            else groups._sliced(broadcast(hot_keys.select(*keys)))
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding internal helper columns."""
        return self.frame.drop(_SLICE_COL, _GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their slice assignments."""
        return replace(self, frame=self.frame.where(condition))

    def in_tasks(self, num_tasks: int | None) -> "OrderedGroups":
        """Repartition by group or slice into ``num_tasks``, as given by ``estimate_task_count``."""
        keys = [*self.keys, _SLICE_COL] if self.is_sliced else self.keys
        return replace(self, frame=in_tasks(self.frame, num_tasks, *keys))

    def with_running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the running sum of the non-null ``value`` per group, including the current row."""
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.frame.withColumn(output_col, F.sum(value).over(window))
        if self.is_sliced:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carry(
                df, F.sum(value), F.sum(_CARRY_COL).over(preceding_slices)
            )
            df = df.withColumn(
                output_col, col(output_col) + coalesce(_CARRY_COL, lit(0))
            )
        return replace(self, frame=df.drop(_CARRY_COL))

    def with_row_number(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based BIGINT row number within each group."""
        return self.with_running_sum(output_col, lit(1))

    def with_previous(self, output_col: str, value_col: str) -> "OrderedGroups":
        """Lag the non-null ``value_col`` by one row. The result is null in a group's first row."""
        df = self.frame.withColumn(
            output_col, lag(value_col).over(self._within_slice())
        )
        if self.is_sliced:
            last = (min_by if self.descending else max_by)(
                value_col, struct(*self.order)
            )
            df = self._with_carry(df, last, lag(_CARRY_COL).over(self._across_slices()))
            df = df.withColumn(output_col, coalesce(output_col, _CARRY_COL))
        return replace(self, frame=df.drop(_CARRY_COL))

    def blocks(self, output_col: str, block_size: int) -> DataFrame:
        """Chunk each group's single order column into arrays: (keys, block_no, output_col)."""
        (order_col,) = self.order
        block_no = (trunc_div(col("_place") - 1, block_size) + 1).alias("block_no")
        values = sort_array(collect_list(order_col), asc=not self.descending).alias(
            output_col
        )
        return (
            self.with_row_number("_place")
            .rows.groupBy(*self.keys, block_no)
            .agg(values)
        )

    def _sort_order(self) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in self.order]

    def _within_slice(self) -> WindowSpec:
        keys = [*self.keys, _SLICE_COL] if self.is_sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self._sort_order())

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    def _sliced(self, hot_keys: DataFrame) -> "OrderedGroups":
        """Assign non-hot groups to slice 0 and range-partition hot groups into further slices."""
        cold_df = skew_join(self.frame, hot_keys, self.keys, "left_anti").withColumn(
            _SLICE_COL, lit(0)
        )
        hot_df = skew_join(self.frame, hot_keys, self.keys, "left_semi")
        # Unique row ids break ties so that equal rows can span slices. The ids and range bounds
        # could change on a task retry, so each is materialized before use.
        with_ids = materialize(
            hot_df.withColumn("_serial", monotonically_increasing_id())
        )
        partitioned = with_ids.repartitionByRange(
            get_shuffle_partitions(hot_df.sparkSession),
            *self.keys,
            *self._sort_order(),
            "_serial"
        )
        slices = materialize(
            partitioned.withColumn(_SLICE_COL, spark_partition_id() + 1).drop("_serial")
        )
        discard(with_ids)
        return replace(self, frame=cold_df.unionByName(slices), is_sliced=True)

    def _with_carry(self, df: DataFrame, slice_agg: Column, carry: Column) -> DataFrame:
        """Join each slice to a carry-over value computed from ``slice_agg`` of earlier slices."""
        slices = self.frame.where(col(_SLICE_COL) > 0).groupBy(*self.keys, _SLICE_COL)
        carry_df = slices.agg(slice_agg.alias(_CARRY_COL)).withColumn(_CARRY_COL, carry)
        # Safe to broadcast: one row per hot group plus one per range bound, which is at most twice
        # the number of shuffle partitions.
        return skew_join(
            df, broadcast(materialize(carry_df)), [*self.keys, _SLICE_COL], "left"
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, regardless of group size."""
    return (
        OrderedGroups.of(df, keys, order, descending).with_row_number(output_col).rows
    )
