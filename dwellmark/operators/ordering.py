"""Ranks, running totals and quantiles for groups that are too large for one task.

A window function shuffles a whole group to one task, and ``percentile`` holds a group's values in
memory. These operators return the same results while keeping large groups distributed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, row_number

from dwellmark.functions.sql import assign, literal, named_columns, quote
from dwellmark.operators.joins import materialize_lookup
from dwellmark.storage.workspace import checkpoint

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY
# Up to this group size, a bracket holds at most about a million values, which one task can easily sort.
MAX_GROUP_FOR_WINDOW = 10**9


def with_range_slices(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Split rows into range partitions of similar size, with ascending ids in ``SLICE_COLUMN``.

    Partition boundaries are sampled, so a checkpoint keeps them stable across later reads and retries.
    """
    return checkpoint(
        assign(
            rows.repartitionByRange(*order_by), **{SLICE_COLUMN: "spark_partition_id()"}
        )
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a per-group cumulative sum column for each ``name: expression`` in ``totals``.

    Each range partition sums its own rows and adds an offset from the group's earlier partitions. Only
    a group continuing from the previous partition has one, so at most one row per partition is broadcast.
    """
    partitioned_df = with_range_slices(rows, [*group, *order_by])
    keyed_df = assign(
        partitioned_df, _part=f"struct({', '.join(map(quote, [*group, SLICE_COLUMN]))})"
    )
    offset_window = (
        Window.partitionBy(*group)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        keyed_df.groupBy("_part", SLICE_COLUMN, *group)
        .agg(*named_columns(**{name: f"sum({expr})" for name, expr in totals.items()}))
        .select(
            "_part",
            *(
                F.sum(name).over(offset_window).alias(f"_carry_{name}")
                for name in totals
            ),
        )
        .dropna(how="all", subset=[f"_carry_{name}" for name in totals])
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        + F.expr(f"coalesce(_carry_{name}, 0)")
        for name, expr in totals.items()
    }
    cumulative_df = keyed_df.join(broadcast(offsets), "_part", "left").withColumns(
        running_sums
    )
    return cumulative_df.selectExpr(*map(quote, [*rows.columns, *totals]))


def with_row_numbers(
    rows: DataFrame, group: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number within each group."""
    return with_running_totals(rows, group, order_by, {"position": "1"})


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in every map task before the shuffle, so a skewed group stays small.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def top_n_rows(rows: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Select and sort by ``columns``, nulls last, and return the first ``n`` rows with a 1-based ``position``."""
    order_by = [F.expr(quote(name)).asc_nulls_last() for name in columns]
    top_df = rows.selectExpr(*map(quote, columns)).orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


class Rank(NamedTuple):
    """A rank in a sorted group: its approximate quantile and exact position, as SQL over the group size ``n``."""

    share: float
    position: str


def order_statistics(
    rows: DataFrame, group: Sequence[str], value: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's size ``n`` and the exact value at each rank. Scans ``rows`` twice.

    The first pass brackets each rank with a quantile sketch. The second only counts the values below
    the bracket and sorts the distinct values inside it, about 0.1% of a large group. Grouping
    columns and values must not be null.
    """
    brackets = materialize_lookup(
        _estimate_rank_brackets(rows, group, value, list(ranks.values()))
    )
    # Collapse the values below the lower bound into a single null, which sorts first.
    counts = (
        rows.join(brackets, list(group))
        .filter(f"{value} <= _high")
        .groupBy(
            *group,
            "n",
            "_slot",
            "_position",
            *named_columns(_value=f"if({value} >= _low, {value}, NULL)"),
        )
        .agg(*named_columns(_rows="count(*)"))
    )
    bracket_key = [*group, "_slot"]
    if brackets.filter(f"n > {MAX_GROUP_FOR_WINDOW}").isEmpty():
        cumulative_df = counts.withColumn(
            "_reached",
            F.sum("_rows").over(Window.partitionBy(*bracket_key).orderBy("_value")),
        )
    else:
        cumulative_df = with_running_totals(
            counts, bracket_key, ["_value"], {"_reached": "_rows"}
        )
    rank_values = cumulative_df.filter(
        "_position BETWEEN _reached - _rows + 1 AND _reached"
    )
    error_expr = "raise_error('the quantile sketch missed its error bound')"
    rank_exprs = {
        name: f"coalesce(max(_value) FILTER (WHERE _slot = {index}), {error_expr})"
        for index, name in enumerate(ranks)
    }
    return rank_values.groupBy(*group, "n").agg(*named_columns(**rank_exprs))


def medians(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's size ``n`` and exact ``median``, averaging the two middle values if ``n`` is even."""
    middle_ranks = {
        "below": Rank(0.5, "(n + 1) DIV 2"),
        "above": Rank(0.5, "n DIV 2 + 1"),
    }
    middle_values = order_statistics(rows, group, value, middle_ranks)
    return middle_values.selectExpr(*group, "n", "below / 2 + above / 2 AS median")


def quartiles(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's size ``n`` and the values ``q1`` and ``q3`` at ranks ceil(n/4) and ceil(3n/4)."""
    ranks = {"q1": Rank(0.25, "(n + 3) DIV 4"), "q3": Rank(0.75, "(3 * n + 3) DIV 4")}
    return order_statistics(rows, group, value, ranks)


def _estimate_rank_brackets(
    rows: DataFrame, group: Sequence[str], value: str, ranks: list[Rank]
) -> DataFrame:
    """Return the target ``_position`` and its value bounds ``_low`` and ``_high`` for each group and rank."""
    quantiles = [
        min(max(rank.share + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for rank in ranks
        for sign in (-1, 1)
    ]
    sketch_expr = f"percentile_approx({value}, array({', '.join(map(literal, quantiles))}), {_SKETCH_ACCURACY})"
    bracket_structs = ", ".join(
        f"struct({index} AS _slot, bigint({rank.position}) AS _position, "
        f"_ends[{2 * index}] AS _low, _ends[{2 * index + 1}] AS _high)"
        for index, rank in enumerate(ranks)
    )
    sketches = rows.groupBy(*group).agg(*named_columns(n="count(*)", _ends=sketch_expr))
    return sketches.selectExpr(*group, "n", f"inline(array({bracket_structs}))")
