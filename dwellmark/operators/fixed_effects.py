"""Least-squares period fixed effects for panel data with very many units and few periods."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellmark.functions.sql import named_columns
from dwellmark.operators.components import local_component_roots
from dwellmark.storage.workspace import checkpoint

_PATTERN_BATCH_SIZE = 1_000
_TOLERANCE = 1e-14


class _OverlapMatrix(NamedTuple):
    """A sparse symmetric period-by-period matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray


def fit_period_effects(panel_df: DataFrame) -> DataFrame:
    """Fit ``value = unit effect + period effect`` to rows with one value per ``unit`` and ``period``.

    Returns one row per ``period`` with counts of ``units`` and ``repeat_units`` (also observed in another
    period), and the ``effect`` relative to the first period, null if no chain of shared units connects the two.

    Spark removes the unit effects by demeaning each unit's values and aggregates the remaining normal
    equations. These have one unknown per period and are the only part solved on the driver.
    """
    per_unit_df = panel_df.groupBy("unit").agg(
        *named_columns(
            seen="sort_array(collect_list(struct(period, value)))", mean="avg(value)"
        )
    )
    units_df = checkpoint(per_unit_df.drop("unit"))
    totals = (
        units_df.selectExpr("mean", "size(seen) > 1 AS repeats", "inline(seen)")
        .groupBy("period")
        .agg(
            *named_columns(
                units="count(*)",
                repeat_units="count_if(repeats)",
                excess="sum(value - mean)",
            )
        )
        .orderBy("period")
        .collect()
    )
    periods = np.array([row.period for row in totals], dtype=np.int64)
    overlap = _build_overlap_matrix(units_df, periods)
    repeat_counts, rhs = (
        np.array([row[name] for row in totals], float)
        for name in ("repeat_units", "excess")
    )
    is_connected = (
        local_component_roots(len(periods), np.array([overlap.rows, overlap.columns]))
        == 0
    )
    # Diagonal scaling gives all equations the same weight. A scale of 0 fixes an effect at 0.
    scale = (is_connected & (np.arange(len(periods)) > 0)) / np.sqrt(
        np.maximum(repeat_counts, 1)
    )

    def apply_normal_matrix(scaled: np.ndarray) -> np.ndarray:
        trial_effects = scale * scaled
        overlap_term = np.bincount(
            overlap.rows,
            overlap.amounts * trial_effects[overlap.columns],
            len(trial_effects),
        )
        return scale * (repeat_counts * trial_effects - overlap_term)

    effects = scale * _solve_conjugate_gradient(apply_normal_matrix, scale * rhs)
    return panel_df.sparkSession.createDataFrame(
        pa.table(
            {
                "period": pa.array(periods),
                "units": pa.array([row.units for row in totals], pa.int64()),
                "repeat_units": pa.array(
                    [row.repeat_units for row in totals], pa.int64()
                ),
                "effect": pa.array(effects, mask=~is_connected),
            }
        )
    )


def _build_overlap_matrix(units_df: DataFrame, periods: np.ndarray) -> _OverlapMatrix:
    """For each pair of periods, sum 1 / (number of periods observed) over the repeat units they share."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PATTERN_BATCH_SIZE):
                patterns, weights = batch.slice(start, _PATTERN_BATCH_SIZE).columns
                batch_periods, period_indexes = np.unique(
                    patterns.flatten(), return_inverse=True
                )
                indicators = np.zeros((len(patterns), len(batch_periods)))
                indicators[
                    np.repeat(np.arange(len(patterns)), patterns.value_lengths()),
                    period_indexes,
                ] = 1
                overlap = indicators.T @ (indicators * weights.to_numpy()[:, None])
                row_indexes, column_indexes = np.searchsorted(periods, batch_periods)[
                    np.array(np.nonzero(overlap))
                ]
                yield pa.record_batch(
                    {
                        "one": row_indexes,
                        "other": column_indexes,
                        "amount": overlap[overlap != 0],
                    }
                )

    patterns_df = (
        units_df.filter("size(seen) > 1")
        .groupBy(*named_columns(pattern="seen.period"))
        .agg(*named_columns(weight="sum(1 / size(seen))"))
    )
    partial_sums_df = patterns_df.mapInArrow(
        compute_partial_sums, "one bigint, other bigint, amount double"
    )
    overlap_table = (
        partial_sums_df.groupBy("one", "other")
        .agg(*named_columns(amount="sum(amount)"))
        .toArrow()
    )
    return _OverlapMatrix(*(column.to_numpy() for column in overlap_table.columns))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system using only matrix-vector products, so memory scales with nonzero entries."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > _TOLERANCE**2 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
