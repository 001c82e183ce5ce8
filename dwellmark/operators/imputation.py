"""Mean imputation for integer columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, literal, named_columns, quote
from dwellmark.operators.joins import materialize_lookup


def truncated_mean(df: DataFrame, expr: str) -> int | None:
    """Return the mean of an integer expression truncated toward zero, or None if it has no non-null values."""
    return df.selectExpr(
        _truncated_mean_expr(f"sum({expr})", f"count({expr})")
    ).first()[0]


def fill_with_group_means(
    df: DataFrame, columns: Sequence[str], group_key: str
) -> DataFrame:
    """Impute nulls with the truncated group mean, or else the overall mean; count imputed values in ``filled``.

    Rows with a null group key use the overall mean. Both means are derived from one aggregation.
    """
    agg_exprs = {}
    for i, name in enumerate(columns):
        agg_exprs[f"_sum{i}"] = f"sum({quote(name)})"
        agg_exprs[f"_count{i}"] = f"count({quote(name)})"
    totals_df = materialize_lookup(
        df.groupBy(quote(group_key)).agg(*named_columns(**agg_exprs))
    )
    indexes = range(len(columns))
    overall_means_df = totals_df.selectExpr(
        *(_truncated_mean_expr(f"sum(_sum{i})", f"sum(_count{i})") for i in indexes)
    )
    mean_exprs = {
        name: f"coalesce({_truncated_mean_expr(f'_sum{i}', f'_count{i}')}, {literal(fallback)})"
        for i, name, fallback in zip(
            indexes, columns, overall_means_df.first(), strict=True
        )
    }
    imputed_df = assign(
        df.join(totals_df, group_key, "left"),
        filled=" + ".join(
            f"int(isnull({quote(n)}) AND isnotnull({m}))" for n, m in mean_exprs.items()
        ),
        **{
            name: f"coalesce({quote(name)}, {mean})"
            for name, mean in mean_exprs.items()
        },
    )
    return imputed_df.selectExpr(*map(quote, df.columns), "filled")


def _truncated_mean_expr(sum_expr: str, count_expr: str) -> str:
    return f"int({sum_expr} DIV nullif({count_expr}, 0))"
