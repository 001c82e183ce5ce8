"""Deterministic holdout splits and bounded samples for model training."""

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, named_columns, quote
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import top_n_per_group


def is_held_out(id_column: str) -> str:
    """Return a SQL predicate that is true for the third of ids held out from training, and false for null."""
    return f"crc32(binary(string({quote(id_column)}))) % 3 <=> 1"


def bounded_sample(
    df: DataFrame, key_expr: str, size: int, per: str | None = None
) -> DataFrame:
    """Return one row for each of the ``size`` values of the SQL ``key_expr`` with the lowest hashes.

    If ``per`` is set, each non-null value of that column is sampled separately. Distinct keys are counted
    first, so the tasks emit about twice the sample size in total, regardless of the number of tasks.
    """
    hashed = assign(df, _draw=f"xxhash64({key_expr}) / pow(2, 64) + 0.5")
    key_count_agg = named_columns(_keys="approx_count_distinct(_draw)")
    oversample_size = 2 * size + 50
    if per is None:
        candidates = hashed.filter(
            f"_draw * {hashed.agg(*key_count_agg).first()[0]} <= {oversample_size}"
        )
        return (
            candidates.dropDuplicates(["_draw"])
            .orderBy("_draw")
            .limit(size)
            .drop("_draw")
        )
    candidates = hashed.join(
        materialize_lookup(hashed.groupBy(per).agg(*key_count_agg)), per
    ).filter(f"_draw * _keys <= {oversample_size}")
    sample = top_n_per_group(
        candidates.dropDuplicates([per, "_draw"]), [per], ["_draw"], size
    )
    return sample.selectExpr(*map(quote, df.columns))
