"""Range-partition a table by ascending id without sampling its wide columns."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign
from dwellmark.operators.ordering import SLICE_COLUMN


def with_id_slices(df: DataFrame, id_column: str, num_slices: int) -> DataFrame:
    """Add ``SLICE_COLUMN``, a 0-based index into at most ``num_slices`` similarly sized id ranges. Null ids go last.

    Boundaries are computed eagerly from the id column alone, so they are stable across later jobs and retries.
    """
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = (
        sorted(set(df.approxQuantile(id_column, probabilities, 0.05 / num_slices)))
        if probabilities
        else []
    )
    if not boundaries:
        return assign(df, **{SLICE_COLUMN: "0"})
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=id_column,
        outputCol=SLICE_COLUMN,
    )
    return assign(
        bucketizer.transform(df),
        **{SLICE_COLUMN: f"coalesce(int({SLICE_COLUMN}), {len(boundaries)})"},
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
