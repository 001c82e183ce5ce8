"""Encode feature columns as Spark ML feature vectors."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from dwellmark.functions.sql import named_columns
from dwellmark.ml.dataset import CATEGORICAL_FEATURES, FEATURES
from dwellmark.operators.ordering import with_row_numbers
from dwellmark.operators.reshape import melt


def slot_names(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the input column name for each slot of the feature vector."""
    return [
        f"{name}_indexed" if name in CATEGORICAL_FEATURES else name for name in features
    ]


def category_indexes(train_df: DataFrame) -> DataFrame:
    """Return the row count and ``value_index`` per categorical ``feature`` and ``value``, matching ``fit_indexer``."""
    values_df = melt(train_df, CATEGORICAL_FEATURES, "string").toDF("feature", "value")
    counts_df = values_df.groupBy("feature", "value").agg(
        *named_columns(n_rows="count(*)")
    )
    ranked_df = with_row_numbers(counts_df, ["feature"], [desc("n_rows"), "value"])
    return ranked_df.selectExpr(
        "feature", "value", "n_rows", "int(position - 1) AS value_index"
    )


def fit_indexer(train_df: DataFrame) -> StringIndexerModel:
    """Index each categorical feature's values from 0 by descending frequency, breaking ties by value.

    Values unseen during training map to one extra index at the end.
    """
    indexer = StringIndexer(
        inputCols=CATEGORICAL_FEATURES,
        outputCols=slot_names(CATEGORICAL_FEATURES),
        handleInvalid="keep",
    )
    return indexer.fit(train_df)


def encoder(
    indexer: StringIndexerModel, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Build a pipeline model that adds the ``features`` vector. Numeric nulls are encoded as NaN."""
    assembler = VectorAssembler(
        inputCols=slot_names(features), outputCol="features", handleInvalid="keep"
    )
    return PipelineModel([indexer, assembler])


def unpack_feature_vector(encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpack the full feature vector into one column per slot, for inspection and export."""
    slot_exprs = (f"slots[{i}] AS {name}" for i, name in enumerate(slot_names()))
    return encoded_df.withColumn("slots", vector_to_array("features")).selectExpr(
        *keep, *slot_exprs
    )
