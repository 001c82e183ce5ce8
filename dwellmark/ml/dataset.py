"""Feature column definitions and the train/test split."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign
from dwellmark.operators.cleaning import drop_missing_rows
from dwellmark.storage.workspace import checkpoint

LABEL = "price"
# Model inputs in feature vector order: numeric features first, then nominal categorical features.
NUMERIC_FEATURES = (
    "bathrooms",
    "distance",
    "floor",
    "has_lift",
    "has_plan",
    "has_video",
    "num_photos",
    "rooms",
    "size",
    "year",
    "nof_incidents",
    "pop",
    "rfd",
)
CATEGORICAL_FEATURES = ("exterior", "neighborhood", "property_type", "status")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Global random seed, percentage of listings used for training, and number of cross-validation folds.
SEED = 42
TRAIN_PERCENT = 70
NUM_FOLDS = 5

BY_LISTING, BY_ROW = SPLIT_RULES = ("listing", "row")


class TrainTestSplit(NamedTuple):
    """The training and test sets."""

    train: DataFrame
    test: DataFrame


def hash_bucket(key: str, seed: int = SEED) -> str:
    """Build a SQL expression that deterministically hashes the key and seed to a bucket from 0 to 99."""
    return f"int(bigint(conv(left(md5(concat('{seed}:', {key})), 8), 16, 10)) % 100)"


def with_split(
    features_df: DataFrame, seed: int = SEED, rule: str = BY_LISTING
) -> DataFrame:
    """Drop rows with nulls, then add ``side`` ('train' or 'test') and, for training rows, ``fold``.

    Splitting by listing hashes the property code, so a listing's snapshots stay together and cannot leak
    into the test set, regardless of partitioning. Splitting by row samples each row independently, like
    ``randomSplit``. That assignment depends on the partitioning, so it is checkpointed before use.
    """
    if rule not in SPLIT_RULES:
        raise ValueError(f"the split rule must be one of {SPLIT_RULES}")
    complete_df = drop_missing_rows(features_df)
    if rule == BY_ROW:
        bucketed_df = checkpoint(assign(complete_df, bucket=f"int(rand({seed}) * 100)"))
    else:
        bucketed_df = assign(complete_df, bucket=hash_bucket("property_code", seed))
    return assign(
        bucketed_df,
        side=f"if(bucket < {TRAIN_PERCENT}, 'train', 'test')",
        fold=f"if(bucket < {TRAIN_PERCENT}, bucket % {NUM_FOLDS}, NULL)",
    ).drop("bucket")


def to_train_test(split_df: DataFrame) -> TrainTestSplit:
    """Separate the output of ``with_split`` into training and test sets."""
    return TrainTestSplit(
        split_df.filter("side = 'train'"), split_df.filter("side = 'test'")
    )
