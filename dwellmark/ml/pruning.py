"""Derive predictions for smaller models by pruning one large fitted model.

A forest's trees are trained independently, so its first ten trees form a ten-tree forest. A split does not
depend on the splits below it, so a tree's top five levels form a tree of depth five.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array

from dwellmark.ml.models import Candidate
from dwellmark.storage.workspace import scratch_folder


def pruned_predictions(
    regressor: Transformer, vectors_df: DataFrame, candidates: Sequence[Candidate]
) -> tuple[DataFrame, list[str]]:
    """Return the rows with leaf indexes in ``leaves``, and each candidate's prediction as SQL over that column.

    No candidate may exceed the number of trees or the depth that the regressor was fitted with.
    """
    trees = _load_tree_nodes(vectors_df.sparkSession, regressor)

    def build_prediction_expr(candidate: Candidate) -> str:
        tree_exprs = []
        for tree_id in range(candidate.num_trees):
            leaf_values = ",".join(
                map(repr, _pruned_leaf_values(trees[tree_id], 0, candidate.max_depth))
            )
            tree_exprs.append(
                f"cast(split('{leaf_values}', ',') AS array<double>)[int(leaves[{tree_id}])]"
            )
        return f"({' + '.join(tree_exprs)}) / {candidate.num_trees}"

    to_array = (
        vector_to_array if isinstance(regressor, RandomForestRegressionModel) else array
    )
    leaves_df = regressor.transform(vectors_df, {regressor.leafCol: "leaves"})
    return leaves_df.withColumn("leaves", to_array("leaves")), list(
        map(build_prediction_expr, candidates)
    )


def _load_tree_nodes(
    spark: SparkSession, regressor: Transformer
) -> dict[int, dict[int, Row]]:
    """Load nodes keyed by tree ID and node ID. PySpark exposes internal node means only in a saved model."""
    model_path = scratch_folder(spark)
    regressor.save(model_path)
    df = spark.read.parquet(f"{model_path}/data")
    nodes_df = (
        df.select("treeID", "nodeData.*")
        if "treeID" in df.columns
        else df.selectExpr("0 AS treeID", "*")
    )
    trees = defaultdict(dict)
    for node in nodes_df.select(
        "treeID", "id", "prediction", "leftChild", "rightChild"
    ).collect():
        trees[node.treeID][node.id] = node
    return trees


def _pruned_leaf_values(
    nodes: Mapping[int, Row], node_id: int, depth: int, value: float = 0.0
) -> Iterator[float]:
    """Yield the prediction for each leaf under a node, left to right, with the subtree pruned to ``depth``."""
    node = nodes[node_id]
    if depth >= 0:
        value = node.prediction
    if node.leftChild < 0:
        yield value
    else:
        for child_id in (node.leftChild, node.rightChild):
            yield from _pruned_leaf_values(nodes, child_id, depth - 1, value)
