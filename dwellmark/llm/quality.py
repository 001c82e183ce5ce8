"""Quality classifier based on a sparse set of weighted rules (Friedman and Popescu, "RuleFit", 2008).

Shallow trees are trained on text statistics. Each path from a root becomes a rule: a conjunction of
threshold conditions. Lasso logistic regression selects a few rules, which are compiled into a single
column expression, so it is easy to see why a document was rejected.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr

from dwellmark.functions.sql import literal, named_columns, quote
from dwellmark.llm.batches import columns_except
from dwellmark.llm.lasso import fit_lasso_logistic
from dwellmark.llm.sampling import bounded_sample
from dwellmark.llm.text_statistics import STATISTICS, add_text_statistics
from dwellmark.storage.workspace import checkpoint

# Matches a branch in a Spark tree's debug string. Its indentation is its depth plus two.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold on one of the ``STATISTICS``; the comparison is ``<=`` or ``>``."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, stats_column: str) -> Column:
        """Return the predicted probability as a column expression over the ``stats_column`` struct."""
        terms = (
            f"if({_rule_predicate(rule, stats_column)}, {literal(weight)}, 0D)"
            for rule, weight in self.weights.items()
        )
        return expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    sample_rows: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 4,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``sample_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate rows count
    once. If either class is missing, no rules are fitted and the score is the smoothed fraction of label 1.
    """
    valid_labels = labels.select(
        *named_columns(id=quote(doc_id), label=f"double({quote(label)})")
    ).filter("label IN (0, 1)")
    texts = docs.select(*named_columns(id=quote(doc_id), text=quote(text)))
    sampled_labels = bounded_sample(
        valid_labels.join(texts, "id", "left_semi"), "id, label", sample_rows
    )
    stats_df = (
        add_text_statistics(texts.join(broadcast(sampled_labels), "id"))
        .drop("text")
        .distinct()
    )
    # Keep the bounded sample in a single sorted partition so the fit does not depend on the cluster.
    train_df = checkpoint(stats_df.orderBy(*stats_df.columns).limit(sample_rows))
    num_positive, num_negative = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = (
        _generate_candidate_rules(train_df, num_trees, max_depth, seed)
        if num_positive and num_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})
    return _fit_rule_weights(train_df, rules, penalty)


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Requires no shuffle. Null or empty text is scored with all statistics set to 0. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    stats_df = add_text_statistics(docs, text, name="score")
    other_columns = columns_except(stats_df, ["score", "predicted"])
    scored = stats_df.select(
        *other_columns, ensemble.probability("score").alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse a tree's ``toDebugString`` and yield the conditions on the path to each node."""
    path = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(STATISTICS[int(feature)], comparison, float(threshold))
        ]
        # Keep the deepest threshold for each statistic and comparison, since it is the tightest.
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _generate_candidate_rules(
    train_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(array(*(f"statistics.{name}" for name in STATISTICS)))
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=256,
        impurity="entropy",
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    model = forest.fit(train_df.withColumn("features", features))
    return sorted(
        {rule for tree in model.trees for rule in parse_tree_rules(tree.toDebugString)}
    )


def _fit_rule_weights(
    train_df: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    """Fit the lasso, aggregating examples with the same label and rule matches into one weighted row.

    The sample size bounds the row count, so one task runs every iteration. Spark ML would launch a job for each.
    """

    def fit_weights(rows: pa.Table) -> pa.Table:
        rule_matches = (
            rows["holding"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), -1)
        )
        labels = rows["label"].to_numpy()
        counts = rows["count"].to_numpy()
        order = np.lexsort([labels, *rule_matches.T])
        intercept, weights = fit_lasso_logistic(
            rule_matches[order], labels[order], counts[order], penalty
        )
        return pa.table({"intercept": [intercept], "weights": [weights]})

    matches_expr = (
        f"array({', '.join(_rule_predicate(rule, 'statistics') for rule in rules)})"
    )
    patterns = train_df.groupBy("label", *named_columns(holding=matches_expr)).count()
    intercept, weights = (
        patterns.groupBy()
        .applyInArrow(fit_weights, "intercept double, weights array<double>")
        .first()
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _rule_predicate(rule: Rule, stats_column: str) -> str:
    return " AND ".join(
        f"{quote(stats_column)}.{name} {comparison} {literal(threshold)}"
        for name, comparison, threshold in rule
    )
