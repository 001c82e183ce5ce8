import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellmark.functions.sql import assign
from dwellmark.llm import corpus
from dwellmark.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
    parse_tree_rules,
)
from dwellmark.llm.queries import document_quality
from dwellmark.llm.sampling import is_held_out as held_out_sql
from dwellmark.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.samples import EDGE_CASE_ROWS, is_held_out
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    blank_stats, text_stats, _ = compute_text_statistics(
        pa.array([" \n ", "a a Éléphant.\na a Éléphant.\n42 $", "$ a a"])
    ).to_pylist()
    assert blank_stats == dict.fromkeys(STATISTICS, 0)
    assert text_stats == {
        "words": 8,
        "words_per_line": 8 / 3,
        "mean_word_length": 25 / 8,
        "short_word_share": 4 / 8,
        "letterless_word_share": 2 / 8,
        "sentence_end_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 4 / 8,
        "doubled_word_share": 2 / 8,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 3,
        "letter_share": 20 / 25,
        "capital_share": 2 / 20,
        "digit_share": 2 / 25,
        "symbol_share": 1 / 25,
    }


def test_parses_each_tree_path_into_a_rule():
    tree = """Tree
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0
"""
    upper_bound = ("words", "<=", 9.5)
    lower_bound = ("words", ">", 0.0001)
    assert list(parse_tree_rules(tree)) == [
        (upper_bound,),
        (("words", "<=", 0.0001),),
        (upper_bound, lower_bound),
        (("words", ">", 9.5),),
    ]


def test_lasso_selects_few_rules_and_identifies_predictive_feature(spark):
    text_expr = "repeat(if(id % 3 = 0, 'LOUD', 'calm') || id % 7 || ' ', int(1 + id % 11)) AS text"
    docs = spark.range(600).selectExpr(
        "id AS doc_id", text_expr, "int(id % 3 != 0) AS quality"
    )
    ensemble = fit_quality_rules(docs, docs, sample_rows=200)
    assert 0 < len(ensemble.weights) < 12
    assert "capital_share" in str(
        max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    )
    assert score_quality(docs, ensemble).filter("predicted != quality").count() == 0


def test_predicts_held_out_quality_without_label_leakage(
    spark, medium_dir, sample_documents
):
    result = document_quality(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = collect_sorted_tuples(result)
    assert [row[:2] for row in rows] == [
        (doc["doc_id"], is_held_out(doc["doc_id"])) for doc in sample_documents
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    quality_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and quality_by_id.get(doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    docs, labels = (
        corpus.read_table(spark, medium_dir, name).repartition(3)
        for name in ("documents", "labels")
    )
    flipped_labels = assign(
        labels, quality=f"if({held_out_sql('doc_id')}, 1 - quality, quality)"
    )
    assert_rows_equal(
        corpus.with_quality_scores(docs, flipped_labels).select("doc_id", "score"),
        [(row[0], row[2]) for row in rows],
    )


def test_scores_edge_case_rows_with_fixed_rules(odd_documents):
    ensemble = RuleEnsemble(
        -1.0, {(Condition("words", ">", 0.0), Condition("digit_share", "<=", 0.5)): 1.0}
    )
    intercept_only_score = 1 / (1 + math.e)
    expected = [
        (
            row[0],
            "id",
            *((intercept_only_score, 0) if row[0] in (0, 1, 2, 3) else (0.5, 1)),
        )
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        score_quality(odd_documents, ensemble).select(
            "doc_id", "id", "score", "predicted"
        ),
        expected,
    )
    assert score_quality(odd_documents.limit(0), ensemble).count() == 0


@pytest.mark.parametrize(
    ("labels", "odds"),
    [
        ([], 1),
        ([(5, 1), (5, 1), (0, 1), (4, None), (3, 7), (99, 0), (None, 0)], 3),
        ([(5, 1), (6, 0)], 1),
    ],
)
def test_uninformative_labels_yield_intercept_only_model(
    spark, odd_documents, labels, odds
):
    assert fit_quality_rules(
        odd_documents, table(spark, LABELS_SCHEMA, labels)
    ) == RuleEnsemble(math.log(odds), {})
