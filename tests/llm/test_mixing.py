import random
from fractions import Fraction

import duckdb
import pytest

from dwellmark.llm import corpus
from dwellmark.llm.mixing import (
    compute_capped_targets,
    assign_cyclic_weights,
    mix_sources,
    word_count,
)
from dwellmark.llm.queries import SOURCE_MIX_SQL, source_mix
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
TARGETS_SCHEMA = "source string, source_size bigint, target double"


def compute_expected_targets(sources, share):
    targets, pending_sources, remaining_budget = (
        {},
        list(sources),
        share * sum(size for _, size, _ in sources),
    )
    while pending_sources:
        budget_per_weight = Fraction(remaining_budget) / sum(
            weight for _, _, weight in pending_sources
        )
        capped_sources = [
            source
            for source in pending_sources
            if source[2] * budget_per_weight > 2 * source[1]
        ]
        targets |= {
            name: min(2 * size, weight * budget_per_weight)
            for name, size, weight in capped_sources or pending_sources
        }
        remaining_budget -= sum(2 * size for _, size, _ in capped_sources)
        pending_sources = [
            source for source in pending_sources if source[0] not in targets
        ]
    return [(name, size, float(targets[name])) for name, size, _ in sources]


@pytest.mark.parametrize("share", [0.25, 1.5, 3])
def test_capped_targets_match_iterative_redistribution(spark, no_broadcasts, share):
    rng = random.Random(5)
    sources = [
        (f"s{i}", rng.choice([0, 10, 10, rng.randrange(5000)]), rng.randint(1, 3))
        for i in range(300)
    ]
    assert_rows_equal(
        compute_capped_targets(table(spark, SOURCES_SCHEMA, sources), share, 2),
        compute_expected_targets(sources, share),
    )


def test_null_or_negative_weight_gets_zero_target(spark):
    sources = table(
        spark, SOURCES_SCHEMA, [("a", 10, None), ("b", 10, -1), ("c", 80, 1)]
    )
    assert_rows_equal(
        compute_capped_targets(sources, 1, 2),
        [("a", 10, 0.0), ("b", 10, 0.0), ("c", 80, 100.0)],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = table(spark, "source string", zip([None, "é", "a", "Z", "🏠", "￿"]))
    expected = [
        ("Z", 3.0),
        ("a", 1.0),
        ("é", 2.0),
        ("￿", 3.0),
        ("🏠", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(assign_cyclic_weights(sources, (3, 1, 2)), expected)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = table(spark, "text string", zip([None, " ", "a b\x0bc\r\nd "]))
    assert_rows_equal(texts.select(word_count()), [(0,), (0,), (3,)])


def test_fractional_rate_adds_extra_copy_to_matching_fraction_of_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'hot' AS source")
    mixes = [
        mix_sources(docs, table(spark, TARGETS_SCHEMA, [("hot", 100, 230)]), seed=seed)
        for seed in (0, 1)
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(
        mixes[0]
    ) and collect_sorted_tuples(mixes[0]) != collect_sorted_tuples(mixes[1])
    copy_count_histogram = dict(
        collect_sorted_tuples(
            mixes[0]
            .groupBy("doc_id")
            .count()
            .toDF("doc_id", "copies")
            .groupBy("copies")
            .count()
        )
    )
    assert copy_count_histogram == pytest.approx({2: 14_000, 3: 6_000}, abs=200)


def test_sample_corpus_with_nulls_matches_reference_sql(spark, medium_dir, tmp_path):
    null_injection_exprs = (
        f"if(doc_id % {step} = 0, NULL, {column}) AS {column}"
        for column, step in (("text", 31), ("source", 3))
    )
    corpus.read_table(spark, medium_dir, "documents").selectExpr(
        "doc_id", *null_injection_exprs
    ).write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(
        str(tmp_path / "documents.parquet" / "*.parquet")
    ).create_view("documents")
    result = source_mix(spark, str(tmp_path)).toArrow()
    expected = connection.sql(SOURCE_MIX_SQL).to_arrow_table()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(result, collect_sorted_tuples(expected))
    assert sum(result["taken"].to_pylist()) == pytest.approx(
        1.5 * sum(result["size"].to_pylist()), rel=0.05
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents):
    mixed_df = mix_sources(
        odd_documents, table(spark, TARGETS_SCHEMA, [("web", 5, 5), (None, 5, 10)])
    )
    assert mixed_df.columns == odd_documents.columns
    assert_rows_equal(
        mixed_df, [*EDGE_CASE_ROWS, *(row for row in EDGE_CASE_ROWS if row[3] is None)]
    )
    for no_words_df in (odd_documents.limit(0), odd_documents.filter("doc_id < 3")):
        assert (
            mix_sources(
                no_words_df, corpus.compute_mix_targets(no_words_df, word_count())
            ).count()
            == 0
        )
