import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmark.llm import jaccard_join
from dwellmark.llm.chosen_paths import ChosenPathConfig
from dwellmark.llm.cliques import is_central
from dwellmark.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from dwellmark.llm.queries import near_duplicate_classes
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id bigint, text string"


def cluster_by_brute_force(
    texts: list[str], shingle_width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    """Return (doc ID, class ID, link count) for each text using all-pairs Jaccard similarity."""
    shingle_sets = []
    for words in (text.lower().split() for text in texts):
        shingle_sets.append(
            {
                hash(tuple(words[i : i + shingle_width]))
                for i in range(max(len(words) - shingle_width + 1, bool(words)))
            }
        )
    class_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b)):
            intersection_size = len(a & b)
            if 100 * intersection_size >= threshold_percent * (
                len(a) + len(b) - intersection_size
            ):
                link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
                low, high = sorted((class_ids[i], class_ids[j]))
                class_ids = (
                    class_ids
                    if low == high
                    else [
                        low if class_id == high else class_id for class_id in class_ids
                    ]
                )
    return list(zip(range(len(shingle_sets)), class_ids, link_counts, strict=True))


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_documents):
    assert_rows_equal(
        near_duplicate_classes(spark, medium_dir),
        cluster_by_brute_force([doc["text"] for doc in sample_documents]),
    )


def test_matches_brute_force_with_small_buckets_and_blocks(
    spark, monkeypatch, no_broadcasts
):
    rng = random.Random(3)

    def generate_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    # Synthetic texts: a near-duplicate cluster, exact duplicates, a chain of overlapping texts,
    # a shared passage, and pairs at and below the threshold.
    original = generate_words(120)
    chain = generate_words(400)
    passage = generate_words(40)
    at_threshold = generate_words(104)
    below_threshold = generate_words(104)
    texts = [
        [word if rng.random() > 0.012 else "edit" for word in original]
        for _ in range(150)
    ]
    texts += [original] * 100 + [
        chain[start : start + 100] for start in range(0, 300, 9)
    ]
    texts += [passage + generate_words(25) for _ in range(120)] + [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 2000)
    result = find_similarity_classes(
        table(spark, SCHEMA, enumerate(texts)),
        ChosenPathConfig(small_bucket=8, depth=4),
    )
    assert_rows_equal(result.drop("n_rows"), cluster_by_brute_force(texts))


@given(
    st.lists(st.sets(st.integers(0, 59), max_size=6), min_size=2),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
)
def test_all_pairs_of_central_sets_meet_similarity_threshold(differences, threshold):
    centre = set(range(40))
    token_sets = [centre ^ difference for difference in differences]
    central_sets = [
        tokens
        for tokens in token_sets
        if is_central(np.array(sorted(tokens)), np.arange(40), threshold)
    ]
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(central_sets, 2)
    )


def test_links_within_clique_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    # Synthetic texts: variants of one page with a unique last word, some exact duplicates,
    # and a truncated version that matches only half of the variants.
    page = [f"w{i}" for i in range(104)]
    texts = [
        [*page, f"stamp{i}"] if i % 2 else [*page[:-1], f"stamp{i}"] for i in range(600)
    ]
    texts = [" ".join(text) for text in [*texts, *texts[:30], page[:84]]]
    original_compare = jaccard_join._compared_links
    compared_row_counts = []

    def compare_spy(tiles, *args):
        compared_row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "_compared_links", compare_spy)
    assert_rows_equal(
        find_similarity_classes(table(spark, SCHEMA, enumerate(texts))).drop("n_rows"),
        cluster_by_brute_force(texts),
    )
    assert compared_row_counts[0] < 2 * len(texts)


def test_recall_at_threshold_meets_target(spark):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(1500)
        for size in (20, 40)
    ]
    config = ChosenPathConfig(threshold=0.5, recall=0.9, depth=1)
    result = find_similarity_classes(
        table(spark, SCHEMA, enumerate(texts)), config, width=1
    )
    assert 0.88 <= result.selectExpr("avg(n_links)").first()[0] < 1
    assert (
        config.runs
        < ChosenPathConfig(0.5, 0.99, depth=1).runs
        < ChosenPathConfig(0.5, 0.99, depth=5).runs
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="must lie in"):
        ChosenPathConfig(recall=1)
    with pytest.raises(ValueError, match="cannot reach"):
        ChosenPathConfig(threshold=0.01)


def test_handles_edge_case_rows(spark):
    near_duplicate_row = (9, LONG_TEXT + " end", *EDGE_CASE_ROWS[1][2:])
    duplicate_id_row = (4, "other", *EDGE_CASE_ROWS[4][2:])
    docs = table(
        spark, EDGE_CASE_SCHEMA, [*EDGE_CASE_ROWS, near_duplicate_row, duplicate_id_row]
    )
    singleton_rows = [(doc_id, doc_id, 0, 1) for doc_id in (0, 1, 2, 3, 7)]
    linked_rows = [(5, 5, 1, 2), (6, 5, 1, 1), (8, 8, 1, 1), (9, 8, 1, 1)]
    assert_rows_equal(
        find_similarity_classes(docs), [*singleton_rows, (4, 4, 0, 2), *linked_rows]
    )
    deduplicated_df = drop_near_duplicates(
        table(spark, EDGE_CASE_SCHEMA, [*EDGE_CASE_ROWS, near_duplicate_row])
    )
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df, {row for row in EDGE_CASE_ROWS if row[0] != 6})


def test_handles_empty_input(odd_documents):
    assert drop_near_duplicates(odd_documents.limit(0)).count() == 0
