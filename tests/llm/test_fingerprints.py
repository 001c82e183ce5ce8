from collections import Counter

import pyarrow as pa
import pytest

from dwellmark.llm.fingerprints import (
    add_fingerprints,
    fingerprint_similarity,
    weighted_minhash,
)
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, table


def generalised_jaccard(left: str, right: str) -> float:
    a = Counter(left.lower().split())
    b = Counter(right.lower().split())
    return (a & b).total() / (a | b).total()


def test_minhash_collision_rate_approximates_weighted_jaccard(sample_documents):
    texts = [doc["text"] for doc in sample_documents[:12]]
    pairs = [
        ("a", "a a a"),
        ("a " * 900 + "b", "a " * 300 + "b " * 100),
        ("a b", "B c"),
        ("a", "b"),
    ]
    pairs += [
        (text, text[: len(text) // 2] * 3 + next_text)
        for text, next_text in zip(texts, texts[1:], strict=False)
    ]
    signatures = weighted_minhash(
        pa.array([text for pair in pairs for text in pair]), 4000, 0
    )
    for pair, left, right in zip(pairs, signatures[::2], signatures[1::2], strict=True):
        assert (left == right).mean() == pytest.approx(
            generalised_jaccard(*pair), abs=0.03
        )


def test_fingerprint_is_independent_of_other_texts_in_batch(sample_documents):
    texts = pa.array([doc["text"] for doc in sample_documents[:40]])
    batch_signatures = weighted_minhash(texts, 128, 0)
    assert all(
        (weighted_minhash(texts[i : i + 1], 128, 0) == batch_signatures[i]).all()
        for i in range(len(texts))
    )


def test_similarity_compares_whole_samples_by_position(spark):
    pairs = [
        ("aaaabbbb", "aaaabbbb"),
        ("aaaabbbb", "aaaabbbc"),
        ("aaaabbbb", "bbbbaaaa"),
        ("aaaa", None),
    ]
    df = table(spark, "a string, b string", pairs)
    assert_rows_equal(
        df.select(fingerprint_similarity("a", "b")), [(1.0,), (0.5,), (0.0,), (None,)]
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents):
    def compute_fingerprint(text):
        return "".join(
            f"{sample:04x}"
            for sample in weighted_minhash(pa.array([text or ""]), 16, 0)[0]
        )

    result = add_fingerprints(
        odd_documents, {"score": "text", "other": "a.b"}, samples=16
    )
    assert_rows_equal(
        result.select("doc_id", "score", "other"),
        [
            (row[0], compute_fingerprint(row[1]), compute_fingerprint("a.b"))
            for row in EDGE_CASE_ROWS
        ],
    )
    assert compute_fingerprint(None) == compute_fingerprint(" \n") == "0" * 64
    assert add_fingerprints(odd_documents.limit(0)).count() == 0
