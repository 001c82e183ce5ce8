from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from dwellmark.llm import corpus
from dwellmark.llm.bpe import CompiledTokenizer, decode_ids
from dwellmark.llm.queries import bpe_round_trip
from tests.llm.samples import EDGE_CASE_ROWS, TEXT_LISTS_STRATEGY, packed
from tests.support import assert_rows_equal, get_physical_plan, table


@pytest.fixture(scope="module", params=[corpus.WORD_TOKENIZER, corpus.BYTE_TOKENIZER])
def library_and_compiled(request):
    path = corpus.resolve_tokenizer_path(request.param)
    return Tokenizer.from_file(str(path)), CompiledTokenizer.from_file(path)


@pytest.fixture(scope="module")
def by_library():
    reference = Tokenizer.from_file(
        str(corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER))
    )

    def round_trip(text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return len(ids), packed(ids), reference.decode(ids, skip_special_tokens=False)

    return round_trip


def make_bpe_tokenizer(merges, **options):
    vocab = dict.fromkeys(["a", "b", *map("".join, merges)])
    return Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)}, merges, **options
        )
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12))
def test_automaton_matches_reference_encodings_for_arbitrary_merges(index_pairs):
    vocab, merges = ["a", "b"], []
    for index_pair in index_pairs:
        left, right = (vocab[index % len(vocab)] for index in index_pair)
        if left + right not in vocab:
            vocab.append(left + right)
            merges.append((left, right))
    reference = make_bpe_tokenizer(merges)
    compiled = CompiledTokenizer.from_json(reference.to_str())
    words = [
        "".join(letters)
        for length in (0, 1, 4, 7)
        for letters in product("ab", repeat=length)
    ] + ["a?b"]
    assert compiled.encode(pa.array(words)).to_pylist() == [
        packed(reference.encode(word).ids) for word in words
    ]

    reachable_ids = [
        token_id
        for token_id, token in enumerate(vocab)
        if reference.encode(token).ids == [token_id]
    ]
    pairs = list(product(reachable_ids, repeat=2))
    expected = [
        reference.encode(vocab[first] + vocab[second]).ids == [first, second]
        for first, second in pairs
    ]
    assert compiled.automaton.has_arc(*np.array(pairs).T).tolist() == expected


@settings(deadline=None, max_examples=200)
@given(texts=TEXT_LISTS_STRATEGY)
def test_encode_and_decode_match_reference_for_arbitrary_text(
    library_and_compiled, texts
):
    reference, compiled = library_and_compiled
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = compiled.encoder()(pa.array(texts))
    assert encoded.to_pylist() == list(map(packed, expected))
    assert compiled.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_very_long_words(library_and_compiled):
    reference, compiled = library_and_compiled
    words = ["a" * 20_001, "-" * 9_999, "theresthing" * 3_000]
    assert compiled.encode(pa.array(words)).to_pylist() == [
        packed(reference.encode(word).ids) for word in words
    ]


def test_null_and_unknown_ids_decode_to_empty_string(spark, library_and_compiled):
    reference, compiled = library_and_compiled
    df = table(spark, "ids binary", [(None,), (packed([70, 2**31, 71]),)])
    assert_rows_equal(
        decode_ids(df, compiled).select("decoded"),
        [("",), (reference.decode([70, 71]),)],
    )


def test_rejects_dropout_and_out_of_order_merges():
    with pytest.raises(ValueError, match="dropout"):
        CompiledTokenizer.from_json(
            make_bpe_tokenizer([("a", "b")], dropout=0.5).to_str()
        )
    with pytest.raises(ValueError, match="before one of its parts"):
        CompiledTokenizer.from_json(
            make_bpe_tokenizer([("ab", "b"), ("a", "b")]).to_str()
        )


def test_sample_corpus_matches_reference_without_shuffle(
    spark, medium_dir, sample_documents, by_library
):
    result = bpe_round_trip(spark, medium_dir)
    expected = []
    for doc in sample_documents:
        n_tokens, ids, decoded = by_library(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                n_tokens,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert "Exchange" not in get_physical_plan(result)
    assert_rows_equal(result, expected)


def test_handles_edge_case_rows_and_empty_input(odd_documents, by_library):
    result = corpus.with_word_tokens(odd_documents).select(
        "doc_id", "rate", "n_tokens", "ids", "decoded"
    )
    assert_rows_equal(
        result, [(row[0], "rate", *by_library(row[1])) for row in EDGE_CASE_ROWS]
    )
    assert corpus.with_word_tokens(odd_documents.limit(0)).count() == 0
