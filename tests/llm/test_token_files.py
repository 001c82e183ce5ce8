import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from dwellmark.llm import corpus
from dwellmark.llm.huffman import IDS_PER_BLOCK, HuffmanCode, limited_code_lengths
from dwellmark.llm.queries import token_file_round_trip
from dwellmark.llm.token_files import read_token_files, write_token_files
from dwellmark.llm.tokenizing import build_library_encoder, tokenize
from tests.llm.samples import EDGE_CASE_ROWS, TEXT_LISTS_STRATEGY, packed
from tests.support import assert_rows_equal, get_physical_plan, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return corpus.resolve_tokenizer_path(corpus.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module", params=["plain", "prefix space", "words"])
def library_and_encoder(request, tokenizer_file):
    path = (
        corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER)
        if request.param == "words"
        else tokenizer_file
    )
    tokenizer = Tokenizer.from_file(str(path))
    if request.param == "prefix space":
        tokenizer.pre_tokenizer.add_prefix_space = True
    return tokenizer, build_library_encoder(tokenizer.to_str())


def build_expected_layout(tokenizer, docs):
    """Yield (doc_id, start offset, token count, packed token IDs) for each document in input order."""
    offset = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), packed(ids)
        offset += len(ids)


@settings(deadline=None, max_examples=300)
@given(texts=TEXT_LISTS_STRATEGY)
def test_piecewise_tokenization_matches_full_text_tokenization(
    library_and_encoder, texts
):
    tokenizer, encoder = library_and_encoder
    expected = [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    codes = [
        c
        for c in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in c) <= 1
    ]
    lengths = limited_code_lengths(np.array(counts), max_bits)
    assert (
        tuple(lengths) in codes and lengths @ counts == (np.array(codes) @ counts).min()
    )


def test_canonical_huffman_code_emits_expected_bits():
    code = HuffmanCode.canonical(np.array([9, 4, 7, 5]), np.array([3, 2, 1, 3]))
    data, byte_bounds, checkpoints = code.encode(
        np.array([7, 4, 5, 9, 9]), np.array([0, 4, 4, 5])
    )
    assert (data.tolist(), byte_bounds.tolist()) == (
        [0b0_10_110_11, 0b1_0000000, 0b111_00000],
        [0, 2, 2, 3],
    )
    assert checkpoints.tolist() == [0, 0]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently_from_checkpoints(max_bits):
    code = HuffmanCode.canonical(
        np.arange(40), limited_code_lengths(2 ** np.arange(40), max_bits)
    )
    assert code.lengths.max() == max_bits
    ids = np.random.default_rng(0).integers(40, size=3 * IDS_PER_BLOCK + 5)
    data, _, checkpoints = code.encode(ids, np.array([0, len(ids)]))
    for checkpoint, block in zip(
        checkpoints, np.split(ids, IDS_PER_BLOCK * np.arange(1, 4)), strict=True
    ):
        assert (
            code.decode(data, np.array([checkpoint]), np.array([len(block)])) == block
        ).all()


def test_sample_corpus_round_trip_matches_reference_tokenizer(
    spark, medium_dir, sample_documents, library
):
    expected = build_expected_layout(
        library, ((doc["doc_id"], doc["text"]) for doc in sample_documents)
    )
    assert_rows_equal(
        token_file_round_trip(spark, medium_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_edge_case_rows_are_written_in_doc_id_order(
    spark, odd_documents, tokenizer_file, library, tmp_path
):
    write_token_files(
        tokenize(odd_documents.repartition(3), tokenizer_file, 2),
        str(tmp_path),
        files=4,
    )
    sorted_docs = sorted(
        (row[:2] for row in EDGE_CASE_ROWS), key=lambda row: (row[0] is None, row[0])
    )
    stored_df = read_token_files(spark, str(tmp_path))
    assert_rows_equal(stored_df, build_expected_layout(library, sorted_docs))
    assert "EqualTo(doc_id,5)" in get_physical_plan(stored_df.filter("doc_id = 5"))
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    assert len(files) > 2
    assert [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()] == [
        row[0] for row in sorted_docs
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, packed([7] * 300)), (3, b"")]])
def test_empty_or_single_symbol_corpus_round_trips_and_rejects_overwrite(
    spark, tmp_path, rows
):
    docs_df = table(spark, "doc_id bigint, ids binary", rows)
    write_token_files(docs_df, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path))
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)).select("doc_id", "ids"),
        [(i, ids or b"") for i, ids in rows],
    )
