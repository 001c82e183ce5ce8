import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dwellmark.llm import batches
from dwellmark.llm.sampling import bounded_sample
from dwellmark.llm.slices import with_id_slices
from dwellmark.llm.words import split_words
from dwellmark.operators.ordering import SLICE_COLUMN
from tests.support import get_physical_plan, table, collect_sorted_tuples


def test_chunks_are_bounded_and_complete(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1000)
    texts = pa.array(["x" * size for size in (0, 5000, 10, *[90] * 100, 999, 3000)])
    chunks = list(batches.iter_chunks(texts))
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks)


@given(st.lists(st.binary()), st.integers(0, 3))
def test_pack_unpack_round_trips_sliced_arrays(values, offset):
    sliced = pa.array(values, pa.binary())[offset:]
    assert batches.pack(*batches.unpack(sliced)).to_pylist() == values[offset:]


def test_split_words_ignores_trailing_buffer_bytes():
    # The last byte is intentionally invalid UTF-8 and lies past the string's end offset.
    text = batches.pack(np.frombuffer(b"a \xff", np.uint8), np.array([0, 2])).view(
        pa.large_string()
    )
    assert split_words(text).distinct.to_pylist() == ["a"]


def test_kernel_is_evaluated_once_and_receives_valid_utf8(spark):
    def compute_lengths(texts):
        return [np.array(list(map(len, texts.to_pylist())))]

    # The bytes are intentionally invalid UTF-8.
    df = spark.range(1).selectExpr("string(X'61FF62') AS text", "'old' AS N")
    result = batches.add_columns(
        df, batches.text_or_empty("text"), compute_lengths, "n bigint"
    ).filter("n > 1")
    assert (result.columns, result.select("n").first()[0]) == (["text", "n"], 3)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1


def test_sample_is_bounded_deterministic_and_robust_to_key_skew(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "if(id < 3, 'rare', 'usual') AS g"
    )
    for group_column, expected_size in ((None, 20), ("g", 23)):
        sample = collect_sorted_tuples(
            bounded_sample(df, "k", 20, group_column).select("k")
        )
        assert len(sample) == expected_size and sample == collect_sorted_tuples(
            bounded_sample(df.repartition(5), "k", 20, group_column).select("k")
        )


def test_id_slices_are_monotonic_beyond_double_precision(spark):
    ids = [*range(-50, 50), *range(2**62, 2**62 + 3000, 10), None]
    slice_by_id = dict(
        collect_sorted_tuples(
            with_id_slices(table(spark, "i bigint", zip(ids)), "i", 6).select(
                "i", SLICE_COLUMN
            )
        )
    )
    slice_indices = [slice_by_id[i] for i in ids]
    assert (
        slice_indices == sorted(slice_indices)
        and 3 <= len(set(slice_indices))
        and max(slice_indices) < 6
    )
