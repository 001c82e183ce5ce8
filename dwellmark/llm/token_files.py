"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending document id.

A corpus is a directory with two tables. Parquet serves only as the container format, so Spark can commit
them on any storage and after task failures:

- ``documents``: file names and rows are ordered by ``doc_id``. Each row has ``start`` (the document's
  token offset in the corpus), ``n_tokens``, the encoded ``bits`` and their ``checkpoints``.
- ``code``: each token id that occurs and its code ``length``. It is written last, so its presence marks
  the corpus as complete. See ``huffman`` for how the bits are derived from it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, struct

from dwellmark.functions.sql import named_columns, quote
from dwellmark.llm.batches import (
    add_columns,
    counts_to_offsets,
    iter_chunks,
    pack,
    spread,
    unpack,
)
from dwellmark.llm.huffman import (
    IDS_PER_BLOCK,
    MAX_CODE_LENGTH,
    HuffmanCode,
    block_counts,
    limited_code_lengths,
)
from dwellmark.llm.pieces import TOKEN_ID_DTYPE
from dwellmark.llm.slices import get_shuffle_partitions, with_id_slices
from dwellmark.operators.ordering import SLICE_COLUMN
from dwellmark.storage.workspace import staged

# Counts and codes are arrays indexed by id, so this bounds what is collected and sent to the tasks.
ID_LIMIT = 2**22

_CODEBOOK_SCHEMA = "id bigint, length int"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"


def write_token_files(
    rows: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    ids: str = "ids",
    max_bits: int = 20,
    files: int | None = None,
) -> None:
    """Write documents of packed token ids to a directory that does not already contain a corpus.

    The Huffman code is fitted on global token counts. Documents are encoded before the single shuffle, which
    partitions them into at most ``files`` id ranges (default: the session's number of shuffle partitions).

    Null ``ids`` are treated as an empty document. Null document ids sort last. Rows with duplicate document
    ids are all kept, ordered by their bits. Other columns are not written. Empty input produces an empty corpus.
    """
    spark = rows.sparkSession
    files = files or get_shuffle_partitions(rows)
    ids_expr = f"coalesce({quote(ids)}, X'')"
    docs = staged(
        rows.select(
            *named_columns(
                doc_id=f"bigint({quote(doc_id)})",
                n_tokens=f"octet_length({ids_expr}) DIV 4",
                ids=ids_expr,
            )
        )
    )
    code = fit_huffman_code(docs, max_bits)
    sliced = with_id_slices(docs, "doc_id", files)
    encoded = add_columns(
        sliced,
        col("ids"),
        partial(_encode, code),
        "checkpoints array<bigint>, bits binary",
    )
    partitioned = (
        encoded.drop("ids")
        .join(broadcast(_slice_offsets(sliced)), SLICE_COLUMN)
        .repartitionById(files, SLICE_COLUMN)
    )
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy(
        asc_nulls_last("doc_id"), "bits", "n_tokens"
    )
    running_total = F.sum("n_tokens").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (col("slice_start") + running_total - col("n_tokens")).alias("start")
    ordered = partitioned.select("doc_id", start, "n_tokens", "checkpoints", "bits")
    ordered.write.parquet(f"{path}/documents", compression="none")
    codebook = pa.table(
        {"id": code.ids.astype(np.int64), "length": code.lengths.astype(np.int32)}
    )
    spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and packed ``ids`` of every document in a corpus.

    Filters on the first three columns are pushed down, so only matching documents are decoded.
    """
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    code = HuffmanCode.canonical(
        codebook["id"].to_numpy(), codebook["length"].to_numpy()
    )
    encoded = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    decoded = add_columns(
        encoded,
        struct("n_tokens", "checkpoints", "bits"),
        partial(_decode_kernel, code),
        "ids binary",
    )
    return decoded.drop("checkpoints", "bits")


def fit_huffman_code(rows: DataFrame, max_bits: int) -> HuffmanCode:
    """Fit an optimal code, length-limited to ``max_bits``, on all packed ``ids``. Each task emits one count per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["ids"])
        ):
            ids, _ = unpack(chunk, TOKEN_ID_DTYPE)
            if ids.max(initial=0) >= ID_LIMIT:
                raise ValueError(f"token ids must be below {ID_LIMIT}")
            prev_totals = totals
            totals = np.bincount(ids, minlength=len(totals))
            totals[: len(prev_totals)] += prev_totals
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = rows.select("ids").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    counts = (
        partial_counts.groupBy("id")
        .agg(*named_columns(uses="sum(uses)"))
        .toArrow()
        .sort_by("id")
    )
    if not len(counts) <= 2**max_bits <= 2**MAX_CODE_LENGTH:
        raise ValueError(
            f"max_bits must be enough for {len(counts)} ids and at most {MAX_CODE_LENGTH}"
        )
    return HuffmanCode.canonical(
        counts["id"].to_numpy(),
        limited_code_lengths(counts["uses"].to_numpy(), max_bits),
    )


def _slice_offsets(sliced: DataFrame) -> DataFrame:
    """Return the starting token offset of each slice, with one row per output file."""
    sizes = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(*named_columns(size="sum(n_tokens)"))
        .toArrow()
        .sort_by(SLICE_COLUMN)
    )
    offsets = pa.table(
        {
            SLICE_COLUMN: sizes[SLICE_COLUMN],
            "slice_start": counts_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    return sliced.sparkSession.createDataFrame(offsets)


def _encode(code: HuffmanCode, packed: pa.Array) -> tuple[pa.Array, pa.Array]:
    ids, token_offsets = unpack(packed, TOKEN_ID_DTYPE)
    data, byte_offsets, checkpoints = code.encode(ids, token_offsets)
    block_offsets = counts_to_offsets(block_counts(np.diff(token_offsets)))
    return pa.LargeListArray.from_arrays(block_offsets, checkpoints), pack(
        data, byte_offsets
    )


def _decode_kernel(code: HuffmanCode, rows: pa.Array) -> list[pa.Array]:
    n_tokens, checkpoints, bits = rows.flatten()
    token_counts, (data, byte_offsets) = n_tokens.to_numpy(), unpack(bits)
    doc_indices, block_indices = spread(block_counts(token_counts))
    bit_offsets = 8 * byte_offsets[doc_indices] + checkpoints.flatten().to_numpy()
    block_sizes = np.minimum(
        token_counts[doc_indices] - block_indices * IDS_PER_BLOCK, IDS_PER_BLOCK
    )
    return [
        pack(
            code.decode(data, bit_offsets, block_sizes), counts_to_offsets(token_counts)
        )
    ]
