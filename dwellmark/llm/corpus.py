"""Corpus table access, plus the models and settings shared by corpus queries and pipeline stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from dwellmark.llm.bpe import CompiledTokenizer, encode_texts
from dwellmark.llm.language import fit_languages, identify_languages
from dwellmark.llm.mixing import (
    compute_capped_targets,
    assign_cyclic_weights,
    source_sizes,
)
from dwellmark.llm.quality import fit_quality_rules, score_quality
from dwellmark.llm.sampling import is_held_out

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents using quality rules fitted on the training split of the labels."""
    return score_quality(docs, fit_quality_rules(docs, _exclude_held_out(labels)))


def with_languages(docs: DataFrame) -> DataFrame:
    """Identify each document's language using a model fitted on the training split."""
    return identify_languages(docs, fit_languages(_exclude_held_out(docs)))


def compute_mix_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Compute each source's current and target size using the default weights."""
    return compute_capped_targets(
        assign_cyclic_weights(source_sizes(docs, size), SOURCE_WEIGHTS),
        MIX_SIZE_RATIO,
        MAX_REPEATS,
    )


def with_word_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the word tokenizer, adding ``ids``, ``n_tokens`` and the round-tripped ``decoded`` text."""
    tokenizer = CompiledTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return encode_texts(docs, tokenizer, decode=True)


def _exclude_held_out(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT ({is_held_out('doc_id')})")
