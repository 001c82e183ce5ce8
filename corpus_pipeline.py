"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables,
and processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from dwellmark.llm import corpus
from dwellmark.llm.jaccard_join import drop_near_duplicates
from dwellmark.llm.language import UNDETERMINED
from dwellmark.llm.mixing import mix_sources, word_count
from dwellmark.session import session_builder
from dwellmark.storage.workspace import staged

# Keep a document only if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    scored_df = corpus.with_quality_scores(
        _nest_document(docs, "doc_id", "text"),
        corpus.read_table(spark, sf_dir, "labels"),
    )
    return scored_df.filter("predicted = 1").select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are not confidently classified as one of the corpus languages."""
    predictions_df = corpus.with_languages(
        _nest_document(docs, "doc_id", "text", "lang")
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions_df.filter(is_known).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to match its target weight."""
    return mix_sources(docs, corpus.compute_mix_targets(docs, word_count()))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its packed BPE ``ids``, the token count and the round-tripped ``decoded`` text."""
    return corpus.with_word_tokens(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training corpus."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.corpus).write.parquet(
        arguments.output
    )


def _nest_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the input columns and nest the full row in ``document`` so operator outputs cannot overwrite it."""
    return docs.select(*input_cols, struct("*").alias("document"))


if __name__ == "__main__":
    main()
