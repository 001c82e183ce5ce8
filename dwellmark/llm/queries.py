"""Queries that run the operators on the full tables in a corpus directory. Each takes ``(spark, corpus_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dwellmark.functions.sql import named_columns
from dwellmark.llm import corpus
from dwellmark.llm.chat import render_speaker_perspectives
from dwellmark.llm.corpus import read_table
from dwellmark.llm.jaccard_join import find_similarity_classes
from dwellmark.llm.main_text import extract_main_text
from dwellmark.llm.mixing import mix_sources, word_count
from dwellmark.llm.neighbours import nearest_neighbours
from dwellmark.llm.sampling import is_held_out
from dwellmark.llm.token_files import read_token_files, write_token_files
from dwellmark.llm.tokenizing import tokenize
from dwellmark.operators.joins import materialize_lookup
from dwellmark.storage.workspace import scratch_folder, staged

_HELD_OUT_EXPR = f"{is_held_out('doc_id')} AS held_out"

# DuckDB SQL equivalent of source_mix. It caps sources iteratively, whereas the Spark query uses a closed form.
SOURCE_MIX_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), shares(step, share) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5::DOUBLE * sum(source_size) - sum(if(weight * share > 2 * source_size, 2 * source_size, 0)))
            / sum(if(weight * share > 2 * source_size, 0, weight))
        FROM sources)
    FROM shares WHERE step <= (SELECT count(*) FROM sources)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares))::DOUBLE AS target
    FROM sources
), drawn AS (
    SELECT doc_id, size, source_size, target, coalesce(target / nullif(source_size, 0), 0) AS rate,
        ('0x' || md5(concat_ws(':', '0', doc_id))[:13])::BIGINT / pow(16, 13) AS draw,
        floor(rate)::BIGINT + (draw < rate % 1)::BIGINT AS copies
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
)
SELECT doc_id, size, source_size, target, copies * size AS taken, copies FROM drawn
"""


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions = corpus.with_languages(read_table(spark, corpus_dir, "documents"))
    return predictions.selectExpr("doc_id", _HELD_OUT_EXPR, "lang_pred", "score")


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = corpus.with_quality_scores(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )
    return scored.selectExpr("doc_id", _HELD_OUT_EXPR, "score", "predicted")


def rotated_dialogues(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return render_speaker_perspectives(read_table(spark, corpus_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (five-word shingles, similarity threshold 0.8)."""
    return find_similarity_classes(read_table(spark, corpus_dir, "documents")).drop(
        "n_rows"
    )


def token_file_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    tokenizer_path = corpus.resolve_tokenizer_path(corpus.BYTE_TOKENIZER, tokenizer_dir)
    output_dir = scratch_folder(spark)
    write_token_files(
        tokenize(
            read_table(spark, corpus_dir, "documents"), tokenizer_path, corpus.END_ID
        ),
        output_dir,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    tokens = corpus.with_word_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )
    return tokens.select(
        "doc_id",
        "n_tokens",
        *named_columns(
            ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's source size and target, and the number of words it contributes to the mix."""
    doc_sizes = staged(
        read_table(spark, corpus_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    targets = corpus.compute_mix_targets(doc_sizes, col("size"))
    sampled_totals = (
        mix_sources(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(*named_columns(taken="sum(size)", copies="count(*)"))
    )
    with_targets = doc_sizes.join(
        materialize_lookup(targets.withColumnRenamed("source", "aimed")),
        expr("source <=> aimed"),
    )
    with_totals = with_targets.join(sampled_totals, "doc_id", "left").fillna(
        0, ["taken", "copies"]
    )
    return with_totals.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
