from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellmark.llm.queries import SOURCE_MIX_SQL
from dwellmark.storage.workspace import staged
from tests.llm.samples import EXTRA_COLUMNS, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import table


@pytest.fixture
def corpus_dir(spark, medium_dir, tmp_path):
    """Return a function that writes documents to a temporary directory and symlinks the sample labels into it."""

    def write_corpus(rows):
        table(spark, EDGE_CASE_SCHEMA, rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        (tmp_path / "labels.parquet").symlink_to(f"{medium_dir}/labels.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_transforms_previous_stage_output(
    spark, medium_dir, sample_documents, corpus_dir, monkeypatch
):
    quality_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    sample = [doc for doc in sample_documents if doc["doc_id"] >= 20]
    high_quality_ids, low_quality_ids = (
        {doc["doc_id"] for doc in sample if quality_by_id.get(doc["doc_id"]) == label}
        for label in (1, 0)
    )
    original_text = next(
        doc["text"]
        for doc in sample
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 3000
    )
    # Inject an exact duplicate, a near-duplicate, and text in a script absent from the labelled documents.
    unseen_script_text = "".join(
        chr(0x10D0 + ord(char) % 32) if char.isalpha() else char
        for char in original_text
    )
    injected_docs = [
        (5001, original_text),
        (5002, f"{original_text} More."),
        (5003, unseen_script_text),
    ]
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"], *EXTRA_COLUMNS)
        for doc in sample
    ]
    rows += [
        (doc_id, text, None, "web", *EXTRA_COLUMNS) for doc_id, text in injected_docs
    ]

    stage_outputs = []

    def stage_and_record(docs):
        stage_outputs.append(staged(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "staged", stage_and_record)
    encoded_df = corpus_pipeline.run(spark, corpus_dir([*rows, *EDGE_CASE_ROWS]))
    for stage_df in stage_outputs[:-1]:
        assert stage_df.columns == ["doc_id", "text", "lang", "source", *EXTRA_COLUMNS]
        assert {row[4:] for row in stage_df.collect()} == {tuple(EXTRA_COLUMNS)}
    quality_filtered, language_filtered, deduplicated, mixed, final = (
        Counter(row[0] for row in df.select("doc_id").collect()) for df in stage_outputs
    )
    assert len(high_quality_ids - quality_filtered.keys()) <= 0.02 * len(
        high_quality_ids
    ) and len(low_quality_ids & quality_filtered.keys()) <= 0.1 * len(low_quality_ids)
    assert (
        5003 in quality_filtered - language_filtered
        and (quality_filtered - language_filtered).total() <= 12
    )
    assert (
        deduplicated <= language_filtered <= quality_filtered
        and {5001, 5002} <= (language_filtered - deduplicated).keys()
        and set(deduplicated.values()) == {1}
    )
    connection = duckdb.connect()
    connection.register("documents", stage_outputs[2].toArrow())
    assert (
        final
        == mixed
        == Counter(
            {row[0]: row[-1] for row in connection.sql(SOURCE_MIX_SQL).fetchall()}
        )
        != deduplicated
    )
    assert (
        encoded_df.filter(
            "n_tokens = 0 OR octet_length(ids) != 4 * n_tokens OR decoded = ''"
        ).count()
        == 0
    )


def test_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).count() == 0
