import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.functions.sql import assign
from dwellmark.llm import corpus, language
from dwellmark.llm.language import PhraseParser, fit_languages, identify_languages
from dwellmark.llm.queries import document_languages
from dwellmark.llm.sampling import is_held_out as held_out_sql
from tests.llm.samples import EDGE_CASE_ROWS, is_held_out
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)


def count_phrases_by_search(text: bytes, training_text: bytes) -> int:
    count, phrase = 0, b""
    for offset, byte in enumerate(text):
        phrase += bytes([byte])
        if offset % language.SEGMENT_BYTES == 0 or phrase not in training_text:
            count, phrase = count + 1, bytes([byte])
    return count


@settings(deadline=None)
@given(
    st.text("abé ", min_size=1),
    st.lists(st.text("abcé ", min_size=1), min_size=1),
    st.sampled_from([1, 200]),
)
def test_automaton_phrase_counts_match_substring_search(training_text, texts, repeats):
    texts = [text * repeats for text in texts]
    text_indices, steps = language.split_segments(pa.array(texts))
    phrase_counts = PhraseParser.of(training_text.encode()).count_phrases(steps)
    for index, text in enumerate(texts):
        assert phrase_counts[text_indices == index].sum() == count_phrases_by_search(
            text.encode(), training_text.encode()
        )


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_dir, sample_documents
):
    result = document_languages(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = collect_sorted_tuples(result)
    assert [row[:2] for row in rows] == [
        (doc["doc_id"], is_held_out(doc["doc_id"])) for doc in sample_documents
    ]
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(rows, sample_documents, strict=True)
        if row[1]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98 and all(
        0 <= row[3] <= 1 for row in rows
    )

    docs = corpus.read_table(spark, medium_dir, "documents").repartition(3)
    mislabelled_docs = assign(docs, lang=f"if({held_out_sql('doc_id')}, 'xx', lang)")
    refit_result = corpus.with_languages(mislabelled_docs).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows_equal(
        refit_result,
        [(doc_id, predicted, score) for doc_id, _, predicted, score in rows],
    )


def test_handles_non_latin_scripts_and_ties(spark):
    # Synthetic sentences. Two labels intentionally share the same text to force a tie.
    sentences = [("ru", "Кошка сидит на окне"), ("ja", "猫が窓に座っている")]
    sentences += [("b", "same text"), ("a", "same text")]
    parsers = fit_languages(table(spark, "lang string, text string", sentences))
    result = identify_languages(
        table(spark, "text string", [("НА ОКНЕ",), ("窓に猫",), ("Same!",)]), parsers
    )
    assert_rows_equal(
        result.selectExpr("lang_pred", "score > 0.5"),
        [("ru", True), ("ja", True), ("a", False)],
    )


def test_unknown_language_scores_low(spark, small_dir):
    parsers = fit_languages(corpus.read_table(spark, small_dir, "documents"))
    unknown_language_df = table(
        spark, "text string", [("αβγ δεζη θικ " * 300,), ("qxzj vkwq jjzx " * 300,)]
    )
    assert (
        identify_languages(unknown_language_df, parsers)
        .selectExpr("max(score)")
        .first()[0]
        < 0.01
    )


def test_model_stays_within_byte_budget(spark, small_dir):
    parsers = fit_languages(
        corpus.read_table(spark, small_dir, "documents"), total_bytes=4000
    )
    assert {lang: parser.length for lang, parser in parsers.items()} == dict.fromkeys(
        ["de", "en", "es", "fr"], 1000
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents):
    parsers = fit_languages(odd_documents)
    empty_df = odd_documents.limit(0)
    result = identify_languages(odd_documents, parsers)
    expected = [
        (row[0], "a.b", *(("und", 0) if row[0] in (0, 1, 2, 3) else ("en", 1)))
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        result.selectExpr("doc_id", "`a.b`", "lang_pred", "ceil(score)"), expected
    )
    assert identify_languages(empty_df, parsers).count() == 0
    untrained_result = identify_languages(odd_documents, fit_languages(empty_df))
    assert_rows_equal(
        untrained_result.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )
