"""Test language spans on handwritten texts, Viterbi decoding against brute force, and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, write_tables
from tidewheel.errors import DataQualityError
from tidewheel.llm import queries
from tidewheel.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    viterbi,
)
from tidewheel.session import create_literal_table

# Synthetic test sentences.
ENGLISH = "The weather is nice today and the children are playing in the garden with their friends"
GERMAN = "Das Wetter ist heute schön und die Kinder spielen draußen mit ihren Freunden"
RUSSIAN = "Сегодня хорошая погода и дети играют в саду"
THAI = "วันนี้อากาศดี"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (THAI, None),
        (None, "xx"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_literal_table(spark, rows, "text string, lang string")
        )
    )


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 3, 0, 7, 1, 7, 5, 0])
    scores = rng.normal(0, 2, (3, 20)).astype(np.float32)
    index = rng.integers(20, size=offsets[-1])
    path = viterbi(scores, index, offsets, penalty)

    def score_path(states, words):
        return scores[list(states), words].sum() - penalty * sum(
            a != b for a, b in pairwise(states)
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(states, index[start:end])
            for states in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], index[start:end]) == pytest.approx(
            best_score, abs=1e-4
        )


def test_multilingual_text_is_segmented_into_spans(spark, model):
    text = f"😀 {ENGLISH}. {GERMAN.upper()}!{RUSSIAN}{THAI} 12 {ENGLISH}."
    [row] = collect_rows(identify_languages(documents(spark, [text]), model))
    spans = [(text[span["start"] : span["end"]], span["lang"]) for span in row["spans"]]
    assert spans == [
        (ENGLISH, "en"),
        (GERMAN.upper(), "de"),
        (RUSSIAN, "ru"),
        (THAI, "und"),
        (ENGLISH, "en"),
    ]
    letter_counts = [len(span_text.replace(" ", "")) for span_text, _ in spans]
    assert (row["lang_pred"], row["score"]) == (
        "en",
        pytest.approx(2 * letter_counts[0] / sum(letter_counts)),
    )


def test_single_foreign_word_switches_language_only_with_low_penalty(spark, model):
    docs = documents(spark, [f"{ENGLISH} mit {ENGLISH}"])
    assert [
        len(collect_by_id(identify_languages(docs, model, penalty), "spans")[0])
        for penalty in (1, 30)
    ] == [3, 1]


def test_edge_case_texts_get_valid_predictions(spark, model):
    texts = [None, "", "12 … 3", "\u0301", THAI, f"{GERMAN} " * 3000, *ODD_TEXTS]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    rows = sorted(collect_rows(predictions_df), key=lambda row: row["doc_id"])
    assert [(row["lang_pred"], row["score"]) for row in rows[:6]] == [
        *[("und", 0)] * 4,
        ("en", 0),
        ("de", 1),
    ]
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)


def test_filter_returns_unmodified_rows_in_allowed_languages(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [ENGLISH, GERMAN, THAI, None, ENGLISH])
    )
    assert collect_by_id(filter_by_language(docs, model), "doc_id") == [0, 1, 4]
    assert collect_rows(filter_by_language(docs, model, ["de"])) == collect_rows(
        docs.where("doc_id = 1")
    )


def test_high_cardinality_label_column_is_rejected(spark):
    with pytest.raises(DataQualityError):
        fit_language_model(spark.range(300).selectExpr("'word' AS text", "id AS lang"))


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    held_out = collect_rows(
        queries.document_languages(spark, sample_dir).where("held_out")
    )
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.1)
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.97
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    sf_dir = write_tables(
        tmp_path, documents=[{"doc_id": 5, "text": ENGLISH, "lang": "en"}]
    )
    [row] = collect_rows(queries.document_languages(spark, sf_dir))
    assert (row["held_out"], row["lang_pred"], row["score"]) == (True, "und", 0)
