"""Test the corpus pipeline end to end, and every query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    load_reference_tokenizer,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_rows, write_tables
from tidewheel.llm import queries
from tidewheel.session import create_literal_table, materialize


def test_stages_produce_expected_rows_and_preserve_schema(spark):
    text = " ".join(generate_words(0, 300))
    rejected = [(1, None, "en", "a"), (2, "", None, None), (3, "12 34", "en", "a")]
    duplicates = [
        (5, text, "en", "b"),
        (6, f"{text} end".upper(), None, "a"),
        (4, text, "en", "a"),
    ]
    clean = [
        (4, text, "en", "a"),
        (None, " ".join(generate_words(1, 20_000)), None, "a"),
    ]
    null_source_rows = [
        (doc_id, " ".join(generate_words(doc_id, 2030)), "en", None)
        for doc_id in range(10, 30)
    ]
    schema = "doc_id bigint, text string, lang string, source string"
    docs = with_conflicting_columns(
        create_literal_table(
            spark, rejected + duplicates + clean + null_source_rows, schema
        )
    )

    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        id_counts[name] = Counter(
            row["doc_id"] for row in collect_rows(docs.select("doc_id"))
        )
    assert id_counts["language_id"] == Counter(
        row[0] for row in duplicates + clean + null_source_rows
    )
    assert id_counts["near_dedup"] == Counter(
        row[0] for row in clean + null_source_rows
    )
    # Source "a" is capped at twice its 20,300 words, leaving 50,750 of the 91,350 total for the 2,030-word documents.
    assert (
        id_counts["mix_sources"][4],
        id_counts["mix_sources"][None],
        id_counts["mix_sources"].total(),
    ) == (2, 2, 4 + 25)
    assert id_counts["bpe_encode"] == id_counts["mix_sources"]
    assert docs.where("NOT round_trips").isEmpty()
    assert (
        docs.where("doc_id = 4").first().token_ids
        == load_reference_tokenizer(queries.BYTE_TOKENIZER).encode(text).ids
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_record_digests,
        queries.url_verdicts,
        queries.source_mix,
        queries.near_duplicate_groups,
        queries.bpe_round_trip,
        queries.document_languages,
        queries.document_token_counts,
        queries.document_perplexities,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert (
        collect_rows(
            query(spark, write_tables(tmp_path, documents=[], pages=[], embeddings=[]))
        )
        == []
    )
