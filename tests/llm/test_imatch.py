"""Test I-Match fingerprints against their underlying term sets."""

import math
from collections import Counter
from itertools import combinations
from string import punctuation

import pytest

from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tidewheel.llm.imatch import IMatch, IMatchSettings, fingerprint_similarity
from tidewheel.session import create_literal_table

SETTINGS = IMatchSettings(min_idf=math.log(4), max_idf=math.log(90))
BASE = generate_words(0, 400)
VARIANTS = [
    BASE,
    [word.upper() + "," for word in reversed(BASE * 2)],
    [*BASE, "unheard"],
    BASE[:-12],
    generate_words(1, 400),
]
TEXTS = [
    *map(" ".join, VARIANTS),
    *ODD_TEXTS,
    *(" ".join(generate_words(seed, 300)) for seed in range(10, 190)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, [*TEXTS, " ".join(generate_words(2, 100_000, vocabulary=50))])
    )


@pytest.fixture(scope="module")
def imatch(docs):
    return IMatch.fit(docs, SETTINGS)


@pytest.fixture(scope="module")
def prints(docs, imatch):
    return collect_by_id(imatch.fingerprint(docs), "fingerprint")


def test_first_hash_identifies_terms_within_idf_range(docs, imatch, prints):
    term_sets = [
        {word.strip(punctuation) or word for word in words_of(text)}
        for text in collect_by_id(docs, "text")
    ]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        term
        for term, n in doc_freqs.items()
        if SETTINGS.min_idf <= math.log(len(term_sets) / n) <= SETTINGS.max_idf
    }
    hashed_terms = [
        terms & lexicon if len(terms & lexicon) >= SETTINGS.min_terms else terms
        for terms in term_sets
    ]
    assert imatch.lexicon.count() == len(lexicon) > 0
    for i, j in combinations(range(len(term_sets)), 2):
        assert (prints[i][:16] == prints[j][:16]) == (
            hashed_terms[i] == hashed_terms[j]
        )


def test_subset_hashes_tolerate_edit_that_changes_first_hash(spark, prints):
    pairs_df = create_literal_table(
        spark,
        [(i, prints[0], prints[i]) for i in range(5)],
        "doc_id int, a string, b string",
    )
    same, reordered, with_noise, shortened, unrelated = collect_by_id(
        pairs_df.withColumn("near", fingerprint_similarity("a", "b")), "near"
    )
    assert same == reordered == with_noise == 1 > shortened > unrelated == 0
    assert prints[0][:16] != prints[3][:16]


def test_non_broadcast_lexicon_produces_same_fingerprints(docs, imatch, prints):
    joined_df = IMatch(imatch.lexicon, SETTINGS, max_broadcast_terms=0).fingerprint(
        docs
    )
    assert joined_df.columns == docs.columns
    assert collect_by_id(joined_df, "fingerprint") == prints


def test_empty_lexicon_still_distinguishes_texts(spark):
    imatch = IMatch.fit(documents(spark, []))
    assert collect_by_id(imatch.fingerprint(documents(spark, [])), "fingerprint") == []
    null, empty, first, second = collect_by_id(
        imatch.fingerprint(documents(spark, [None, "", "one", "other"])), "fingerprint"
    )
    assert null == empty and len({empty, first, second}) == 3
