"""Test near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, run_sql
from tidewheel.llm import queries, sql
from tidewheel.llm.components import connected_components
from tidewheel.llm.minhash import MinHashSettings, shingle_sets, compute_signatures
from tidewheel.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tidewheel.session import create_literal_table


def brute_force_near_duplicates(texts, shingle_size):
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles[i]),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i in range(len(texts))
    ]


def replace_random_words(words, n_edits, rng):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def build_edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    Includes a large group near the similarity threshold, a long chain of near-duplicates, documents sharing a
    passage, and pairs at and just below the threshold.
    """
    rng = random.Random(0)
    unique_words = [f"n{i}" for i in range(600)]
    word_lists = [
        replace_random_words(generate_words(1, 120), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    word_lists += [unique_words[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [
        generate_words(2, 60) + generate_words(seed, rng.randint(5, 30))
        for seed in range(100, 160)
    ]
    word_lists += [unique_words[400:504], unique_words[400:484], unique_words[425:504]]
    word_lists += [
        generate_words(3, 40_000),
        replace_random_words(generate_words(3, 40_000), 500, rng),
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "a"],
    ]
    texts = [*ODD_TEXTS, None, "", "ÇÀ", "çà", *map(" ".join, word_lists)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_nodes", [256, 6])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_nodes):
    texts = build_edge_case_corpus()
    groups_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), block_nodes=block_nodes
    )
    assert_same_rows(groups_df.drop("row_hash"), brute_force_near_duplicates(texts, 5))


def test_groups_match_brute_force_without_broadcast(spark, salted_joins):
    rng = random.Random(1)
    texts = [
        " ".join(replace_random_words(generate_words(1, 150), rng.randint(1, 3), rng))
        for _ in range(30)
    ]
    texts += (
        [texts[-1]] * 30
        + [" ".join(generate_words(seed, 40)) for seed in range(10, 40)]
        + [None]
    )
    groups_df = find_near_duplicates(documents(spark, texts), block_nodes=4)
    assert_same_rows(groups_df.drop("row_hash"), brute_force_near_duplicates(texts, 5))


def test_groups_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = " ".join(generate_words(1, 200))
    other_text = " ".join(generate_words(2, 200))
    expected_rows = [(1, text), (1, other_text), (None, "alone"), (5, None), (6, None)]
    rows = [
        *expected_rows,
        (1, text),
        (None, text),
        (2, f"{text} more"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id bigint, text string")
    )
    expected_df = with_conflicting_columns(
        create_literal_table(spark, expected_rows, "doc_id bigint, text string")
    )
    assert_same_rows(drop_near_duplicates(docs), expected_df)


def test_minhash_collisions_follow_binomial_distribution():
    settings = MinHashSettings(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(2000)
        for size in (100, 80)
    ]
    signatures = compute_signatures(*shingle_sets(pa.array(texts), 1), settings)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), abs=0.3)
    assert collisions.min() >= settings.min_matches > 64


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (2000, 2000),
        (None, 1),
    ]
    components_df = connected_components(
        create_literal_table(spark, edges, "one bigint, other bigint")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert_same_rows(
        components_df,
        [{"node": node, "component": min_id} for node, min_id in expected.items()],
    )
