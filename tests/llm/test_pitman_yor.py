"""Test the Pitman-Yor sampler against exact posteriors, and scores against reference formulas on raw counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, collect_rows, read_table_rows
from tidewheel.llm import pitman_yor, queries, seating
from tidewheel.llm.pitman_yor import PitmanYorModel, PitmanYorSettings
from tidewheel.llm.seating import TableCountSampler, sample_strength
from tidewheel.session import create_literal_table, materialize

SETTINGS = PitmanYorSettings(burn_in=1, samples=2)


def generate_markov_words(seed, n_words=80):
    """Generate words from a first-order Markov chain, with occasional rare words."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (state * 7 + rng.choice([1, 1, 1, 2, 3])) % 40
        words.append(
            f"s{state}" if rng.random() > 0.03 else f"rare{rng.randrange(400)}"
        )
    return words


TRAINING_TEXTS = [
    *(" ".join(generate_markov_words(seed)) for seed in range(60)),
    *ODD_TEXTS,
    "la " * 2000,
]


@pytest.fixture(scope="module")
def model(spark):
    return PitmanYorModel.fit(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)), SETTINGS
    )


def extract_bigrams(text):
    """Return (context, token) pairs, using the empty string as the start and end marker."""
    return list(pairwise(["", *words_of(text), ""]))


def get_word_id(model, word):
    return int(model.menu.read(pa.array([word]))[1][0])


@pytest.fixture(scope="module")
def chance_of(model):
    """Return a reference P(word | context) function: the textbook formula on stored cells and parent table counts."""
    cells = {(row["context"], row["dish"]): row for row in collect_rows(model.cells)}
    words = collect_rows(model.words)
    discount = SETTINGS.discount
    word_ids = {}

    def build_distribution(dish_counts, strength, base):
        customers, tables = (
            sum(counts[i] for counts in dish_counts.values()) for i in (0, 1)
        )
        discounted = {
            dish: n - discount * n_tables for dish, (n, n_tables) in dish_counts.items()
        }
        return lambda dish: (
            discounted.get(dish, 0) + (strength + discount * tables) * base(dish)
        ) / (strength + customers)

    def build_hierarchy(sample):
        contexts, parent_customers = {}, Counter()
        for (context, dish), cell in cells.items():
            contexts.setdefault(context, {})[dish] = (
                cell["customers"],
                cell[f"tables_{sample.number}"],
            )
            parent_customers[dish] += cell[f"tables_{sample.number}"]
        parent_counts = {
            row["word"]: (
                parent_customers[row["word"]],
                row[f"parent_tables_{sample.number}"],
            )
            for row in words
        }
        parent = build_distribution(
            parent_counts, SETTINGS.parent_strength, lambda _: 1 / (len(words) + 1)
        )
        return {
            context: build_distribution(counts, sample.strength, parent)
            for context, counts in contexts.items()
        }, parent

    samples = [build_hierarchy(sample) for sample in model.predictor.samples]

    def compute_probability(context, word):
        word_ids.update(
            {
                token: get_word_id(model, token)
                for token in (context, word)
                if token not in word_ids
            }
        )
        return sum(
            by_context.get(word_ids[context], parent)(word_ids[word])
            for by_context, parent in samples
        ) / len(samples)

    return compute_probability


def enumerate_seatings(n_customers):
    """Yield every Chinese restaurant process seating arrangement as a list of table sizes."""
    if not n_customers:
        yield []
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:table], size + 1, *sizes[table + 1 :]]
            for table, size in enumerate(sizes)
        )


def test_gibbs_sweeps_converge_to_exact_posterior():
    discount = 0.6
    strength = 1.5
    counts = [4, 3]
    parent = [0.3, 0.05]
    exact = np.zeros((5, 4))
    for first in enumerate_seatings(counts[0]):
        for second in enumerate_seatings(counts[1]):
            new_table_weight = math.prod(
                strength + discount * table for table in range(len(first + second))
            )
            existing_table_weight = math.prod(
                n_seated - discount
                for size in first + second
                for n_seated in range(1, size)
            )
            exact[len(first), len(second)] += (
                new_table_weight
                * existing_table_weight
                * parent[0] ** len(first)
                * parent[1] ** len(second)
            )

    sampler = TableCountSampler(discount)
    rng = np.random.default_rng(0)
    n_chains = 40_000
    tables = np.ones((n_chains, 2), int)
    for sweep in range(12):
        demand = np.outer(
            rng.gamma(strength / discount + tables.sum(axis=1)), parent
        ).ravel()
        tables = sampler.draw(
            np.arange(2 * n_chains), np.tile(counts, n_chains), demand, sweep
        ).reshape(-1, 2)
    sampled = np.bincount(tables @ [4, 1], minlength=20).reshape(5, 4) / n_chains
    assert sampled == pytest.approx(exact / exact.sum(), abs=0.01)


@pytest.mark.parametrize("demand", [0.3, 20, 400, 20_000])
def test_mean_table_count_is_consistent_across_tabulation_limit(demand):
    sampler = TableCountSampler(0.8)
    keys = np.arange(2000)
    at_limit, above_limit = (
        sampler.draw(
            keys,
            np.full(2000, seating.MAX_TABULATED + offset),
            np.full(2000, demand),
            0,
        )
        for offset in (0, 1)
    )
    assert above_limit.mean() == pytest.approx(at_limit.mean(), rel=0.04)


def test_strength_parameter_is_recovered_from_simulated_counts():
    rng, tables = np.random.default_rng(0), np.zeros(3000, int)
    for n_seated in range(100):
        tables += rng.random(3000) < (30 + 0.5 * tables) / (30 + n_seated)
    histograms = (
        np.unique(totals, return_counts=True) for totals in (np.full(3000, 100), tables)
    )
    assert sample_strength(*histograms, 0.5, rng) == pytest.approx(30, rel=0.15)


@pytest.mark.parametrize("shape", [0.2, 1, 3.5, 4000])
def test_keyed_samples_follow_gamma_distribution(shape):
    keys = np.arange(100_000)
    levels = np.linspace(0.01, 0.99, 50)
    samples = seating.sample_gamma_by_key(keys, np.full(len(keys), shape), 5)
    quantiles = np.quantile(np.random.default_rng(0).gamma(shape, size=400_000), levels)
    assert np.searchsorted(np.sort(samples), quantiles) / len(keys) == pytest.approx(
        levels, abs=0.007
    )
    assert (
        seating.sample_gamma_by_key(keys[7:10], np.full(3, shape), 5).tolist()
        == samples[7:10].tolist()
    )


def test_probabilities_sum_to_one_for_every_context(chance_of):
    words = {
        "unheard",
        *(word for text in TRAINING_TEXTS for _, word in extract_bigrams(text)),
    }
    assert [
        sum(chance_of(context, word) for word in words) for context in words
    ] == pytest.approx([1] * len(words))


def test_each_training_bigram_has_one_cell(model):
    bigram_counts = Counter(
        bigram for text in TRAINING_TEXTS for bigram in extract_bigrams(text)
    )
    expected = sorted(
        (get_word_id(model, context), get_word_id(model, word), n)
        for (context, word), n in bigram_counts.items()
    )
    assert (
        sorted(
            (row["context"], row["dish"], row["customers"])
            for row in collect_rows(model.cells)
        )
        == expected
    )


def test_scores_equal_sum_of_bigram_log_probabilities(spark, model, chance_of):
    texts = [
        *ODD_TEXTS,
        *TRAINING_TEXTS[:5],
        " ".join(generate_markov_words(99, 30_000)),
        " ".join(generate_words(0, 50)),
    ]
    expected = [
        sum(math.log10(chance_of(*bigram)) for bigram in extract_bigrams(text))
        for text in texts
    ]
    assert collect_by_id(
        model.score(with_conflicting_columns(documents(spark, texts))), "score"
    ) == pytest.approx(expected)


def test_learns_bigrams_of_words_outside_broadcast_vocabulary(spark):
    training_df = documents(
        spark, [*["amber heron", "copper finch"] * 20, "la " * 2000]
    )
    model = PitmanYorModel.fit(training_df, replace(SETTINGS, menu_share=0.1))
    scored_df = model.score(
        documents(spark, ["amber heron", "amber finch", "heron amber"])
    )
    phrase, mixed, swapped = collect_by_id(scored_df, "score")
    assert phrase > mixed + 1 > swapped + 2


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, model):
    join_model = PitmanYorModel.fit(
        documents(spark, TRAINING_TEXTS), replace(SETTINGS, menu_share=1)
    )
    docs = documents(spark, [*TRAINING_TEXTS, " ".join(generate_markov_words(99, 500))])
    assert join_model.menu.size == 1 < model.menu.size
    assert sorted(join_model.score(docs).collect()) == sorted(
        model.score(docs).collect()
    )


@pytest.mark.parametrize("training", [[], ["once"]])
def test_parent_distribution_is_valid_for_minimal_corpora(spark, training):
    model = PitmanYorModel.fit(
        documents(spark, training), replace(SETTINGS, burn_in=0, samples=1)
    )
    p_unknown = (1 + 2 * 0.8) / 3 / 3 if training else 1 / 2
    p_end = (1 - p_unknown) / (1 + len(training))
    short_score, long_score = collect_by_id(
        model.score(documents(spark, ["unheard", "unheard unheard"])), "score"
    )
    assert (
        long_score - short_score == pytest.approx(math.log10(p_unknown))
        and short_score <= math.log10(p_unknown * p_end) + 1e-9
    )


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_markov_words(1000, 400)
    text = " ".join(words)
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    rows = [(1, text), (2, shuffled), (None, text), (None, text)]
    scored = {
        row["doc_id"]: row
        for row in collect_rows(
            model.score(create_literal_table(spark, rows, "doc_id int, text string"))
        )
    }
    assert scored[1]["score"] > scored[1]["base_score"] / 2
    assert scored[2]["perplexity"] > 10 * scored[1]["perplexity"]
    assert (scored[None]["n_tokens"], scored[None]["perplexity"]) == (
        802,
        pytest.approx(scored[1]["perplexity"]),
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    refit_model = PitmanYorModel.fit(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(5), SETTINGS
    )
    assert refit_model.predictor == model.predictor
    assert sorted(refit_model.words.collect()) == sorted(model.words.collect())
    assert sorted(refit_model.cells.collect()) == sorted(model.cells.collect())
    first_col, second_col = model.predictor.columns("by_dish")
    assert any(row[first_col] != row[second_col] for row in collect_rows(model.words))


def test_counts_and_base_scores_on_sample_data(spark, sample_dir):
    tokens = {
        doc["doc_id"]: [*words_of(doc["text"]), None]
        for doc in read_table_rows(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    n_tokens = counts.total()
    rows = collect_rows(queries.document_perplexities(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(tokens)
    for row in rows:
        train_counts = [counts[token] for token in tokens[row["doc_id"]]]
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            n_tokens,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in train_counts
        )
        assert (
            row["base_score"] == pytest.approx(base_score, rel=1e-9)
            and row["score"] < 0
        )


def test_word_and_bigram_counts_use_spark_aggregation(spark, monkeypatch):
    plans = {}

    def spy_materialize(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(pitman_yor, "materialize", spy_materialize)
    model = PitmanYorModel.fit(
        documents(spark, ["a b a"] * 50).repartition(7),
        replace(SETTINGS, burn_in=0, samples=1),
    )
    assert "partial_sum" in plans["word-counts"] and "partial_sum" in plans["cells"]
    assert sorted(row["n"] for row in collect_rows(model.words)) == [50, 50, 100]
    assert [row["customers"] for row in collect_rows(model.cells)] == [50] * 4


def test_frequent_unknown_word_triggers_skew_join(spark, model, chance_of, configure):
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{key}": "4k" for key in size_keys})
    text = "unheard " * 20_000
    scored_df = model.score(documents(spark, [text] * 8).repartition(8))
    expected = sum(math.log10(chance_of(*bigram)) for bigram in extract_bigrams(text))
    assert [row["score"] for row in scored_df.collect()] == pytest.approx(
        [expected] * 8
    )
    assert get_physical_plan(scored_df).count("SortMergeJoin(skew=true)") == 3


def test_intermediate_files_are_cleaned_up(spark, monkeypatch):
    written_files = set()
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )

    def spy_materialize(df, label, **options):
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        materialized_df = materialize(df, label, **options)
        written_files.update(materialized_df.inputFiles())
        return materialized_df

    monkeypatch.setattr(pitman_yor, "materialize", spy_materialize)
    docs = documents(spark, TRAINING_TEXTS[:10])
    model = PitmanYorModel.fit(docs, replace(SETTINGS, samples=1))
    scored_df = model.score(docs)
    required_files = {
        file for df in (model.words, model.cells, scored_df) for file in df.inputFiles()
    }
    assert (
        {file for file in written_files if Path(urlparse(file).path).exists()}
        == required_files
        < written_files
    )
    assert collect_by_id(scored_df, "n_known") == [81] * 10
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_bigram_blocks_are_shuffled_once_before_aggregation(spark, monkeypatch):
    plans = {}

    def spy_materialize(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(pitman_yor, "materialize", spy_materialize)
    PitmanYorModel.fit(
        documents(spark, ["a b a"]), replace(SETTINGS, burn_in=0, samples=1)
    )
    post_shuffle, pre_shuffle = plans["cells"].split(
        "Exchange shufflepartitionidpassthrough"
    )
    assert (
        "partial_sum" in post_shuffle
        and "Exchange" not in post_shuffle
        and "Aggregate" not in pre_shuffle
    )


def test_cells_are_stored_as_binary_blocks(model):
    assert {dtype for _, dtype in model.blocks.dtypes} == {
        "boolean",
        "bigint",
        "binary",
    }
    assert (
        sum(row["size"] for row in collect_rows(model.blocks))
        == model.cells.count()
        > model.blocks.count()
    )


@pytest.mark.parametrize("count", [1, 2, 7, 30])
def test_wave_filter_matches_shard_wave_assignment(spark, count):
    sharding = pitman_yor.Sharding(count)
    shards_df = spark.range(2 * count + 1).toDF("shard")
    for wave in range(1, pitman_yor.LAST_WAVE + 1):
        assert shards_df.where(
            sharding.in_wave(wave) != (sharding.wave() == wave)
        ).isEmpty()


def test_tasks_consume_all_input_before_yielding_results(spark, monkeypatch):
    docs = documents(spark, TRAINING_TEXTS[:10])
    map_in_arrow = type(docs).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            remaining_batches = iter([*batches, None])
            for result in func(iter(lambda: next(remaining_batches), None)):
                if list(remaining_batches):
                    raise AssertionError("A result was sent before the input had ended")
                yield result

        return map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    model = PitmanYorModel.fit(docs, replace(SETTINGS, samples=1))
    assert collect_by_id(model.score(docs), "n_known") == [81] * 10


def test_sweeps_process_blocks_without_row_level_joins_or_aggregation(
    spark, monkeypatch
):
    plans = []

    def spy_materialize(df, label):
        if label.startswith("seated"):
            plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(pitman_yor, "materialize", spy_materialize)
    model = PitmanYorModel.fit(
        documents(spark, TRAINING_TEXTS[:10]),
        replace(SETTINGS, samples=1, menu_share=0.02),
    )
    assert plans and not any("Join" in plan or "Aggregate" in plan for plan in plans)
    cells = collect_rows(model.cells)
    words = collect_rows(model.words)
    assert {
        (cell["context"] < 0) + (cell["dish"] < 0)
        for cell in cells
        if cell["tables_2"] > 1
    } == {0, 1, 2}
    for side in pitman_yor.PAIR_SIDES:
        expected = [
            sum(cell["tables_2"] for cell in cells if cell[side] == word["word"])
            for word in words
        ]
        assert [word[f"by_{side}_2"] for word in words] == expected
