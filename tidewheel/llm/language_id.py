"""Span-level language identification for mixed-language texts.

A word's candidate languages are those that use its script. Each candidate scores the word by its character n-grams.
Viterbi decoding then finds the best sequence of languages, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.errors import DataQualityError
from tidewheel.llm.batches import (
    Batches,
    Columns,
    LazyBroadcast,
    list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    sanitize_text,
    with_computed_columns,
)
from tidewheel.llm.hashing import GOLDEN_GAMMA
from tidewheel.llm.scripts import N_SCRIPTS, ScriptSplitter, ScriptWords

UNDETERMINED = "und"
MAX_LANGUAGES = 255
MAX_NGRAM = 4
NGRAM_BITS = 17
NGRAM_BUCKETS = 1 << NGRAM_BITS
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# A language is a candidate for a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.01
# Score for non-candidate languages, low enough to outweigh any switch penalty.
EXCLUDED_SCORE = -1e9
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.5
RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage per language, in descending order of training text size."""

    languages: list[str]
    log_probs: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from the hashed n-gram and script counts of all labelled texts.

    Model size depends only on the number of labels, which is limited to ``MAX_LANGUAGES``. Rows with a null label or
    no letters add no counts, and duplicate rows are counted each time.
    """
    rows = labelled_docs.select(
        sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).dropna()
    labels = sorted(
        row.lang for row in rows.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise DataQualityError(
            f"{lang_col} has more than {MAX_LANGUAGES} different values"
        )
    splitter = LazyBroadcast(labelled_docs.sparkSession, ScriptSplitter)
    shape = len(labels), NGRAM_BUCKETS + N_SCRIPTS

    def count_partition_features(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for batch in batches:
            for label in pc.unique(batch["lang"]):
                script_words = splitter.get().split(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                )
                totals[labels.index(label.as_py())] += _count_features(script_words)
        nonzero_indices = np.flatnonzero(totals)
        yield nonzero_indices, totals.flat[nonzero_indices]

    sparse_counts = (
        map_batches(rows, count_partition_features, "cell int, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    parts = np.hsplit(counts[order], [NGRAM_BUCKETS])
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1) for part in parts
    )
    log_probs = np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING / NGRAM_BUCKETS)
    return LanguageModel(
        [labels[i] for i in order], log_probs, script_freqs >= MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    text_col: str = "text",
) -> DataFrame:
    """Add each full text's language ``spans``, primary language ``lang_pred``, and a ``score`` from 0 to 1.

    A span runs from the start of its first word to the end of its last, as zero-based code point offsets. Words in a
    script that no language uses form ``und`` spans. A language's score is its fraction of the letters, with each span
    weighted by its confidence. Ties go to the language with more training text.

    Null or letterless text is ``und`` with score 0 and no spans. A model with no languages labels every text ``und``.
    Requires no shuffle. Duplicate rows are preserved, and existing columns with the three output names are replaced.
    """
    broadcast = LazyBroadcast(docs.sparkSession, lambda: (ScriptSplitter(), model))

    def predict_batch(texts: pa.Array) -> Columns:
        splitter, fitted_model = broadcast.get()
        return _predict_languages(splitter.split(texts), fitted_model, switch_penalty)

    return with_computed_columns(
        docs, sanitize_text(text_col), predict_batch, RESULT_SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``. Columns are unchanged."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return identify_languages(rows, model).where(is_accepted).select("row.*")


def viterbi(
    scores: np.ndarray, index: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best state sequence for each text. ``scores[state, index[word]]`` is the emission score.

    Texts are decoded in lockstep, sorted longest first, so the texts still active at any step form a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(n_active)
    step_ids = offsets_to_segment_ids(step_offsets)
    word_positions = (
        offsets[order[np.arange(len(index)) - step_offsets[step_ids]]] + step_ids
    )
    index = index[word_positions]
    steps = list(zip(step_offsets.tolist(), n_active.tolist()))

    # Forward pass: after each word, store each state's best path score relative to the overall best.
    trellis = np.empty((len(scores), len(index)), np.float32)
    prev_scores = np.zeros((len(scores), len(lengths)), np.float32)
    for start, n in steps:
        totals = np.maximum(prev_scores[:, :n], -switch_penalty) + scores.take(
            index[start : start + n], axis=1
        )
        prev_scores = np.subtract(
            totals, np.maximum.reduce(totals), out=trellis[:, start : start + n]
        )

    # Backtrack: reuse the next word's state unless it trails the best by more than the switch penalty.
    states = trellis.argmax(axis=0)
    columns = np.arange(len(index))
    for (start, _), (next_start, n) in zip(steps[-2::-1], steps[::-1]):
        next_states = states[next_start : next_start + n]
        np.copyto(
            states[start : start + n],
            next_states,
            where=trellis[next_states, columns[start : start + n]] >= -switch_penalty,
        )
    path = np.empty_like(states)
    path[word_positions] = states
    return path


def _hash_ngrams(script_words: ScriptWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hash buckets of all distinct space-padded words, with per-word offsets."""
    lengths = np.diff(script_words.borders) + 2
    padded = np.full(lengths.sum(), ord(" "), np.uint64)
    padded[
        np.arange(len(script_words.points))
        + 2 * offsets_to_segment_ids(script_words.borders)
        + 1
    ] = script_words.points
    remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(len(padded))
    hashes = np.zeros(len(padded), np.uint64)
    for n in range(1, MAX_NGRAM + 1):
        hashes = (
            hashes + np.roll(padded, 1 - n) * (remaining_chars >= n)
        ) * GOLDEN_GAMMA
        # A padded one-letter word is shorter than the longest n-gram, so the whole word is used instead.
        ngram_lengths = np.repeat(np.minimum(lengths, n), lengths)
        yield (hashes[remaining_chars >= ngram_lengths] >> 64 - NGRAM_BITS).view(
            np.int64
        ), lengths_to_offsets((lengths - n + 1).clip(1))


def _count_features(script_words: ScriptWords) -> np.ndarray:
    word_counts = script_words.words.counts()
    ngram_counts = sum(
        np.bincount(
            buckets, word_counts[offsets_to_segment_ids(offsets)], NGRAM_BUCKETS
        )
        for buckets, offsets in _hash_ngrams(script_words)
    )
    return np.concatenate(
        [
            ngram_counts,
            np.bincount(
                script_words.scripts,
                word_counts * np.diff(script_words.borders),
                N_SCRIPTS,
            ),
        ]
    )


def _score_words(script_words: ScriptWords, model: LanguageModel) -> np.ndarray:
    """Return a score matrix with one column per distinct word, one row per language, and a final row for ``und``."""
    scores = np.zeros((len(model.languages) + 1, len(script_words.scripts)), np.float32)
    for buckets, offsets in _hash_ngrams(script_words):
        for score, log_probs in zip(scores, model.log_probs):
            # Each letter appears in n-grams of every length, so average over the lengths to avoid overcounting.
            score += np.add.reduceat(log_probs.take(buckets), offsets[:-1]) / MAX_NGRAM
    is_candidate = np.vstack([model.uses_script, ~model.uses_script.any(axis=0)])
    return np.where(
        is_candidate[:, script_words.scripts], scores, np.float32(EXCLUDED_SCORE)
    )


def _predict_languages(
    script_words: ScriptWords, model: LanguageModel, switch_penalty: float
) -> Columns:
    words = script_words.words
    labels = pa.array([*model.languages, UNDETERMINED])
    scores = _score_words(script_words, model)
    text_ids = words.owners()
    n_texts = len(words.offsets) - 1
    path = viterbi(scores, words.index, words.offsets, switch_penalty)

    first_words = find_run_starts(text_ids * len(labels) + path)
    last_words = np.append(first_words, len(path))[1:] - 1
    span_states = path[first_words]
    fields = [
        script_words.starts[first_words].astype(np.int32),
        script_words.ends[last_words].astype(np.int32),
        labels.take(span_states),
    ]
    spans = list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        first_words.searchsorted(words.offsets),
    )

    span_scores = np.array(
        [
            np.add.reduceat(row.take(words.index), first_words, dtype=float)
            for row in scores
        ]
    )
    confidence = 1 / np.exp(
        (span_scores - span_scores[span_states, np.arange(len(span_states))]).clip(
            max=0
        )
    ).sum(axis=0)
    letters_per_span = np.add.reduceat(
        script_words.ends - script_words.starts, first_words
    )
    letters_per_text = np.bincount(text_ids[first_words], letters_per_span, n_texts)
    language_scores = np.zeros((n_texts, len(labels)))
    np.add.at(
        language_scores,
        (text_ids[first_words], span_states),
        letters_per_span * confidence / letters_per_text[text_ids[first_words]],
    )
    language_scores[:, -1] = 0
    predictions = np.where(
        letters_per_text > 0, language_scores.argmax(axis=1), len(model.languages)
    )
    return labels.take(predictions), language_scores.max(axis=1).clip(max=1), spans
