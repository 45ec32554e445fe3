"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, byte n-grams and lexicon entry, and learned transitions
score staying in a language or switching. Forward-backward turns these into per-word probabilities.
Each document has only one label, so code-switched training sequences are synthesized by splicing
passages from a bounded sample.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.frames import TEXT, make_text_udf, sanitize_text
from tallycast.llm.words import GOLDEN_GAMMA, Words, pack_bytes

UNDETERMINED = "und"

_AFFIX_LENGTHS = (1, 2, 3, 4, 5)
_NGRAM_LENGTHS = (2, 3)
_FEATURE_HASH_BITS = 17
_LEXICON_MIN_COUNT = 3
_LEXICON_SHARES = (0.5, 0.7, 0.9)

_SEQUENCES_PER_STEP = 96
_WORDS_PER_SEQUENCE = 48
_SWITCH_RATE = 0.04
_WEIGHT_RATE, _TRANSITION_RATE = 0.1, 1.0
_MIN_LOG_POTENTIAL = -30.0

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per hashed feature and, like ``transitions``, a column per language."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    lexicon_entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame,
    passages_per_language: int = 1000,
    passage_chars: int = 2000,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Fit the CRF on the ``text`` and ``lang`` columns of a bounded sample.

    Up to ``passages_per_language`` documents per language each contribute one passage of
    ``passage_chars`` characters from anywhere in the text. Sampling is based on text hashes, so it
    is independent of ids and partitioning, and duplicates count once. Rows with no language or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_passages(documents, passages_per_language, passage_chars)
    words = Words.of_letters(sample[TEXT].combine_chunks())
    languages = sorted(set(sample["lang"].filter(words.counts > 0).to_pylist()))
    labels = np.repeat(
        pd.Index(languages).get_indexer(sample["lang"].to_pylist()), words.counts
    )
    hashes = words.hashes()
    model = LanguageModel(
        tuple(languages),
        *_build_lexicon(hashes, labels, len(languages)),
        weights=np.zeros((1 << _FEATURE_HASH_BITS, len(languages)), np.float32),
        transitions=np.eye(len(languages), dtype=np.float32),
    )
    if languages:
        _train(model, words, hashes, labels, steps, np.random.default_rng(seed))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``, preserving all rows and columns.

    Adds or replaces three columns:

    - ``lang_pred``: the language with the highest expected fraction of words, with ties broken
      alphabetically;
    - ``score``: that fraction;
    - ``lang_spans``: half-open code point ranges over which the most likely language is constant.

    Texts that are null or have no letters get ``und``, a score of 0 and no spans. The same applies
    to every text if the model has no languages.
    """
    prediction = _language_prediction(model)
    output_cols = ("lang_pred", "score", "lang_spans")
    return documents.withColumns({name: prediction[name] for name in output_cols})


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows where one language's fraction of words exceeds ``min_score``.

    Texts with no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.where(_has_letter())
    return documents.where(_language_prediction(model)["score"] > min_score)


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _language_prediction(model: LanguageModel) -> Column:
    chunk_bytes = 16 * arrays.CHUNK_BYTES // max(len(model.languages), 8)
    return make_text_udf(
        partial(_identify_batch, model=model), _PREDICTION_SCHEMA, chunk_bytes
    )(TEXT)


def _sample_passages(
    documents: DataFrame, per_language: int, passage_chars: int
) -> pa.Table:
    candidates = documents.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        sanitize_text().alias(TEXT),
        xxhash64(TEXT).alias("lot"),
    )
    # Take the minimum hash per language and bucket to avoid shuffling a whole language to one task.
    sampled = candidates.groupBy("lang", pmod("lot", lit(per_language))).agg(
        F.min("lot")
    )
    start = (
        pmod("lot", greatest(length(TEXT) - passage_chars + 1, lit(1))).cast("int") + 1
    )
    return (
        candidates.join(
            broadcast(sampled.toDF("lang", "place", "lot")), ["lang", "lot"], "semi"
        )
        .groupBy("lang", "lot")
        .agg(F.min(substring(TEXT, start, passage_chars)).alias(TEXT))
        .toArrow()
        .sort_by([("lang", "ascending"), ("lot", "ascending")])
    )


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray, num_languages: int) -> tuple:
    """Return frequent word hashes and entries encoding each word's dominant language and its share.

    The entries end with an extra 0 for out-of-vocabulary words.
    """
    codes, unique_idx = arrays.distinct(hashes)
    totals = np.bincount(codes)
    pairs, counts = np.unique(codes * num_languages + labels, return_counts=True)
    word_idx, language_idx = np.divmod(pairs, max(num_languages, 1))
    order = np.lexsort((-counts, word_idx))
    dominant_idx = order[arrays.run_offsets(word_idx[order])[:-1]]
    share_bucket = np.searchsorted(_LEXICON_SHARES, counts[dominant_idx] / totals)
    entries = 1 + language_idx[dominant_idx] * (len(_LEXICON_SHARES) + 1) + share_bucket
    is_frequent = totals >= _LEXICON_MIN_COUNT
    return hashes[unique_idx[is_frequent]], np.append(entries[is_frequent], 0).astype(
        np.uint64
    )


def _extract_features(
    model: LanguageModel, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and the matching weight row indices for each feature family."""
    sizes = words.ends - words.starts
    all_idx = np.arange(len(hashes))
    families = [
        (all_idx, model.lexicon_entries[pd.Index(model.lexicon).get_indexer(hashes)])
    ]
    prefixes = pack_bytes(words.data, words.starts, np.minimum(sizes, 8))
    suffixes = pack_bytes(
        words.data[::-1], len(words.data) - words.ends, np.minimum(sizes, 8)
    )
    for size in _AFFIX_LENGTHS:
        families += [
            (all_idx, prefixes & (256**size - 1)),
            (all_idx, suffixes & (256**size - 1)),
        ]
    for size in _NGRAM_LENGTHS:
        word_idx, offset = arrays.ragged_index(np.maximum(sizes - size + 1, 0))
        families.append(
            (word_idx, pack_bytes(words.data, words.starts[word_idx] + offset, size))
        )
    for family, (word_idx, values) in enumerate(families):
        yield word_idx, (
            ((values << 8 | family) * GOLDEN_GAMMA) >> (64 - _FEATURE_HASH_BITS)
        ).view(np.int64)


def _compute_potentials(
    model: LanguageModel, features: Iterable[tuple], num_words: int
) -> np.ndarray:
    """Compute emission potentials per word and language, scaled so each word's maximum is 1."""
    scores = np.zeros((len(model.languages), num_words))
    for word_idx, feature_idx in features:
        for total, weights in zip(
            scores, model.weights.take(feature_idx, axis=0).T, strict=True
        ):
            total += np.bincount(word_idx, weights, num_words)
    log_potentials = np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL)
    return np.exp(log_potentials.T, dtype=np.float32, order="C")


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward, backward and marginal label probabilities of each word.

    ``potentials`` holds the concatenated sequences. They are processed as one batch, longest first,
    so each time step works on a contiguous slice. The backward pass runs in the same loop.
    """
    seq_idx, position = arrays.ragged_index(lengths)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))[seq_idx]
    offsets = arrays.sizes_to_offsets(np.bincount(position))
    fwd_idx = offsets[position] + rank
    bwd_idx = offsets[lengths[seq_idx] - 1 - position] + rank
    beliefs = np.empty((2, *potentials.shape), potentials.dtype)
    beliefs[0, fwd_idx] = beliefs[1, bwd_idx] = potentials
    stacked_transitions = np.stack([transitions, transitions.T])
    ones = np.ones_like(transitions)
    bounds = offsets.tolist()
    for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:], strict=False):
        step_beliefs = beliefs[:, start:end]
        step_beliefs *= (
            beliefs[:, prev_start : prev_start + end - start] @ stacked_transitions
        )
        step_beliefs /= step_beliefs @ ones
    forward = beliefs[0].take(fwd_idx, axis=0)
    backward = beliefs[1].take(bwd_idx, axis=0)
    marginals = forward / potentials * backward
    marginals /= marginals @ ones
    return forward, backward, marginals


def _sample_spliced_indices(num_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample runs of consecutive word indices, with occasional jumps to a random position."""
    jumps = rng.random(_SEQUENCES_PER_STEP * _WORDS_PER_SEQUENCE) < _SWITCH_RATE
    jumps[::_WORDS_PER_SEQUENCE] = True
    return (
        np.cumsum(np.where(jumps, rng.integers(num_words, size=len(jumps)), 1))
        % num_words
    )


def _train(
    model: LanguageModel,
    words: Words,
    hashes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximize the likelihood of spliced sequences with AdaGrad, updating the model in place."""
    lengths = np.full(_SEQUENCES_PER_STEP, _WORDS_PER_SEQUENCE)
    next_idx = np.flatnonzero(arrays.ragged_index(lengths)[1] > 0)
    weight_accum = np.ones_like(model.weights)
    transition_accum = np.ones_like(model.transitions)
    for _ in range(steps):
        batch_idx = _sample_spliced_indices(len(labels), rng)
        features = list(
            _extract_features(model, words.take(batch_idx), hashes[batch_idx])
        )
        transitions = np.exp(model.transitions)
        potentials = _compute_potentials(model, features, len(batch_idx))
        forward, backward, marginals = forward_backward(
            potentials, lengths, transitions
        )

        targets = np.eye(len(model.languages))[labels[batch_idx]]
        word_idx, feature_idx = map(np.concatenate, zip(*features, strict=True))
        errors = (marginals - targets).T
        grad = np.stack(
            [np.bincount(feature_idx, e[word_idx], len(model.weights)) for e in errors],
            1,
        )
        _adagrad_step(
            model.weights, grad.astype(np.float32), weight_accum, _WEIGHT_RATE
        )

        alpha = forward[next_idx - 1]
        beta = backward[next_idx]
        norm = (alpha @ transitions * beta).sum(axis=1, keepdims=True)
        grad = (alpha / norm).T @ beta * transitions - targets[
            next_idx - 1
        ].T @ targets[next_idx]
        _adagrad_step(model.transitions, grad, transition_accum, _TRANSITION_RATE)


def _adagrad_step(
    params: np.ndarray, grad: np.ndarray, accum: np.ndarray, lr: float
) -> None:
    accum += grad**2
    params -= lr * grad / np.sqrt(accum)


def _compute_marginals(model: LanguageModel, words: Words) -> np.ndarray:
    hashes = words.hashes()
    codes, unique_idx = arrays.distinct(hashes)
    features = _extract_features(model, words.take(unique_idx), hashes[unique_idx])
    potentials = _compute_potentials(model, features, len(unique_idx)).take(
        codes, axis=0
    )
    return forward_backward(potentials, words.counts, np.exp(model.transitions))[2]


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    if not model.languages:
        return pa.array(
            [{"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}] * len(texts)
        )
    words = Words.of_letters(texts)
    marginals = _compute_marginals(model, words)
    text_idx, _ = arrays.ragged_index(words.counts)
    totals = np.stack(
        [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
    )
    names = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    run_offsets = arrays.run_offsets(text_idx, labels)
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    spans = arrays.struct_array(
        start=words.code_points(text_idx[first_idx], words.starts[first_idx]),
        end=words.code_points(text_idx[first_idx], words.ends[last_idx]),
        lang=names.take(labels[first_idx]),
    )
    return arrays.struct_array(
        lang_pred=names.take(
            np.where(words.counts > 0, totals.argmax(axis=0), len(names) - 1)
        ),
        score=np.minimum(totals.max(axis=0) / np.maximum(words.counts, 1), 1),
        lang_spans=arrays.list_array(spans, np.searchsorted(first_idx, words.offsets)),
    )
