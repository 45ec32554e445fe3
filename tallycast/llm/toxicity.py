"""Toxicity grading with cumulative-link ordinal regression on sparse text features.

``P(grade > k) = sigmoid(weights . features - thresholds[k])``: all the ordered thresholds share one
weight vector. Features are counts of lowercase words and their stems, normalized by the square root
of the text length so that a single word does not flag a long text. Weights are constrained to be
non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    percentile,
    when,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.frames import DOC_ID, TEXT, stage, make_text_udf, sanitize_text
from tallycast.llm.words import Words, pack_bytes
from tallycast.runtime import scratch_scope

GRADE = "grade"
MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000

_STEM_LENGTHS = (4, 5, 6, 7)
_LENGTH_NORM_WORDS = 100

# A candidate term must be at least this many times as frequent in toxic texts as in clean ones,
# with a log-likelihood ratio that is significant at p = 0.01.
_MIN_LIFT = 4.0
_MIN_LIKELIHOOD_RATIO = 6.63

# The L1 penalty scales with the sample size. With a fixed penalty, a small sample would retain
# only the few toxic terms needed to separate its own texts.
_L1_PER_EXAMPLE, _L2 = 3e-5, 0.002
_STEPS, _LEARNING_RATE = 400, 0.3

_FEATURE_SCHEMA = "array<struct<term:long,value:double>>"


@dataclass(frozen=True)
class SeverityModel:
    """``thresholds[k]`` separates ``grades[k]`` from the next grade; each term has one weight."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    terms: np.ndarray
    weights: np.ndarray


def fit_severity_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS
) -> SeverityModel:
    """Fit the model on ``text`` and integer ``grade``, where the lowest grade means clean.

    Training uses at most ``max_examples`` texts, sampled by hash, and their ``max_terms`` most
    discriminative terms. Null grades are ignored, and texts are deduplicated, keeping the highest
    grade. With a single grade the model always predicts it; with no grades it predicts 0.
    """
    with scratch_scope(examples.sparkSession):
        sample = stage(_sample_examples(examples, max_examples))
        grade_counts = dict(sorted(sample.groupBy(GRADE).count().collect()))
        grades = tuple(grade_counts) or (0,)
        if len(grades) == 1:
            return SeverityModel(grades, (), np.zeros(0, np.int64), np.zeros(0))
        terms = _select_discriminative_terms(sample, grade_counts, max_terms)
        features = make_text_udf(
            partial(_extract_sparse_features, terms=terms), _FEATURE_SCHEMA
        )(TEXT)
        table = (
            sample.select("lot", GRADE, features.alias("features"))
            .toArrow()
            .sort_by("lot")
        )
    levels = np.searchsorted(grades, table[GRADE].to_numpy())
    weights, thresholds = _maximize_likelihood(
        table["features"].combine_chunks(), levels, terms
    )
    is_nonzero = weights > 0
    return SeverityModel(
        grades, tuple(thresholds.tolist()), terms[is_nonzero], weights[is_nonzero]
    )


def build_graded_examples(
    documents: DataFrame,
    labels: DataFrame,
    levels: int = 2,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Convert binary ``toxic`` labels into examples with ``text`` and ``grade``.

    Clean documents get grade 0. Toxic documents get grades 1 to ``levels`` by quantile of their
    weighted density of discriminative terms. At most ``max_examples`` labelled documents are
    sampled, by hash of ``doc_id``. Null labels are ignored, and a document with multiple labels
    is toxic if any of them is true.
    """
    sampled_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy(DOC_ID)
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias(GRADE))
        .join(documents.select(DOC_ID), DOC_ID, "semi")
        .orderBy(xxhash64(DOC_ID), DOC_ID)
        .limit(max_examples)
    )
    labelled = stage(
        documents.select(DOC_ID, TEXT).join(broadcast(sampled_labels), DOC_ID)
    )
    score = _linear_score(fit_severity_model(labelled, max_examples))
    toxic_df = stage(labelled.where(col(GRADE) == 1).withColumn("intensity", score))
    quantiles = [level / levels for level in range(1, levels + 1)]
    cutoffs = toxic_df.agg(percentile("intensity", quantiles)).first()[0] or []
    grade = sum(
        ((col("intensity") > cutoff).cast("int") for cutoff in cutoffs[:-1]), lit(1)
    )
    clean_df = labelled.where(col(GRADE) == 0).select(TEXT, GRADE)
    return clean_df.unionByName(toxic_df.select(TEXT, grade.alias(GRADE)))


def predict_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each full ``text``, treating null as empty and preserving all rows and columns.

    Adds or replaces ``grade_probabilities`` (one per model grade), ``expected_severity``,
    ``grade`` (the median) and ``toxic``, which is true when the probability of a grade above the
    lowest exceeds 0.5.
    """
    exceedance_probs = _exceedance_probabilities(model)
    bounds = [lit(1.0), *exceedance_probs, lit(0.0)]
    increments = list(
        zip(np.diff(model.grades).tolist(), exceedance_probs, strict=True)
    )
    min_grade = lit(model.grades[0])
    return documents.withColumns(
        {
            "grade_probabilities": array(
                *(high - low for high, low in pairwise(bounds))
            ),
            "expected_severity": sum(
                (step * p for step, p in increments), min_grade.cast("double")
            ),
            GRADE: sum(
                (step * (p > 0.5).cast("int") for step, p in increments), min_grade
            ),
            "toxic": bounds[1] > 0.5,
        }
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_prob: float = 0.5
) -> DataFrame:
    """Keep the rows whose probability of a grade above the lowest is at most ``max_prob``."""
    if not model.thresholds:
        return documents
    return documents.where(_exceedance_probabilities(model)[0] <= max_prob)


def _exceedance_probabilities(model: SeverityModel) -> list[Column]:
    score = _linear_score(model)
    return [1 / (1 + exp(threshold - score)) for threshold in model.thresholds]


def _linear_score(model: SeverityModel) -> Column:
    """Return the dot product of the weights and each text's features."""

    def score_texts(texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        codes, terms = _extract_terms(words)
        term_idx = pd.Index(model.terms).get_indexer(terms.ravel()).reshape(terms.shape)
        word_weights = np.append(model.weights, 0)[term_idx].sum(axis=1)
        text_idx, _ = arrays.ragged_index(words.counts)
        return pa.array(
            np.bincount(text_idx, word_weights[codes], len(texts)) * _length_norm(words)
        )

    return make_text_udf(score_texts, "double")(TEXT)


def _length_norm(words: Words) -> np.ndarray:
    return np.sqrt(_LENGTH_NORM_WORDS / np.maximum(words.counts, _LENGTH_NORM_WORDS))


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes and each distinct word's hash and stems, where 0 means no term."""
    hashes = words.hashes()
    codes, first_idx = arrays.distinct(hashes)
    sizes = (words.ends - words.starts)[first_idx]
    prefixes = pack_bytes(words.data, words.starts[first_idx], 8)
    stems = [
        np.where(sizes >= size, prefixes & (256**size - 1), 0) for size in _STEM_LENGTHS
    ]
    return codes, np.stack([hashes[first_idx], *stems], axis=1).view(np.int64)


def _extract_sparse_features(
    texts: pa.Array, terms: np.ndarray | None = None
) -> pa.Array:
    """Return each text's non-zero features, restricted to ``terms`` if given."""
    words = Words.of_letters(texts)
    codes, word_terms = _extract_terms(words)
    vocab = pd.Index(pd.unique(word_terms[word_terms != 0]) if terms is None else terms)
    term_idx = vocab.get_indexer(word_terms.ravel()).reshape(word_terms.shape)[codes]
    text_idx, _ = arrays.ragged_index(words.counts)
    keys, counts = np.unique(
        (text_idx[:, None] << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx = keys >> 32
    features = arrays.struct_array(
        term=vocab.to_numpy()[keys & 0xFFFFFFFF],
        value=counts * _length_norm(words)[text_idx],
    )
    return arrays.list_array(
        features, np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )


def _sample_examples(examples: DataFrame, size: int) -> DataFrame:
    """Sample the distinct graded texts with the smallest hashes, storing the hash in ``lot``."""
    graded = examples.where(col(GRADE).isNotNull()).select(
        xxhash64(sanitize_text()).alias("lot"), TEXT, col(GRADE).cast("int")
    )
    cutoff = (
        graded.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(size)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled = graded.where(col("lot") <= lit(cutoff))
    return sampled.groupBy("lot").agg(
        F.min(TEXT).alias(TEXT), F.max(GRADE).alias(GRADE)
    )


def _select_discriminative_terms(
    sample: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> np.ndarray:
    """Select the terms most associated with toxic texts, using a G-test on document frequencies."""
    min_grade = min(grade_counts)
    n_clean = grade_counts[min_grade]
    n_toxic = sum(grade_counts.values()) - grade_counts[min_grade]
    terms = make_text_udf(_extract_sparse_features, _FEATURE_SCHEMA)(TEXT)["term"]
    doc_freqs = (
        sample.select(
            (col(GRADE) > min_grade).alias("offends"), explode(terms).alias("term")
        )
        .groupBy("term")
        .agg(
            count_if("offends").alias("hits"), count_if(~col("offends")).alias("misses")
        )
    )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        total = greatest(n_pos + n_neg, lit(1))
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0.0) for n in (n_pos, n_neg)
        )

    toxic_freq = col("hits")
    clean_freq = col("misses")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(n_toxic - toxic_freq, n_clean - clean_freq)
        - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    top_terms = (
        doc_freqs.where(toxic_freq * n_clean >= _MIN_LIFT * clean_freq * n_toxic)
        .where(g_statistic >= _MIN_LIKELIHOOD_RATIO)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.array(sorted(row.term for row in top_terms.collect()), np.int64)


def _maximize_likelihood(
    features: pa.Array, levels: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with an elastic-net penalty, using projected Adam."""
    example_idx = features.value_parent_indices().to_numpy()
    term_idx = np.searchsorted(terms, features.flatten().field("term").to_numpy())
    values = features.flatten().field("value").to_numpy()
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    params = np.concatenate([np.zeros(len(terms)), np.log(cdf / (1 - cdf))])
    weights = params[: len(terms)]
    thresholds = params[len(terms) :]
    moment_1, moment_2 = np.zeros((2, len(params)))
    gaps = 1e-3 * np.arange(len(thresholds))
    for step in range(_STEPS):
        scores = np.bincount(example_idx, values * weights[term_idx], len(levels))
        score_grad, threshold_grad = loss_gradients(scores, levels, thresholds)
        penalty = _L1_PER_EXAMPLE * len(levels) + _L2 * weights
        weight_grad = (
            np.bincount(term_idx, values * score_grad[example_idx], len(terms))
            + penalty
        )
        gradient = np.concatenate([weight_grad, threshold_grad])
        moment_1 += 0.1 * (gradient - moment_1)
        moment_2 += 0.1 * (gradient**2 - moment_2)
        params -= (
            _LEARNING_RATE * (1 - step / _STEPS) * moment_1 / (np.sqrt(moment_2) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def loss_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to each score and threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    p_below = 0.5 + 0.5 * np.tanh((lower - scores) / 2)
    p_above = 0.5 + 0.5 * np.tanh((scores - upper) / 2)
    width_term = 1 / np.expm1(upper - lower)
    edge_grad = np.bincount(levels, p_below + width_term, len(edges))
    edge_grad -= np.bincount(levels + 1, p_above + width_term, len(edges))
    return p_above - p_below, edge_grad[1:-1]
