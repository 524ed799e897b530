"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over hashed byte n-grams, which assigns every word a likelihood. Each
document is modelled as a mixture of languages, with proportions estimated by expectation-maximisation (EM). A language
is selected only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    to_list_array,
    map_text_chunks,
    release_memory,
    iter_text_chunks,
    valid_text,
)
from eventspans.llm.words import (
    Words,
    byte_class,
    combine_hashes,
    flatten_to_bytes,
    segment_ids,
    split_words,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_BUCKETS = 1 << 18
_LETTERS = byte_class(rb"[a-z\x80-\xff]")
_BACKGROUND_SHARE = 0.01
# Floor on a word's likelihood relative to its most likely language, so that no single word dominates the result.
_MIN_ODDS = 1e-5
# EM has converged for a document once every share changes by less than this in one iteration.
_EM_TOLERANCE = 1e-4
_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(_SHARE_TYPE),
        "fit": pa.float64(),
    }
)


class LanguageModel(NamedTuple):
    """Per-language distributions over hashed byte n-grams.

    `log_likelihoods[i, b]` is the log-probability of n-gram bucket b in `languages[i]`. `gains[i]` is the mean
    log-likelihood ratio against a uniform distribution, measured on that language's training text.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    gains: np.ndarray


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", weights: int = 1 << 23
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled document. Labels with no words are omitted.

    `weights` caps the number of model parameters regardless of corpus size, so more languages means fewer buckets each.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.select(
        F.col(label).cast("string").alias("lang"), valid_text(text).alias("text")
    ).dropna()
    buckets = int(
        np.clip(
            weights // max(labelled_docs.select("lang").distinct().count(), 1),
            1,
            _MAX_BUCKETS,
        )
    )
    totals = (
        labelled_docs.mapInArrow(
            partial(_count_ngrams, buckets=buckets), "lang string, bucket long, n long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), buckets))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    # Smooth with a shared background distribution so that an n-gram unseen in training favours no language.
    background = (frequencies.sum(axis=0) + 1 / buckets) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    # Use leave-one-out estimates, since new text will contain unseen n-grams.
    leave_one_out = smoothed - (1 - _BACKGROUND_SHARE) * frequencies / np.maximum(
        counts, 1
    )
    gains = (frequencies * np.log(leave_one_out * buckets)).sum(axis=1)
    return LanguageModel(
        languages.to_pylist(),
        np.log(smoothed).astype(np.float32),
        np.maximum(gains, 0.1),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    into: str = "language",
    penalty: float = 6.0,
) -> DataFrame:
    """Add a struct column with the primary language `lang`, its `score`, the `mixture` and `fit`, without a shuffle.

    `mixture` lists the selected languages alphabetically, with each one's share of the words. Each additional language
    must improve the log-likelihood by more than `penalty` plus half the log of the word count. `score` is the primary
    language's share multiplied by its posterior probability against the unselected languages. Ties are broken
    alphabetically. Texts are never truncated.

    Shares identify the closest known languages, but not how well they match. `fit` measures that as a normalised
    log-likelihood ratio against a uniform distribution, from 0 for an unknown script to 1 for text that resembles the
    training data. Texts that are null or contain no letters get "und", a score and fit of 0 and an empty mixture, as
    do all texts if the model has no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    limit = CHUNK_BYTES * 8 // max(len(model.languages), 8)
    return docs.withColumn(
        into,
        map_text_chunks(
            partial(_identify_chunk_languages, model, penalty),
            _RESULT_TYPE,
            text,
            limit=limit,
        ),
    )


def _words(texts: pa.Array) -> Words:
    texts_with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    return split_words(pc.utf8_lower(texts_with_letters), _LETTERS)


def _hash_ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each vocabulary word with a space on both sides and hash the n-grams starting at each byte.

    Returns the bucket ids (one row per n-gram length) and the word offsets. N-grams that cross a word boundary get the
    sentinel id `buckets`.
    """
    space = pa.scalar(b" ", pa.large_binary())
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(space, space, words.vocabulary)
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    bucket_ids = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.int64)
    hashes = np.zeros(len(data), np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, np.roll(data, -shift))
        bucket_ids[shift] = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(
            32
        )
        bucket_ids[shift, remaining_bytes <= shift] = buckets
    return bucket_ids, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(buckets + 1, np.int64)
            )
            for (texts,) in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _words(texts)
                bucket_ids, offsets = _hash_ngrams(words, buckets)
                occurrences = np.repeat(np.bincount(words.ids), np.diff(offsets))
                for row in bucket_ids:
                    np.add.at(counts, row, occurrences)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts[:buckets])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )
    release_memory()


def _word_log_likelihood_ratios(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihood ratio against a uniform model (one row per language) and its n-gram weight."""
    bucket_ids, offsets = _hash_ngrams(words, model.log_likelihoods.shape[1])
    # N-grams that cross a word boundary are clipped to the last bucket and then masked out.
    is_valid = bucket_ids < model.log_likelihoods.shape[1]
    byte_scores = (
        (table.take(bucket_ids, mode="clip") * is_valid).sum(axis=0)
        for table in model.log_likelihoods
    )
    # Average over n-gram lengths, since each length covers the same bytes.
    log_probs = (
        np.array(
            [np.add.reduceat(row, offsets[:-1], dtype=float) for row in byte_scores]
        )
        / _MAX_NGRAM_LENGTH
    )
    weights = np.add.reduceat(is_valid.sum(axis=0), offsets[:-1]) / _MAX_NGRAM_LENGTH
    return log_probs + weights * np.log(model.log_likelihoods.shape[1]), weights


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents, each restricted to its `allowed` languages. Return shares and log-likelihoods.

    Document i spans `sizes[i]` consecutive columns of `likelihoods`, one per distinct word, and is removed from the
    active set once it converges.
    """
    shares = allowed / allowed.sum(axis=0)
    log_likelihoods = np.empty(len(sizes))
    active = np.arange(len(sizes))
    while len(active):
        starts = np.cumsum(sizes) - sizes
        joint = np.repeat(shares[:, active], sizes, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint *= counts / marginal
        new_shares = np.add.reduceat(joint, starts, axis=1)
        new_shares /= new_shares.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active]).max(axis=0) >= _EM_TOLERANCE
        )
        shares[:, active] = new_shares
        if not unconverged.all():
            word_mask = np.repeat(unconverged, sizes)
            done_sizes = sizes[~unconverged]
            log_probs = counts[~word_mask] * np.log(marginal[~word_mask])
            log_likelihoods[active[~unconverged]] = np.add.reduceat(
                log_probs, np.cumsum(done_sizes) - done_sizes
            )
            likelihoods = likelihoods.compress(word_mask, axis=1)
            counts = counts[word_mask]
            active = active[unconverged]
            sizes = sizes[unconverged]
    return shares, log_likelihoods


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Choose each document's languages by greedy forward selection, starting from its best single language.

    Candidates are added while the log-likelihood gain exceeds the penalty. Returns the shares (0 for unselected
    languages) and the single-language log-likelihoods.
    """
    starts = np.cumsum(sizes) - sizes
    language_ids = np.arange(len(likelihoods))[:, None]
    single_ll = np.add.reduceat(counts * np.log(likelihoods), starts, axis=1)
    candidate_shares, _ = estimate_shares(
        likelihoods, counts, sizes, np.ones(single_ll.shape, bool)
    )
    min_gain = penalty + np.log(np.add.reduceat(counts, starts)) / 2

    selected = language_ids == single_ll.argmax(axis=0)
    shares = selected.astype(float)
    best_ll = single_ll.max(axis=0)
    active = np.arange(len(sizes))
    for _ in range(len(likelihoods) - 1):
        trial = selected[:, active]
        trial |= language_ids == np.where(
            trial, -1, candidate_shares[:, active]
        ).argmax(axis=0)
        trial_shares, trial_ll = estimate_shares(likelihoods, counts, sizes, trial)
        accepted = trial_ll - best_ll[active] > min_gain[active]
        if not accepted.any():
            break
        active = active[accepted]
        word_mask = np.repeat(accepted, sizes)
        selected[:, active], shares[:, active], best_ll[active] = (
            trial[:, accepted],
            trial_shares[:, accepted],
            trial_ll[accepted],
        )
        likelihoods = likelihoods.compress(word_mask, axis=1)
        counts = counts[word_mask]
        sizes = sizes[accepted]
    return shares, single_ll


def _identify_chunk_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> dict:
    labels = pa.array([*model.languages, UNDETERMINED])
    primary = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    mixtures = np.zeros((len(texts), len(model.languages)))
    fit = np.zeros(len(texts))

    bags, term_counts = _words(texts).bags()
    has_words = bags.sizes > 0
    if model.languages and has_words.any():
        # Scripts without spaces produce long tokens, so count each of those as several words.
        counts = term_counts * np.maximum(bags.word_bytes // 8, 1)[bags.ids]
        log_ratios, weights = _word_log_likelihood_ratios(bags, model)
        likelihoods = np.maximum(
            np.exp(log_ratios - log_ratios.max(axis=0)), _MIN_ODDS
        ).take(bags.ids, axis=1)
        shares, single_ll = _select_languages(
            likelihoods, counts, bags.sizes[has_words], penalty
        )
        primary[has_words] = top_ids = shares.argmax(axis=0)
        primary_ll = single_ll[top_ids, np.arange(len(top_ids))]
        unselected_ll = np.logaddexp.reduce(
            np.where(shares > 0, -np.inf, single_ll), axis=0
        )
        score[has_words] = shares.max(axis=0) * np.exp(
            primary_ll - np.logaddexp(primary_ll, unselected_ll)
        )
        mixtures[has_words] = shares.T
        word_fits = (log_ratios / model.gains[:, None]).take(bags.ids, axis=1)
        best_fit = np.where(
            np.repeat(shares > 0, bags.sizes[has_words], axis=1), word_fits, -np.inf
        ).max(axis=0)
        starts = bags.offsets[:-1][has_words]
        fit[has_words] = np.add.reduceat(
            term_counts * best_fit, starts
        ) / np.add.reduceat(term_counts * weights[bags.ids], starts)

    sizes = np.count_nonzero(mixtures, axis=1)
    language_ids = np.nonzero(mixtures)[1]
    fields = [
        labels.take(language_ids),
        pa.array(mixtures[segment_ids(sizes), language_ids].round(6)),
    ]
    mixture = to_list_array(pa.StructArray.from_arrays(fields, type=_SHARE_TYPE), sizes)
    return {
        "lang": labels.take(primary),
        "score": score.round(6),
        "mixture": mixture,
        "fit": fit.clip(0, 1).round(6),
    }
