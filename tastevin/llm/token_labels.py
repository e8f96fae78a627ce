"""Derive word-level labels from document-level labels to train a sequence tagger.

A cue is a word or word prefix whose presence, or repeated presence, is almost exclusive to positive
texts and too frequent to be chance. Words that match a cue in a positive text are labelled positive.
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np

from tastevin.llm.symbols import distinct_per_segment, mix64

# Minimum ratio of a cue's rate in positive texts to its rate in negative texts.
MIN_RATIO = 10
_MARGIN = 1.0
_OCCURRENCES = (1, 2)


def label_words(
    features: np.ndarray, bounds: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return a boolean label for each word.

    ``features`` has one row of 31-bit hashes per feature type, with whole-word hashes first. The
    search is repeated on the positive texts that no cue covers yet, where rarer cues stand out.
    """
    text_ids = np.repeat(np.arange(len(is_positive), dtype=np.int32), np.diff(bounds))
    weights = _duplicate_weights(features[0], bounds)
    has_cue = np.zeros(len(text_ids), bool)
    uncovered = is_positive.copy()
    while uncovered.any() and not is_positive.all():
        contrast = _FeatureContrast(weights * uncovered, weights * ~is_positive)
        candidates = [
            cue for hashes in features for cue in contrast.candidates(hashes, text_ids)
        ]
        for _, threshold, word_indices in sorted(
            candidates, key=itemgetter(0), reverse=True
        ):
            # A short prefix must pass the threshold using only words not matched by stronger cues.
            unlabelled = word_indices[~has_cue[word_indices]]
            if contrast.evidence_of(text_ids[unlabelled]) > threshold:
                has_cue[unlabelled] = True
        if not uncovered[text_ids[has_cue]].any():
            break
        uncovered[text_ids[has_cue]] = False
    return has_cue & is_positive[text_ids]


class _FeatureContrast:
    """Compares the document frequencies of features between two weighted groups of texts."""

    def __init__(self, positive_weights: np.ndarray, negative_weights: np.ndarray):
        self.groups = np.array([positive_weights, negative_weights])
        self.totals = self.groups.sum(axis=1, keepdims=True)

    def evidence(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute log-likelihood ratios from each group's weighted document frequencies.

        Features whose positive-to-negative rate ratio is below ``MIN_RATIO`` score 0.
        """
        rates = doc_freqs / self.totals
        pooled = doc_freqs.sum(axis=0) / self.totals.sum()
        llr = _binary_entropy(pooled) * self.totals.sum() - (
            _binary_entropy(rates) * self.totals
        ).sum(axis=0)
        return np.where(rates[0] >= MIN_RATIO * rates[1], llr, 0)

    def evidence_of(self, text_ids: np.ndarray) -> float:
        """Return a feature's log-likelihood ratio, given the text id of each occurrence."""
        unique_ids, counts = np.unique(text_ids, return_counts=True)
        doc_freqs = [
            self.groups[:, unique_ids[counts >= min_count]].sum(axis=1)
            for min_count in _OCCURRENCES
        ]
        return self.evidence(np.transpose(doc_freqs)).max()

    def candidates(self, hashes: np.ndarray, text_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the score, significance threshold and word indices of each significant feature.

        To correct for multiple comparisons, the threshold grows with the number of features that
        are at least as frequent.
        """
        pairs, counts = np.unique(
            hashes.astype(np.int64) << 32 | text_ids, return_counts=True
        )
        for min_count in _OCCURRENCES:
            features, texts = np.divmod(pairs[counts >= min_count], 1 << 32)
            starts = np.flatnonzero(np.diff(features, prepend=-1))
            values = features[starts]
            doc_freqs = np.add.reduceat(self.groups[:, texts], starts, 1)
            frequency = doc_freqs.sum(axis=0)
            scores = self.evidence(doc_freqs)
            thresholds = (
                np.log(len(values) - np.searchsorted(np.sort(frequency), frequency))
                + _MARGIN
            )
            significant = np.flatnonzero(scores > thresholds)
            word_indices = np.flatnonzero(np.isin(hashes, values[significant]))
            for i in significant:
                yield scores[i], thresholds[i], word_indices[
                    hashes[word_indices] == values[i]
                ]


def _duplicate_weights(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Weight texts by inverse median shingle document frequency, so duplicates count once."""
    shingles = np.zeros(len(word_hashes), np.uint64)
    for offset in range(4):
        shingles = mix64(shingles + np.roll(word_hashes, -offset).astype(np.uint64))
    distinct_shingles, distinct_bounds = distinct_per_segment(shingles, bounds)
    _, inverse, counts = np.unique(
        distinct_shingles, return_inverse=True, return_counts=True
    )
    freqs_by_text = np.split(counts[inverse], distinct_bounds[1:])[:-1]
    return np.array(
        [1 / np.median(freqs) if len(freqs) else 1.0 for freqs in freqs_by_text]
    )


def _binary_entropy(rates: np.ndarray) -> np.ndarray:
    rates = rates.clip(1e-12, 1 - 1e-12)
    return -rates * np.log(rates) - (1 - rates) * np.log1p(-rates)
