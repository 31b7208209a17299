"""Two interpolated Kneser-Ney bigram models, non-toxic and toxic, that back off to shared counts.

    P(word | previous) = (discounted bigram count + backoff(previous) * P(word)) / count(previous)
    P(word)            = (discounted continuation count + discounted stem count
                          * P_shared(word | stem) + backoff * P_shared(word)) / total continuations

Each n-gram count is discounted, and the discount becomes a continuation count for the next lower
order. The lower order therefore counts contexts rather than occurrences. A pruned n-gram
contributes its full count (Siivola et al., 2007). Words back off to their stem, so rare forms of
the same word share statistics. The lowest order pools the remaining counts of both classes, so an
n-gram that is too rare to discriminate between them is equally likely in both.

Count arrays have one row per n-gram and one column per class: non-toxic, then toxic.
"""

import numpy as np

# Critical value of the G-test at p = 0.01.
SIGNIFICANCE_THRESHOLD = 6.63
# The classes' language and topic mix alone can shift common word rates by up to this factor.
MIN_RATE_RATIO = 3
DISCOUNT = 0.75


def is_discriminative(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Test whether each n-gram's between-class rate ratio significantly exceeds ``MIN_RATE_RATIO``.

    ``exposure`` is the number of positions where the n-gram could have occurred.
    """
    significant = np.zeros(len(counts), bool)
    for label, factors in enumerate(([MIN_RATE_RATIO, 1], [1, MIN_RATE_RATIO])):
        odds = exposure * factors
        expected = counts.sum(1, keepdims=True) * _safe_divide(
            odds, odds.sum(-1, keepdims=True), 0
        )
        statistic = 2 * (
            counts * np.log(_safe_divide(counts, expected * (counts > 0), 1))
        ).sum(1)
        significant |= (counts > expected)[:, label] & (
            statistic >= SIGNIFICANCE_THRESHOLD
        )
    return significant


class ClassBigrams:
    """Non-toxic and toxic bigram models over zero-based word ids.

    ``context_counts`` holds how often each word precedes another. ``bigram_counts`` covers the
    frequent bigrams, whose ``bigram_keys`` (previous * vocabulary size + word) must be sorted.
    ``stems`` maps each word to a stem id; by default, every word has its own stem.
    """

    def __init__(
        self,
        word_counts: np.ndarray,
        context_counts: np.ndarray,
        bigram_keys: np.ndarray,
        bigram_counts: np.ndarray,
        stems: np.ndarray | None = None,
        discount: float = DISCOUNT,
    ):
        self._size = len(word_counts)
        stems = np.arange(self._size) if stems is None else stems
        selected = is_discriminative(
            bigram_counts, context_counts[bigram_keys // self._size]
        )
        bigram_keys = bigram_keys[selected]
        discounted = np.maximum(bigram_counts[selected] - discount, 0)
        previous, word = np.divmod(bigram_keys, self._size)
        self._backoff = 1 - _safe_divide(
            self._sums(previous, discounted), context_counts, 0
        )
        # Append a sentinel so that searches past the largest key stay in bounds.
        self._pair_keys = np.append(bigram_keys, self._size**2)
        self._pair_shares = np.vstack(
            [_safe_divide(discounted, context_counts[previous], 0), [0, 0]]
        )
        self._unigrams = self._lower_orders(
            word_counts - self._sums(word, discounted), stems, discount
        )

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for each class."""
        keys = previous * self._size + words
        result = self._backoff.take(previous, axis=0) * self._unigrams.take(
            words, axis=0
        )
        indices = np.searchsorted(self._pair_keys, keys)
        matched = np.flatnonzero(self._pair_keys[indices] == keys)
        result[matched] += self._pair_shares[indices[matched]]
        return result

    def _lower_orders(
        self, counts: np.ndarray, stems: np.ndarray, discount: float
    ) -> np.ndarray:
        """Compute P(word) for each class from the continuation counts."""
        total = counts.sum(axis=0)

        def discount_and_prune(counts: np.ndarray) -> np.ndarray:
            return (
                np.maximum(counts - discount, 0)
                * is_discriminative(counts, total)[:, None]
            )

        discounted_words = discount_and_prune(counts)
        stem_counts = self._sums(stems, counts - discounted_words)
        discounted_stems = discount_and_prune(stem_counts)
        pooled = (counts - discounted_words).sum(axis=1, keepdims=True) + discount
        within_stem = pooled / self._sums(stems, pooled)[stems]

        class_counts = discounted_words + discounted_stems[stems] * within_stem
        residual = (stem_counts - discounted_stems).sum(axis=1, keepdims=True)
        shared = residual[stems] * within_stem + discount
        backoff_mass = 1 - _safe_divide(class_counts.sum(axis=0), total, 0)
        return (
            _safe_divide(class_counts, total, 0) + backoff_mass * shared / shared.sum()
        )

    def _sums(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(ids, column, self._size) for column in counts.T], axis=1
        )


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    numerator, denominator = np.broadcast_arrays(numerator, denominator)
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, float(default)),
        where=denominator > 0,
    )
