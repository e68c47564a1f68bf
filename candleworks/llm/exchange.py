"""Exchange word clustering (Kneser and Ney, 1993) for the class bigram model of Brown et al. (1992)."""

import numpy as np

# Convergence threshold: stop after a sweep that gains no more than this many nats per token.
MIN_GAIN = 2e-4

# Slack added to each bound, in nats per neighbour. It exceeds the rounding error of single-precision summation.
_ROUNDING_TOLERANCE = 1e-3


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray, class_count: int) -> float:
    """Compute the class-dependent part of the training text's log-likelihood."""
    return class_log_likelihood(count_class_bigrams(bigrams, classes, class_count))


def class_log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the log-likelihood from class bigram counts."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate unit bigram counts into a matrix of class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def cluster_units(bigrams: np.ndarray, class_count: int) -> np.ndarray:
    """Assign each unit to a class, where ``bigrams[a, b]`` counts how often unit ``b`` directly follows unit ``a``.

    Classes are initialised round-robin in frequency order. Each unit in turn then moves to the class that maximises
    the likelihood, until the sweeps converge. Class 0 is reserved for unit 0, the boundary between texts.
    """
    totals = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (class_count - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, class_count)
    while True:
        sweep_gain = sum(
            _move_to_best_class(unit, bigrams, classes, class_bigrams)
            for unit in by_frequency[totals[by_frequency] > 0]
        )
        if sweep_gain <= MIN_GAIN * totals.sum():
            return classes


def find_best_moves(
    contexts: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and the exact gain from moving only that word. Class 0 is left unchanged.

    A word's row in ``contexts`` holds its successor counts by class, then its predecessor counts by class (both
    excluding the word itself), and finally its self-loop count: how often it directly follows itself.
    """
    class_count = len(class_bigrams)
    rows = np.arange(len(classes))
    class_totals = class_bigrams.sum(axis=1)
    next_counts = contexts[:, :class_count]
    prev_counts = contexts[:, class_count:-1]
    self_loops = contexts[:, -1]
    word_totals = next_counts.sum(axis=1) + self_loops
    context_bigrams = np.vstack([class_bigrams.T, class_bigrams])
    diagonal = class_bigrams.diagonal()

    # Most words have the same few small counts, so each distinct term is computed once.
    distinct, inverse = np.unique(word_totals, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, distinct[:, None]))[inverse]
    is_nonzero = contexts > 0
    words, columns = np.nonzero(is_nonzero[:, :-1])
    counts = contexts[words, columns]
    distinct, inverse = np.unique(
        counts.astype(np.int64) * len(context_bigrams) + columns, return_inverse=True
    )
    terms = _x_log_x_delta(
        context_bigrams[distinct % len(context_bigrams)],
        (distinct // len(context_bigrams))[:, None],
    )
    lengths = np.bincount(words, minlength=len(classes))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        batch_rows = np.flatnonzero(lengths == length)
        gains[batch_rows] += terms[
            inverse[starts[batch_rows] + np.arange(length)[:, None]]
        ].sum(axis=0)

    # Correct for cells that a move updates twice: between the old and new classes, and within the new class.
    has_next = is_nonzero[:, :class_count]
    has_prev = is_nonzero[:, class_count:-1]
    for matrix, additions, removals, has_removals in (
        (class_bigrams, next_counts, prev_counts, has_prev),
        (class_bigrams.T, prev_counts, next_counts, has_next),
    ):
        word, new_class = np.nonzero(
            has_removals & (additions[rows, classes] > 0)[:, None]
        )
        cell = matrix[new_class, classes[word]]
        added = additions[word, classes[word]]
        gains[word, new_class] += _x_log_x_delta(
            cell - removals[word, new_class], added
        ) - _x_log_x_delta(cell, added)
    word, new_class = np.nonzero(has_next & has_prev | is_nonzero[:, -1:])
    cell = diagonal[new_class]
    next_added = next_counts[word, new_class]
    prev_added = prev_counts[word, new_class]
    gains[word, new_class] += (
        _x_log_x_delta(cell, next_added + prev_added + self_loops[word])
        - _x_log_x_delta(cell, next_added)
        - _x_log_x_delta(cell, prev_added)
    )

    old_class = classes[words]
    removal_gains = _x_log_x_delta(
        diagonal[classes],
        -next_counts[rows, classes] - prev_counts[rows, classes] - self_loops,
    )
    removal_gains += np.bincount(
        words,
        _x_log_x_delta(context_bigrams[columns, old_class], -counts)
        * (columns % class_count != old_class),
        len(classes),
    )
    gains += (removal_gains - 2 * _x_log_x_delta(class_totals[classes], -word_totals))[
        :, None
    ]
    gains[rows, classes] = gains[:, 0] = gains[classes == 0] = 0
    best_class = gains.argmax(axis=1)
    return np.where(best_class > 0, best_class, classes), gains[rows, best_class]


class MoveFilter:
    """Prunes words that :func:`find_best_moves` would not move, using a single matrix product.

    Because x log x is convex, it lies below its chords. Their slopes give an upper bound on a move's gain that is
    linear in the word's context counts.
    """

    def __init__(self, class_bigrams: np.ndarray):
        self.class_count = len(class_bigrams)
        self._between = class_bigrams
        self._slopes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def may_gain(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Flag every word that has a better class. False positives are rare if the words have similar frequencies."""
        gain_slopes, loss_slopes = self._slopes_up_to(
            1 << int(contexts.max(initial=0)).bit_length()
        )
        min_losses = np.einsum("ij,ij->i", contexts, loss_slopes.take(classes, axis=0))
        return _max_over_other_classes(contexts @ gain_slopes, classes) > min_losses

    def may_gain_once(
        self, next_classes: np.ndarray, prev_classes: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`may_gain` for words that occur once, given the classes of their two neighbours."""
        (gain_slopes, loss_slopes), prev_classes = self._slopes_up_to(
            1
        ), prev_classes + np.int64(self.class_count)
        max_gains = gain_slopes.take(next_classes, axis=0)
        max_gains += gain_slopes.take(prev_classes, axis=0)
        return (
            _max_over_other_classes(max_gains, classes)
            > loss_slopes[classes, next_classes] + loss_slopes[classes, prev_classes]
        )

    def _slopes_up_to(self, max_count: int) -> tuple[np.ndarray, np.ndarray]:
        if max_count not in self._slopes:
            self._slopes[max_count] = self._chords(max_count)
        return self._slopes[max_count]

    def _chords(self, max_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slopes that bound the gain from above and the loss from below, for counts up to ``max_count``.

        Gain slopes are indexed by (context, new class) and loss slopes by (old class, context).
        """
        class_bigrams = self._between
        total_slopes = 2 * _x_log_x_delta(self._between.sum(axis=1), 1)

        def stack_by_context(slopes: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    slopes - total_slopes[:, None],
                    slopes.T,
                    slopes.diagonal() - total_slopes,
                ]
            ).astype(np.float32)

        # A diagonal cell receives a word's successor, predecessor and self-loop counts combined.
        added = max_count * (1 + 2 * np.eye(len(class_bigrams)))
        removed = np.clip(class_bigrams, 1, added)
        gain_slopes = _x_log_x_delta(class_bigrams, added) / added
        loss_slopes = _x_log_x_delta(class_bigrams, -removed) / -removed
        return stack_by_context(
            gain_slopes + _ROUNDING_TOLERANCE
        ).T.copy(), stack_by_context(loss_slopes - _ROUNDING_TOLERANCE)


def _max_over_other_classes(gains: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the maximum of each row, excluding its own class and class 0."""
    rows = np.arange(len(classes))
    gains[rows, classes] = gains[:, 0] = -np.inf
    return gains[rows, gains.argmax(axis=1)]


def _move_to_best_class(
    unit: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Move ``unit`` to its best class, update ``classes`` and ``class_bigrams`` in place, and return the gain."""
    old_class = classes[unit]
    self_loops = bigrams[unit, unit]
    next_counts, prev_counts = (
        np.bincount(classes, counts, len(class_bigrams))
        for counts in (bigrams[unit], bigrams[:, unit])
    )
    next_counts[old_class] -= self_loops
    prev_counts[old_class] -= self_loops

    def update_counts(target: int, sign: int) -> None:
        class_bigrams[target] += sign * next_counts
        class_bigrams[:, target] += sign * prev_counts
        class_bigrams[target, target] += sign * self_loops

    update_counts(old_class, -1)
    base_terms = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + prev_counts
    deltas = (
        _x_log_x(class_bigrams + next_counts)
        - base_terms
        + (_x_log_x(class_bigrams + prev_counts[:, None]) - base_terms).T
    )
    np.fill_diagonal(
        deltas,
        _x_log_x(diagonal + next_counts + prev_counts + self_loops)
        - base_terms.diagonal(),
    )
    gains = deltas.sum(axis=1) - 2 * (
        _x_log_x(class_totals + next_counts.sum() + self_loops) - _x_log_x(class_totals)
    )
    best_class = 1 + gains[1:].argmax()
    # Keep the current class on a tie. A zero-gain merge would erase a distinction that later words could use.
    classes[unit] = new_class = (
        old_class
        if np.isclose(gains[best_class], gains[old_class], rtol=1e-12)
        else best_class
    )
    update_counts(new_class, 1)
    return gains[new_class] - gains[old_class]


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
