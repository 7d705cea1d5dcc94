"""Brute-force reference implementation of periodic runs, comparing every lag at every position."""

import numpy as np


def reference_runs(words, min_length=12):
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    vocabulary = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(np.r_[False, word_ids[lag:] == word_ids[:-lag], False])
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + lag
        is_run = lengths >= max(min_length, 2 * lag)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
