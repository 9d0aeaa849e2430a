"""Tunable constants of the engine, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Params:
    """Defaults reproduce the behaviour the stored tables were built with.

    window_ms      length of a feature window; windows are half-open [start, start + window_ms)
    min_tail_ms    an upload window is kept only if start < last sample time - min_tail_ms
    max_gap_ms     a gap larger than this between consecutive samples splits a recording
    min_samples    a (device, activity) group needs more than this many samples for raw training
    peak_ratio     a sample is a peak when its peak signal exceeds peak_ratio * max(y) of its window
    retrain_after  the ingest stream refits the models once more feature rows than this accumulated
    order_bucket_ms  width of the time slices used to order a device's samples without sorting
                   its whole history in one task (see functions.ordering)
    """

    window_ms: int = 5000
    min_tail_ms: int = 2500
    max_gap_ms: int = 400
    min_samples: int = 100
    peak_ratio: float = 0.9
    retrain_after: int = 100
    order_bucket_ms: int = 3_600_000
    # classifiers
    num_classes: int = 3
    max_depth: int = 9
    max_bins: int = 32
    impurity: str = "gini"
    num_trees: int = 10
    subset_strategy: str = "auto"
    forest_seed: int = 12345
    # evaluation
    holdout_repeats: int = 25

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT_PARAMS = Params()
