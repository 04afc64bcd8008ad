"""Deterministic pseudorandom numbers for use in tasks, derived from row identity and independent of partitioning."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
