"""Row hashing in NumPy, for random sampling and checksums that are independent of partitioning."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_to_uniform(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Map each id to a uniform value in the open interval (0, 1). Different ``seeds`` give independent values."""
    salt = np.random.SeedSequence(seeds).generate_state(1, np.uint64)
    return ((splitmix64(splitmix64(ids) ^ salt) >> 12) + 0.5) / 2.0**52


def compute_checksum(ids: np.ndarray, *columns: np.ndarray) -> int:
    """Sum the hashes of each row's id and column values. Partition checksums add up to the table's checksum."""
    hashes = splitmix64(ids)
    for column in np.column_stack(columns).astype(float).T:
        hashes = splitmix64(hashes ^ column.view(np.uint64))
    return (int((hashes >> 32).sum()) << 32) + int((hashes & 0xFFFFFFFF).sum())
