"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017).

A sketch of ``size`` bins is filled in up to ``2 * size`` rounds. Each of the first ``size`` rounds
rehashes every element into a random bin. Each later round assigns all elements to one fixed bin, so
no bin can stay empty. A bin keeps the minimum hash from the earliest round that filled it, and a
set is skipped once its sketch is full. This takes ``O(n + size log size)`` hash evaluations for
``n`` elements, compared with ``n * size`` for classic MinHash.

Two sketches match in a bin with probability equal to the Jaccard similarity of their sets. For sets
of any size, the number of matching bins satisfies the same Chernoff bounds as independent samples.
"""

import numpy as np

from hourbook.llm.arrays import hash_to_bin, splitmix64

EMPTY_BIN = 2**64 - 1


def compute_similarity_sketches(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int, size: int, seed: int = 0
) -> np.ndarray:
    """Compute one sketch per set. ``set_indices`` maps each 64-bit element to its set.

    ``EMPTY_BIN`` appears only in the sketches of empty sets.
    """
    sketches = np.full((n_sets, size), EMPTY_BIN, np.uint64)
    is_active = np.bincount(set_indices, minlength=n_sets) > 0
    for round_index in range(2 * size):
        if not len(elements):
            break
        hashes = splitmix64(elements, seed * 2 * size + round_index)
        bins = hash_to_bin(hashes, size) if round_index < size else round_index - size
        np.minimum.at(
            sketches.ravel(),
            set_indices * size + bins,
            hashes & 0xFFFFFFFF | round_index << 32,
        )
        has_empty_bins = sketches[is_active].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.all():
            is_active[is_active] = has_empty_bins
            elements = elements[is_active[set_indices]]
            set_indices = set_indices[is_active[set_indices]]
    return sketches


def false_negative_probability(
    similarity: float, n_bands: int, band_size: int
) -> float:
    """Estimate the probability that two sets with the given similarity match in no LSH band."""
    return (1 - similarity**band_size) ** n_bands
