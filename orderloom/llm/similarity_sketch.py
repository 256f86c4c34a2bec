"""Fast similarity sketches of sets, with banding for locality-sensitive hashing (LSH).

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match
in a coordinate with probability equal to the Jaccard similarity of the sets, and the number of
matches satisfies Chernoff bounds, as with independent MinHashes. However, large sets need only
about one hashing pass, and small sets still fill every coordinate.
"""

import math

import numpy as np

from orderloom.llm.arrays import combine_hashes, offsets_to_segment_ids, rehash
from orderloom.llm.words import HashSequences

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = 48


def sketch(sets: HashSequences, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set, one row per set.

    Each pass assigns every element to a bin, and each bin keeps its minimum value. Values from
    earlier passes are always smaller. The first ``size`` passes assign bins by hash. Each of the
    next ``size`` passes assigns all elements to a single bin, filling any that are still empty.
    A set is skipped once all its bins are filled, since later passes cannot change them.
    """
    bins = np.full((len(sets.lengths), size), _EMPTY)
    elements = sets.values
    set_ids = offsets_to_segment_ids(sets.offsets)
    is_active = sets.lengths > 0
    for pass_idx in range(2 * size):
        if not len(elements):
            break
        hashed = rehash(elements, pass_idx)
        bin_idx = (
            ((hashed >> 32) * size >> 32).astype(np.intp)
            if pass_idx < size
            else pass_idx - size
        )
        values = hashed & (2**_VALUE_BITS - 1) | pass_idx << _VALUE_BITS
        np.minimum.at(bins.reshape(-1), set_ids * size + bin_idx, values)
        is_active[is_active] = bins[is_active].max(axis=1) == _EMPTY
        in_active_set = is_active[set_ids]
        elements = elements[in_active_set]
        set_ids = set_ids[in_active_set]
    return bins


def bands_needed(similarity: float, band_size: int, false_negative_rate: float) -> int:
    """Return the number of bands needed to stay within ``false_negative_rate`` at ``similarity``."""
    p_mismatch = 1 - similarity**band_size
    return (
        math.ceil(math.log(false_negative_rate) / math.log(p_mismatch))
        if p_mismatch
        else 1
    )


def band_keys(sets: HashSequences, n_bands: int, band_size: int) -> np.ndarray:
    """Hash each band of each set's sketch, seeding by band index so bands do not share keys."""
    bands = sketch(sets, n_bands * band_size).reshape(-1, band_size, n_bands)
    keys = np.arange(n_bands)
    for row in range(band_size):
        keys = combine_hashes(keys, bands[:, row])
    return keys
