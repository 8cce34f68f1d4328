"""Weighted MinHash using improved consistent weighted sampling (ICWS; Ioffe, 2010).

The probability that two weighted sets yield the same sample is their weighted Jaccard similarity.
"""

from functools import lru_cache

import numpy as np

from feederlake.llm.arrays import hash_rows, mix64

_POOL_BITS = 12
_ELEMENT_BATCH_SIZE = 256


@lru_cache(maxsize=1)
def _build_random_pools(num_samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute pools of the ICWS random variates r, log(c) and beta.

    An element's hash selects one row of each pool, which is much cheaper than sampling per element.
    """
    rng = np.random.RandomState(0)
    shape = (1 << _POOL_BITS, num_samples)
    pools = rng.gamma(2, 1, shape), np.log(rng.gamma(2, 1, shape)), rng.random(shape)
    return tuple(pool.astype(np.float32) for pool in pools)


def draw_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return `num_samples` hashed samples of the 64-bit `elements`. Weights must be positive."""
    pool_indices = mix64(elements)
    pool_indices = [
        pool_indices >> np.uint64(n * _POOL_BITS) & np.uint64((1 << _POOL_BITS) - 1)
        for n in range(3)
    ]
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    columns = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    sampled_elements = np.zeros(num_samples, np.uint64)
    sampled_levels = np.zeros(num_samples, np.float32)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch_slice = slice(start, start + _ELEMENT_BATCH_SIZE)
        r, log_c, beta = (
            pool[indices[batch_slice]]
            for pool, indices in zip(_build_random_pools(num_samples), pool_indices)
        )
        level = np.floor(log_weights[batch_slice] / r + beta)
        log_a = log_c - r * (level - beta + 1)
        min_rows = log_a.argmin(axis=0)
        is_new_min = log_a[min_rows, columns] < min_log_a
        min_rows = min_rows[is_new_min]
        update_cols = columns[is_new_min]
        min_log_a[update_cols] = log_a[min_rows, update_cols]
        sampled_elements[update_cols], sampled_levels[update_cols] = (
            elements[batch_slice][min_rows],
            level[min_rows, update_cols],
        )
    return hash_rows(sampled_elements, sampled_levels.astype(np.int64).view(np.uint64))


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive samples to an LSH key that matches only if the whole band does."""
    positional_hashes = hash_rows(signature, np.arange(len(signature), dtype=np.uint64))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
