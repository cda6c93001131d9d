"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

import numpy as np

from offerloom.llm.words import splitmix64

# Number of elements sampled per chunk, chosen so that the arrays fit in the CPU cache.
_STRIDE = 256

# Scales an odd 32-bit integer to a float in the open interval (0, 1).
_TO_UNIT = np.float32((1 - 2.0**-20) / 2**32)
_N_UNIFORMS = 5


class WeightedSampler:
    """Draws samples whose collision probability is the weighted Jaccard similarity of two sets."""

    def __init__(self, n_bands: int, rows_per_band: int):
        self._n_bands = n_bands
        self._n_samples = n_bands * rows_per_band
        seeds = splitmix64(
            np.arange(1, 1 + _N_UNIFORMS * (1 + self._n_samples), dtype=np.uint64)
        )
        self._streams = seeds[:_N_UNIFORMS, None]
        self._multipliers = (seeds[_N_UNIFORMS:].astype(np.uint32) | 1).reshape(
            _N_UNIFORMS, -1, 1
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash of the selected (element, level) per sample.

        ``elements`` must already be hashed, and ``weights`` must be positive.
        """
        sample_indices = np.arange(self._n_samples)
        min_log_costs = np.full(self._n_samples, np.inf, np.float32)
        signature = np.zeros(self._n_samples, np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(elements), _STRIDE):
            chunk = slice(start, start + _STRIDE)
            levels, log_costs = self._draw(elements[chunk], log_weights[chunk])
            min_indices = log_costs.argmin(axis=1)
            is_new_min = log_costs[sample_indices, min_indices] < min_log_costs
            level_bits = (
                levels[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            )
            signature[is_new_min] = (
                splitmix64(elements[chunk][min_indices]) + level_bits
            )[is_new_min]
            min_log_costs[is_new_min] = log_costs[sample_indices, min_indices][
                is_new_min
            ]
        return signature

    def bands(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band; keys of different bands collide only by chance."""
        position_salts = splitmix64(np.arange(self._n_samples, dtype=np.uint64))
        salted_hashes = splitmix64(self.samples(elements, weights) ^ position_salts)
        return salted_hashes.reshape(self._n_bands, -1).sum(axis=1).view(np.int64)

    def _draw(
        self, elements: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the paper's ``t`` and ``ln a`` per sample and element, using hash-based randomness."""
        odd_hashes = splitmix64(elements ^ self._streams).astype(np.uint32) | 1
        uniform = (self._multipliers * odd_hashes[:, None, :]).astype(np.float32)
        uniform *= _TO_UNIT
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        levels = np.floor(log_weights / r + beta)
        return levels, np.log(c) - r * (levels - beta + 1)
