"""SetSketch (Ertl 2021): a mergeable, locality-sensitive sketch for sets of hashes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from packcast.llm.texts import GOLDEN_GAMMA, mix64

_MAX_REGISTER = np.iinfo(np.uint16).max
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SetSketch:
    """A sketch whose register ``i`` is the maximum ``floor(1 - log(x_i) / log(base))`` over a set.

    Each element draws one exponentially distributed ``x_i`` per register with the given ``rate``,
    so a register stores a minimum quantised on a log scale. The defaults fit in 16 bits and support
    sets of up to 10^18 elements. The probability that two sets have the same value in a register is
    at least their Jaccard similarity.
    """

    register_bits: int = 8
    base: float = 1.001
    rate: float = 20.0

    @property
    def n_registers(self) -> int:
        return 1 << self.register_bits

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per array of 64-bit hashes. Empty sets yield all zeros.

        Each element draws an ascending sequence of exponentially spaced points and assigns each to
        a random register. It stops once its points exceed all of its set's minima, so elements of
        a large set draw little more than one point each.
        """
        n_registers = self.n_registers
        minima = np.full((len(sets), n_registers), np.inf)
        elements = np.concatenate([np.empty(0, np.uint64), *sets])
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            draw_indices = n_drawn + np.arange(n_drawn // 3 + 1, dtype=np.uint64)
            random_bits = mix64(elements + GOLDEN_GAMMA * (draw_indices[:, None] + 1))
            uniform = ((random_bits >> 11).view(np.int64) + 0.5) * 2.0**-53
            points = last_points - np.cumsum(np.log(uniform), axis=0)
            flat_indices = set_ids * n_registers + (
                random_bits & (n_registers - 1)
            ).view(np.int64)
            np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
            is_active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            last_points = points[-1][is_active]
            n_drawn += len(draw_indices)
        levels = np.floor(
            1 - np.log(minima / (self.rate * n_registers)) / math.log(self.base)
        )
        return np.clip(levels, 0, _MAX_REGISTER).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def band_shape(self, threshold: float, miss_rate: float) -> tuple[int, int]:
        """Return the LSH ``(n_bands, width)`` with the widest bands that satisfy ``miss_rate``."""
        for width in range(self.n_registers, 0, -1):
            n_bands = self.n_registers // width
            if (1 - threshold**width) ** n_bands <= miss_rate:
                return n_bands, width
        raise ValueError(
            f"A threshold of {threshold} needs more registers for this miss rate."
        )

    @staticmethod
    def band_hashes(registers: np.ndarray, n_bands: int, width: int) -> np.ndarray:
        """Compute one LSH hash per set and band from the band number and its register values."""
        bands = registers[:, : n_bands * width].reshape(len(registers), n_bands, width)
        hashes = np.tile(
            np.arange(1, n_bands + 1, dtype=np.uint64), (len(registers), 1)
        )
        for offset in range(width):
            hashes = mix64(hashes * GOLDEN_GAMMA + bands[:, :, offset])
        return hashes.view(np.int64)

    def compare(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> JointEstimate:
        """Compare a non-empty set's registers with each row of ``other_registers``."""
        n_higher = np.count_nonzero(registers > other_registers, axis=1)
        n_lower = np.count_nonzero(registers < other_registers, axis=1)
        n_equal = self.n_registers - n_higher - n_lower
        return JointEstimate(
            n_higher, n_lower, n_equal, size / (size + other_sizes), self.base
        )


@dataclass(frozen=True)
class JointEstimate:
    """Counts of registers in which a set is higher than, lower than or equal to each other set.

    ``share`` is the set's fraction of each pair's combined size. Using the sizes and the direction
    of the differences gives a more precise estimate than the fraction of equal registers alone.
    """

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    share: np.ndarray
    base: float

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given the counts, up to a constant."""
        share_a, share_b = self.share, 1 - self.share
        exclusive_shares = np.array(
            [share_a - share_b * jaccard, share_b - share_a * jaccard]
        )
        p_higher, p_lower = -np.log1p(
            -exclusive_shares * (1 - 1 / self.base)
        ) / math.log(self.base)
        probs = np.maximum(
            [p_higher, p_lower, 1 - p_higher - p_lower], np.finfo(float).tiny
        )
        return (np.array([self.higher, self.lower, self.equal]) * np.log(probs)).sum(
            axis=0
        )

    def jaccard(self) -> np.ndarray:
        """Return the closed-form maximum-likelihood Jaccard estimate, valid for a base near 1."""
        share_a, share_b = self.share, 1 - self.share
        term_a = share_a**2 * (self.equal + self.lower)
        term_b = share_b**2 * (self.equal + self.higher)
        root = np.sqrt(
            (term_a - term_b) ** 2
            + 4 * self.higher * self.lower * (share_a * share_b) ** 2
        )
        return (term_a + term_b - root) / (
            2 * share_a * share_b * (self.higher + self.lower + self.equal)
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out the threshold.

        The test's false negative rate is at most ``miss_rate``.
        """
        estimate = self.jaccard()
        min_share = np.minimum(self.share, 1 - self.share)
        passes_size_filter = (
            min_share / (1 - min_share) >= threshold - _ROUNDING_TOLERANCE
        )
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio <= -math.log(miss_rate))
        )
