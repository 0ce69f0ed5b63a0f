"""An inverted multi-index for unit vectors (Babenko and Lempitsky 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_KMEANS_PASSES = 12
_CALIBRATION_PAIRS = 4_000
_ROWS_PER_BLOCK = 2_048
_ROWS_PER_MATMUL = 256


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """An index with one codebook per vector half, where each pair of codewords defines a cell.

    A vector is assigned to its nearest cell and probes its ``n_probes`` nearest for neighbours.
    """

    first: np.ndarray
    second: np.ndarray
    n_probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        cosine: float,
        target_recall: float,
        seed: int,
    ) -> MultiIndex:
        """Train the codebooks, then increase ``n_probes`` until recall reaches ``target_recall``.

        Near-duplicates are dropped before training; otherwise a large group would attract many
        codewords and be split across their cells. Recall is measured on sample vectors paired with
        random perturbations at exactly the given ``cosine`` similarity, so real pairs may need more
        probes. A pair counts as found if either vector probes the other's assigned cell.
        """
        rng = np.random.default_rng(seed)
        deduped = _drop_near_duplicate_vectors(sample, cosine)
        index = cls(
            *(
                _train_codebook(half, n_codewords, rng)
                for half in _split_halves(deduped)
            )
        )
        queries = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        perturbed = _perturb_to_cosine(queries, cosine, rng)
        n_cells = index.n_cells
        while index.n_probes < n_cells:
            cells = index.nearest_cells(queries)
            other_cells = index.nearest_cells(perturbed)
            found = (cells == other_cells[:, :1]).any(axis=1) | (
                other_cells == cells[:, :1]
            ).any(axis=1)
            if found.mean() >= target_recall:
                break
            index = replace(
                index, n_probes=min(math.ceil(index.n_probes * 1.2), n_cells)
            )
        return index

    @property
    def n_cells(self) -> int:
        """The total number of cells in the index."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's ``n_probes`` nearest cells, assigned cell first."""
        return np.concatenate(
            [self._traverse(block) for block in _split_blocks(vectors)]
        )

    def _traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, which merges two sorted lists by their pairwise sums.

        For each codeword in the first codebook, the frontier holds the distance to its nearest
        unvisited cell.
        """
        nearest, distances = [], []
        for half, codebook in zip(_split_halves(vectors), (self.first, self.second)):
            all_distances = _relative_squared_distances(half, codebook)
            nearest.append(
                np.argsort(all_distances, axis=1, kind="stable")[:, : self.n_probes]
            )
            distances.append(np.take_along_axis(all_distances, nearest[-1], axis=1))
        first_dists = distances[0]
        second_dists = np.pad(distances[1], ((0, 0), (0, 1)), constant_values=np.inf)
        rows = np.arange(len(vectors))
        visit_counts = np.zeros(first_dists.shape, int)
        frontier = first_dists + second_dists[:, :1]
        cells = []
        for _ in range(self.n_probes):
            i = frontier.argmin(axis=1)
            j = visit_counts[rows, i]
            cells.append(nearest[0][rows, i] * len(self.second) + nearest[1][rows, j])
            visit_counts[rows, i] += 1
            frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]
        return np.column_stack(cells)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. All-zero rows are unchanged."""
    tiny = np.finfo(float).smallest_subnormal
    vectors = vectors.astype(float)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def first_collision_steps(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return the first step at which either probe sequence in each pair hits the other's cell.

    Steps are zero-based. Pairs where neither sequence probes the other's assigned cell get the
    sequence length.
    """
    return np.minimum(
        _steps_to_cells(cells, other_cells[:, 0]),
        _steps_to_cells(other_cells, cells[:, 0]).T,
    )


def probe_mask(cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the probe sequences that visit each of ``target_cells``."""
    unique_cells, rows = np.unique(target_cells, return_inverse=True)
    return np.ascontiguousarray(
        _steps_to_cells(cells, unique_cells).T < cells.shape[1]
    )[rows]


def _steps_to_cells(cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    unique_cells, columns = np.unique(target_cells, return_inverse=True)
    rows, steps = np.nonzero(np.isin(cells, unique_cells))
    step_table = np.full((len(cells), len(unique_cells)), cells.shape[1], np.int32)
    step_table[rows, np.searchsorted(unique_cells, cells[rows, steps])] = steps
    return step_table[:, columns]


def _drop_near_duplicate_vectors(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Drop vectors whose similarity to any earlier vector is at least ``cosine``."""
    vectors_f32 = vectors.astype(np.float32)
    duplicate_masks = []
    for start in range(0, len(vectors), _ROWS_PER_MATMUL):
        end = start + _ROWS_PER_MATMUL
        duplicate_masks.append(
            np.tril(
                vectors_f32[start:end] @ vectors_f32[:end].T >= cosine, start - 1
            ).any(axis=1)
        )
    return vectors[~np.concatenate(duplicate_masks)]


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, [vectors.shape[1] // 2])


def _split_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.vsplit(vectors, range(_ROWS_PER_BLOCK, len(vectors), _ROWS_PER_BLOCK))


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _train_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[
        rng.choice(len(points), min(n_codewords, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_PASSES):
        nearest = np.concatenate(
            [
                _relative_squared_distances(b, codebook).argmin(axis=1)
                for b in _split_blocks(points)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))
        np.add.at(sums, nearest, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    noise = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return normalize_rows(cosine * vectors + math.sqrt(1 - cosine**2) * noise)
