"""Task-level operations on a region of the Jaccard metric space: pivot partitioning and similarity join.

A region is a self-join of its members or, if they have sides, a join between left and right.
Partitioning assigns each member to the Voronoi cell of its nearest pivot. By the triangle inequality, a
member can have a match in another cell only if that cell's pivot is at most twice the distance threshold
farther away than its own; such members are replicated to the two-sided *window* partition of the two
cells. Every candidate pair therefore appears in exactly one partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from switchtally.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

BOTH, LEFT, RIGHT = 0, 1, 2
SAMPLE, MOST_PIVOTS = 32, 8

_MAX_BLOCK_CELLS = 1 << 21
# Approximate number of matrix multiplication operations that cost as much as enumerating one pair.
_MATMUL_SPEEDUP = 256


class ShingleSpace:
    """The shingle sets of a task's members, indexed by row."""

    def __init__(self, members: pa.Table):
        shingle_sets = members["shingles"].combine_chunks()
        self.sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.sizes)
        self._shingles = shingle_sets.flatten().to_numpy()

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the left and right sets."""
        members = np.concatenate([left, right])
        encoded = pa.array(
            self._shingles[concat_ranges(self._starts[members], self.sizes[members])]
        ).dictionary_encode()
        rows = np.repeat(np.arange(len(members)), self.sizes[members])
        columns = encoded.indices.to_numpy()
        is_left = rows < len(left)
        shape = (len(left), len(right))
        left_counts = np.bincount(columns[is_left], minlength=len(encoded.dictionary))
        right_counts = np.bincount(columns) - left_counts
        is_common = left_counts * right_counts * _MATMUL_SPEEDUP > shape[0] * shape[1]
        common = is_common[columns]
        rare = ((left_counts * right_counts > 0) & ~is_common)[columns]
        overlaps = _compute_dense_overlaps(
            rows[common], (np.cumsum(is_common) - 1)[columns[common]], shape
        )
        if rare.any():
            rare_left = rare & is_left
            rare_right = rare & ~is_left
            _add_sparse_overlaps(
                overlaps,
                rows[rare_left],
                columns[rare_left],
                rows[rare_right] - shape[0],
                columns[rare_right],
            )
        return overlaps

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = self.overlaps(left, right)
        return 1 - overlaps / (self.sizes[left, None] + self.sizes[right] - overlaps)

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of pairs with similarity of at least ``threshold_pct``, using integer arithmetic."""
        return (100 + threshold_pct) * self.overlaps(left, right) >= threshold_pct * (
            self.sizes[left, None] + self.sizes[right]
        )


def _compute_dense_overlaps(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count overlaps on frequent shingles by blockwise multiplication of their incidence matrix."""
    overlaps = np.zeros(shape, np.int64)
    num_columns = columns.max(initial=-1) + 1
    block_width = max(1, min(num_columns, _MAX_BLOCK_CELLS // sum(shape)))
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros((sum(shape), block_width), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block[: shape[0]] @ block[shape[0] :].T).astype(np.int32)
    return overlaps


def _add_sparse_overlaps(
    overlaps: np.ndarray,
    left_rows: np.ndarray,
    left_columns: np.ndarray,
    right_rows: np.ndarray,
    right_columns: np.ndarray,
) -> None:
    """Add overlaps on rare shingles in place, using an inverted index from shingle to right rows."""
    right_counts = np.bincount(right_columns)
    right_rows = right_rows[np.argsort(right_columns)]
    offsets = lengths_to_offsets(right_counts)
    batch_size = max(1, _MAX_BLOCK_CELLS // right_counts.max())
    for start in range(0, len(left_rows), batch_size):
        shingles = left_columns[start : start + batch_size]
        row_offsets = np.repeat(
            left_rows[start : start + batch_size] * overlaps.shape[1],
            right_counts[shingles],
        )
        np.add.at(
            overlaps.reshape(-1),
            row_offsets
            + right_rows[concat_ranges(offsets[shingles], right_counts[shingles])],
            1,
        )


def _compute_pivot_slack(sample_distances: np.ndarray, radius: float) -> float:
    """Return how much farther a member's assigned pivot may be than its nearest, to avoid skewed cells.

    Near-duplicates tend to share a nearest pivot. Slack spreads them out, at the cost of wider windows.
    """
    for slack in (0, radius / 2, radius, 2 * radius):
        eligible = (
            sample_distances <= sample_distances.min(axis=1, keepdims=True) + slack
        )
        cell_fractions = (eligible / eligible.sum(axis=1, keepdims=True)).mean(axis=0)
        if cell_fractions.max() <= min(0.5, 2.5 / len(cell_fractions)):
            return slack
    return 1.0


def _partition_by_pivots(
    distances: np.ndarray,
    sample_distances: np.ndarray,
    sides: np.ndarray,
    random_keys: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return partition assignments as parallel arrays of member index, partition ID and join side."""
    radius = 1 - threshold_pct / 100
    num_pivots = distances.shape[1]
    excess = (
        distances
        - distances.min(axis=1, keepdims=True)
        - _compute_pivot_slack(sample_distances, radius)
    )
    eligible_counts = np.cumsum(excess <= 0, axis=1)
    cells = np.argmax(
        eligible_counts > (random_keys % eligible_counts[:, -1])[:, None], axis=1
    )
    members, neighbors = np.nonzero(excess <= 2 * radius + 1e-9)
    cells, sides = cells[members], sides[members]
    sides = np.where(
        (sides == BOTH) & (cells != neighbors),
        np.where(cells < neighbors, LEFT, RIGHT),
        sides,
    )
    return (
        members,
        np.where(
            sides == RIGHT,
            neighbors * num_pivots + cells,
            cells * num_pivots + neighbors,
        ),
        sides,
    )


def partition_chunk(chunk: pa.Table, threshold_pct: int) -> pa.Table:
    """Partition one chunk of a large region. All chunks of a region get the same ``sampled`` rows."""
    space = ShingleSpace(chunk)
    random_keys = chunk["draw"].to_numpy()
    is_sampled = chunk["sampled"].to_numpy()
    sample = np.flatnonzero(is_sampled)
    members = np.flatnonzero(~is_sampled)
    sample = sample[np.argsort(random_keys[sample])]
    pivots = sample[: chunk["pivots"][0].as_py()]
    distances = space.distances(np.arange(len(chunk)), pivots)
    rows, partition_ids, sides = _partition_by_pivots(
        distances[members],
        distances[sample],
        chunk["side"].to_numpy()[members],
        random_keys[members],
        threshold_pct,
    )
    assigned = chunk.select(["region", "node", "weight"]).take(members[rows])
    return assigned.append_column("side", [sides.astype(np.int32)]).append_column(
        "part", [partition_ids]
    )


def _count_pairs(sides: np.ndarray) -> int:
    num_both, num_left, num_right = np.bincount(sides, minlength=3)
    return num_both * (num_both - 1) // 2 + num_left * num_right


def _find_similar_pairs(
    space: ShingleSpace, members: np.ndarray, sides: np.ndarray, threshold_pct: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a region's similar pairs, partitioning recursively while that prunes at least half the candidates."""
    if len(members) > SAMPLE:
        random_keys = splitmix64_finalize(
            (members + len(members) * len(space.sizes)).astype(np.uint64)
        ).view(np.int64)
        distances = space.distances(
            members, members[np.argsort(random_keys)[:MOST_PIVOTS]]
        )
        rows, partition_ids, new_sides = _partition_by_pivots(
            distances, distances, sides, random_keys, threshold_pct
        )
        subregions = [
            (members[rows[partition_ids == i]], new_sides[partition_ids == i])
            for i in np.unique(partition_ids)
        ]
        if 2 * sum(
            _count_pairs(sub_sides) for _, sub_sides in subregions
        ) <= _count_pairs(sides):
            for sub_members, sub_sides in subregions:
                if _count_pairs(sub_sides):
                    yield from _find_similar_pairs(
                        space, sub_members, sub_sides, threshold_pct
                    )
            return
    left = members[sides != RIGHT]
    right = members[sides != LEFT]
    is_similar = space.links(left, right, threshold_pct)
    left_indices, right_indices = np.nonzero(
        np.triu(is_similar, 1) if sides[0] == BOTH else is_similar
    )
    yield left[left_indices], right[right_indices]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the connected components of each edge's endpoints, updating ``roots`` in place."""
    while len(src):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while np.any(roots != roots[roots]):
            roots[:] = roots[roots]
        unmerged = roots[src] != roots[dst]
        src, dst = src[unmerged], dst[unmerged]


def join_region(region: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each matched member's local component ``root`` and number of similar documents (``links``).

    Pairs are aggregated within the task and never emitted.
    """
    nodes = region["node"].to_numpy()
    copies = region["copies"].to_numpy()
    roots = np.arange(len(region))
    link_counts = np.zeros(len(region), np.int64)
    for src, dst in _find_similar_pairs(
        ShingleSpace(region), roots.copy(), region["side"].to_numpy(), threshold_pct
    ):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        _union_components(roots, src, dst)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
