"""Per-tile computation of the Jaccard similarity join: multiply two row blocks to find matching sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doorward.llm import arrays

# A column shared by more than this fraction of a tile's row pairs is cheaper to multiply in a dense panel.
_DENSITY_THRESHOLD = 1 / 256
_CELLS_PER_STEP = 1 << 20


class _SparseBlock(NamedTuple):
    """A binary sparse matrix with `height` rows in coordinate (COO) format, sorted by column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def find_tile_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """For each matched row, return the minimum set id in its tile-local component and its matching document count."""
    set_ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    column_lists = tile["columns"].combine_chunks()
    columns = column_lists.flatten().to_numpy()
    order = np.argsort(columns)
    starts, run_lengths = arrays.runs(columns[order])
    rows, columns = column_lists.value_parent_indices().to_numpy()[order], np.repeat(
        np.arange(len(starts)), run_lengths
    )
    weights = (
        tile["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()[order[starts]]
        .astype(np.float64)
    )

    def extract_block(row_mask: np.ndarray) -> _SparseBlock:
        return _SparseBlock(
            row_mask.sum(),
            (np.cumsum(row_mask) - 1)[rows[row_mask[rows]]],
            columns[row_mask[rows]],
        )

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_mask = blocks == low
    right_mask = blocks == high
    # Jaccard test, rearranged to compute in place: 100 * overlap >= threshold_pct * (left size + right size - overlap).
    scores = _weighted_matmul(
        extract_block(left_mask),
        extract_block(right_mask),
        weights * (100 + threshold_pct),
    )
    scores -= threshold_pct * sizes[left_mask, None]
    is_match = scores >= threshold_pct * sizes[right_mask]
    if low == high:
        np.fill_diagonal(is_match, False)

    link_counts = np.zeros(len(set_ids), np.int64)
    link_counts[left_mask] = np.einsum("ij,j->i", is_match, copies[right_mask])
    link_counts[right_mask] = np.einsum("ij,i->j", is_match, copies[left_mask])
    adjacency = np.zeros((len(set_ids), len(set_ids)), bool)
    adjacency[np.ix_(left_mask, right_mask)] = is_match
    roots = _label_connected_components(adjacency | adjacency.T, set_ids)
    return pa.table(
        {
            "set_id": set_ids[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _weighted_matmul(
    left: _SparseBlock, right: _SparseBlock, weights: np.ndarray
) -> np.ndarray:
    """Compute `left @ diag(weights) @ right.T`, multiplying dense columns in panels and sparse ones entry by entry."""
    overlaps = np.zeros((left.height, right.height))
    left_counts, right_counts = (
        np.bincount(block.columns, minlength=len(weights)) for block in (left, right)
    )
    is_dense = left_counts * right_counts > _DENSITY_THRESHOLD * overlaps.size

    def build_panel(
        block: _SparseBlock, panel_columns: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        panel = np.zeros((block.height, len(panel_columns)))
        entries = arrays.concat_ranges(
            np.searchsorted(block.columns, panel_columns), counts[panel_columns]
        )
        panel[
            block.rows[entries],
            np.repeat(np.arange(len(panel_columns)), counts[panel_columns]),
        ] = 1
        return panel

    dense_columns = np.flatnonzero(is_dense)
    panel_width = _CELLS_PER_STEP // (left.height + right.height) + 1
    for start in range(0, len(dense_columns), panel_width):
        panel_columns = dense_columns[start : start + panel_width]
        overlaps += (
            build_panel(left, panel_columns, left_counts) * weights[panel_columns]
        ) @ build_panel(right, panel_columns, right_counts).T

    pair_counts = np.where(is_dense, 0, right_counts)[left.columns]
    right_offsets = arrays.lengths_to_offsets(right_counts)
    for start, stop in (
        arrays.split_into_spans(pair_counts, _CELLS_PER_STEP)
        if pair_counts.any()
        else ()
    ):
        columns, counts = left.columns[start:stop], pair_counts[start:stop]
        right_rows = right.rows[arrays.concat_ranges(right_offsets[columns], counts)]
        flat_indices = (
            np.repeat(left.rows[start:stop] * right.height, counts) + right_rows
        )
        np.add.at(
            overlaps.reshape(-1), flat_indices, np.repeat(weights[columns], counts)
        )
    return overlaps


def _label_connected_components(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum id in its connected component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
