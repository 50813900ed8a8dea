"""Per-tile step of the Jaccard join: filter group pairs, then expand and verify their members."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratamart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

LINKS_SCHEMA = (
    "size long, fingerprint long, root_size long, root_fingerprint long, links long"
)

_COLUMN_BATCH_SIZE = 1 << 11


def tile_links(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return each linked set's component root and link count within this tile."""
    numerator, denominator = similarity.as_integer_ratio()
    size, fingerprint, copies, bucket, is_build = (
        tile[name].to_numpy()
        for name in ("size", "fingerprint", "copies", "home", "is_host")
    )
    set_keys = [fingerprint, size]
    _, first_row, set_id = np.unique(
        set_keys, axis=1, return_index=True, return_inverse=True
    )
    build = np.flatnonzero(is_build)
    probe = np.flatnonzero(~is_build)

    # Pairs within the same bucket appear in both orders, so keep only one.
    dedup_mask = (bucket[build, None] != bucket[probe]) | (
        set_id[build, None] < set_id[probe]
    )
    pairs = _groups_could_match(tile, build, probe, similarity) & dedup_mask
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    build = build[rows]
    probe = probe[columns]
    pairs = pairs[np.ix_(rows, columns)]
    tokens = tile["tokens"].combine_chunks()
    overlap = _intersection_sizes(tokens.take(build), tokens.take(probe))
    linked = pairs & (
        overlap * (numerator + denominator)
        >= (size[build, None] + size[probe]) * numerator
    )

    n_links = np.zeros(len(tile), np.int64)
    n_links[build], n_links[probe] = linked @ copies[probe], copies[build] @ linked
    matched = np.flatnonzero(n_links)
    root = first_row[
        _component_roots(linked, set_id[build], set_id[probe], len(tile))[
            set_id[matched]
        ]
    ]
    return pa.table(
        [
            size[matched],
            fingerprint[matched],
            size[root],
            fingerprint[root],
            n_links[matched],
        ],
        ["size", "fingerprint", "root_size", "root_fingerprint", "links"],
    )


def _groups_could_match(
    tile: pa.Table, build: np.ndarray, probe: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a mask of the build-probe pairs whose groups pass the size and prefix filters."""
    numerator, denominator = similarity.as_integer_ratio()
    group, size, prefix = (
        tile[name].to_numpy() for name in ("group", "size", "prefix")
    )
    tokens = tile["tokens"].combine_chunks()

    def get_groups(rows: np.ndarray) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
        keys = [group[rows], size[rows]]
        _, first, group_idx = np.unique(
            keys, axis=1, return_index=True, return_inverse=True
        )
        first = rows[first]
        prefix_idx = concat_ranges(tokens.offsets.to_numpy()[first], prefix[first])
        return (
            size[first],
            to_list_array(prefix[first], tokens.values.take(prefix_idx)),
            group_idx,
        )

    (build_size, probe_size), prefixes, group_idx = zip(
        get_groups(build), get_groups(probe)
    )
    size_mask = (
        np.minimum.outer(build_size, probe_size) * denominator
        >= np.maximum.outer(build_size, probe_size) * numerator
    )
    return (size_mask & (_intersection_sizes(*prefixes) > 0))[np.ix_(*group_idx)]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of token lists by multiplying binary matrices."""
    token_lists = pa.concat_arrays([left, right])
    column = pc.dictionary_encode(token_lists.flatten()).indices.to_numpy()
    row = parent_indices(token_lists.value_lengths().to_numpy())
    batch, column = np.divmod(column, _COLUMN_BATCH_SIZE)
    batch_order = np.argsort(batch, kind="stable")
    offsets = lengths_to_offsets(np.bincount(batch))
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start, stop in zip(offsets, offsets[1:]):
        cells = batch_order[start:stop]
        matrix = np.zeros((len(token_lists), column[cells].max() + 1), np.float32)
        matrix[row[cells], column[cells]] = 1
        overlap += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return overlap


def _component_roots(
    adjacency: np.ndarray, build: np.ndarray, probe: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the smallest set id in each set's connected component, using label propagation."""
    labels, previous_labels = np.arange(n_sets), None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for nodes, neighbours, matrix in (
            (build, probe, adjacency),
            (probe, build, adjacency.T),
        ):
            min_labels = np.where(matrix, labels[neighbours], n_sets).min(
                axis=1, initial=n_sets
            )
            np.minimum.at(labels, labels[nodes], min_labels)
            labels = labels[labels]
    return labels
