"""Near-duplicate search within a tile: two slices, `low` and `high`, of a large MinHash bucket.

Candidate pairs never leave the task, which emits at most one row per tile entry.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loanbook.llm.minhash import MinHash

PAIR_BATCH_SIZE = 1 << 13
SHINGLE_BATCH_SIZE = 1 << 12

Batches = Iterator[pa.RecordBatch]


def find_suspects(method: MinHash, batches: Batches) -> Batches:
    """Yield entries that may link to another component, based on shingle counts and signatures."""
    for batch in batches:
        entries, bounds = batch["entries"].values, batch["entries"].offsets.to_pylist()
        field_names = ("slice", "node", "root", "n_shingles", "n_shared")
        slices, nodes, roots, sizes, shared_counts = (
            entries.field(name).to_numpy() for name in field_names
        )
        signatures = entries.field("signature").flatten().to_numpy()
        signatures = signatures.reshape(-1, method.bands, method.rows)
        is_candidate = np.zeros(len(entries), bool)
        tile_fields = (
            batch["tile"].field(name).to_pylist() for name in ("band", "low", "high")
        )
        for band, low, high, start, end in zip(*tile_fields, bounds, bounds[1:]):
            a, b = (
                start + np.flatnonzero(slices[start:end] == side)
                for side in (low, high)
            )
            a, b = np.repeat(a, len(b)), np.tile(b, len(a))
            can_link = method.links(
                np.minimum(shared_counts[a], shared_counts[b]), sizes[a] + sizes[b]
            )
            can_link &= roots[a] < roots[b] if low == high else roots[a] != roots[b]
            for pairs in _filter_pairs_by_signature(
                signatures, np.array([a[can_link], b[can_link]]), band, method
            ):
                is_candidate[pairs] = True
        candidates = np.flatnonzero(is_candidate)
        tile = batch["tile"].take(np.searchsorted(bounds, candidates, "right") - 1)
        yield pa.record_batch(
            {"tile": tile, "node": nodes[candidates], "root": roots[candidates]}
        )


def link_suspects(method: MinHash, batches: Batches) -> Batches:
    """Compare full shingle sets and yield a minimal set of edges connecting the matching roots."""
    for batch in batches:
        for tile in batch["entries"]:
            shingle_sets = tile.values.field("shingles")
            sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
            shared_counts = _count_shared_shingles(
                shingle_sets.flatten().to_numpy(), sizes
            )
            roots, root_indices = np.unique(
                tile.values.field("root").to_numpy(), return_inverse=True
            )
            a, b = np.nonzero(method.links(shared_counts, sizes[:, None] + sizes))
            min_roots = roots[
                _label_components(root_indices[a], root_indices[b], len(roots))
            ]
            yield pa.record_batch(
                {
                    "left": roots[min_roots < roots],
                    "right": min_roots[min_roots < roots],
                }
            )


def _filter_pairs_by_signature(
    signatures: np.ndarray, pairs: np.ndarray, band: int, method: MinHash
) -> Iterator[np.ndarray]:
    """Yield the columns of `pairs` that meet the signature threshold and first collide in `band`."""
    for offset in range(0, pairs.shape[1], PAIR_BATCH_SIZE):
        pair_batch = pairs[:, offset : offset + PAIR_BATCH_SIZE]
        matches = signatures[pair_batch[0]] == signatures[pair_batch[1]]
        is_first_band = matches.all(axis=2).argmax(axis=1) == band
        yield pair_batch[
            :, is_first_band & (matches.sum(axis=(1, 2)) >= method.least_agreement)
        ]


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    _, columns, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[columns] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    blocks, columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]], SHINGLE_BATCH_SIZE
    )
    shared_counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        incidence = np.zeros((len(sizes), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    return shared_counts


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be symmetric."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels
