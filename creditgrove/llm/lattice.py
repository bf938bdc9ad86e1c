"""Forward filtering and backward sampling over the lattice of all segmentations (Kudo, 2018)."""

import numpy as np

from creditgrove.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from creditgrove.llm.piece_model import PieceModel
from creditgrove.llm.texts import Texts


class Lattice:
    """Segmentation lattices for a batch of short texts.

    A segmentation's weight is the product of its piece probabilities, raised to the power ``alpha``. A node is a
    position where a piece ends, and node 0 is the start of every text. Nodes are ordered by distance from the start
    and edges by target node, so each vectorized step processes an entire level across all texts.
    """

    def __init__(self, model: PieceModel, texts: Texts, alpha: float) -> None:
        self._lengths = model.lengths
        edge_groups = [
            (starts, starts + model.lengths[ids] - 1, ids)
            for starts, ids in model.occurrences(texts)
        ]
        text_lengths = np.diff(texts.offsets)
        depth = concat_ranges(np.zeros_like(text_lengths), text_lengths).astype(
            np.uint16
        )
        in_degree = np.bincount(
            np.concatenate([last for _, last, _ in edge_groups]), minlength=len(depth)
        )

        last_bytes = np.flatnonzero(in_degree)
        last_bytes = last_bytes[np.argsort(depth[last_bytes], kind="stable")]
        node_after = np.zeros(len(depth), np.int32)
        node_after[last_bytes] = np.arange(1, len(last_bytes) + 1)
        node_before = np.where(depth > 0, np.roll(node_after, 1), 0)
        self._final_nodes = node_after[texts.offsets[1:] - 1]

        self._first_edge = lengths_to_offsets(np.append(0, in_degree[last_bytes]))
        self._sources, self._ids = np.empty((2, self._first_edge[-1]), np.int32)
        next_slot = self._first_edge[:-1].copy()
        for starts, last, ids in reversed(edge_groups):
            nodes = node_after[last]
            edges = next_slot[nodes]
            next_slot[nodes] = edges + 1
            self._sources[edges], self._ids[edges] = node_before[starts], ids

        level_offsets = 1 + np.flatnonzero(
            np.diff(depth[last_bytes].astype(np.int32), prepend=-1, append=-1)
        )
        self._chances = self._filter_forward(
            level_offsets, alpha * model.log_probabilities
        )

    def _filter_forward(
        self, level_offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return each edge's probability, as its fraction of the total weight of all paths into its target node."""
        log_forward = np.zeros(len(self._first_edge) - 1)
        edge_probs = np.empty(len(self._ids))
        for start, stop in zip(level_offsets, level_offsets[1:]):
            bounds = self._first_edge[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            path_scores = (
                log_forward[self._sources[edges]] + log_weights[self._ids[edges]]
            )
            log_forward[start:stop] = np.logaddexp.reduceat(
                path_scores, bounds[:-1] - bounds[0]
            )
            edge_probs[edges] = np.exp(
                path_scores - np.repeat(log_forward[start:stop], np.diff(bounds))
            )
        # The last edge into each node absorbs any probability mass lost to rounding.
        edge_probs[self._first_edge[2:] - 1] = np.inf
        return edge_probs

    def sample_backward(
        self, texts: np.ndarray, offsets: np.ndarray, stream_ids: np.ndarray
    ) -> np.ndarray:
        """Sample a path for each text index in ``texts``, and return the id of the piece ending at each byte, or -1.

        The random draw at a byte is a hash of the sum of the text's stream id and the byte's position.
        """
        ids = np.full(offsets[-1], -1, np.int32)
        nodes = self._final_nodes[texts]
        ends = offsets[1:]
        while len(nodes):
            draws = (mix64(stream_ids + ends) >> 11) * 2.0**-53
            edges = self._first_edge[nodes]
            draws -= self._chances[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self._chances[edges[pending]]
                pending = pending[draws[pending] >= 0]
            ids[ends - 1] = sampled_ids = self._ids[edges]
            nodes = self._sources[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            ends = (ends - self._lengths[sampled_ids])[active]
            stream_ids = stream_ids[active]
        return ids


def sample_pieces(
    model: PieceModel, texts: Texts, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the piece ids and offsets.

    Each sample depends only on its text and 64-bit seed. Segments are independent, so forward filtering runs once per
    distinct segment and backward sampling once per occurrence.
    """
    offsets = model.segment_offsets(texts)
    segments = Texts(texts.data, offsets).to_arrow().dictionary_encode()
    stream_ids = np.repeat(
        seeds - texts.offsets[:-1], np.diff(np.searchsorted(offsets, texts.offsets))
    )
    lattice = Lattice(model, Texts.of(segments.dictionary), alpha)
    ids = lattice.sample_backward(segments.indices.to_numpy(), offsets, stream_ids)
    last_bytes = np.flatnonzero(ids >= 0)
    return ids[last_bytes], np.searchsorted(last_bytes, texts.offsets)
