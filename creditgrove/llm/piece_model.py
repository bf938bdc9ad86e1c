"""Array representation of a SentencePiece vocabulary: piece bytes, log probabilities and a lookup trie."""

from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

from creditgrove.llm.arrays import lengths_to_offsets, concat_ranges, subdivide_offsets
from creditgrove.llm.texts import Texts

# The symbol SentencePiece uses to represent a space in a piece.
SPACE_MARK = "▁"

# Segments with no natural split point are split at this many bytes to bound the lattice depth.
MAX_SEGMENT_LENGTH = 1024


class PieceModel:
    """A SentencePiece model with byte fallback. Normalisation rules are skipped because they are lossy."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "a model without byte fallback cannot encode every text without loss"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            id_: processor.id_to_piece(id_)
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        vocab = {
            id_: piece.replace(SPACE_MARK, " ").encode()
            for id_, piece in pieces.items()
        }
        bytes_by_id = vocab | {
            id_: bytes([value]) for value, id_ in enumerate(self.byte_ids.tolist())
        }
        self.lengths = np.array([len(bytes_by_id.get(id_, b"")) for id_ in ids])
        self.spellings = Texts(
            b"".join(bytes_by_id.get(id_, b"") for id_ in ids),
            lengths_to_offsets(self.lengths),
        )
        self.is_character = np.array([len(pieces.get(id_, "")) == 1 for id_ in ids])
        self.log_probabilities = _log_probabilities(
            np.array([processor.get_score(id_) for id_ in ids]), list(vocab)
        )

        # Number trie states by prefix length, then lexicographically, so the edge array is already sorted.
        prefixes = {
            piece_bytes[:length]
            for piece_bytes in vocab.values()
            for length in range(len(piece_bytes) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        self._edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix],
            np.int32,
        )
        self._piece_at = np.full(len(states), -1, np.int32)
        self._piece_at[[states[piece_bytes] for piece_bytes in vocab.values()]] = list(
            vocab
        )
        self._is_inner_pair = np.zeros(2**16, bool)
        self._is_inner_pair[
            [prefix[-2] << 8 | prefix[-1] for prefix in states if len(prefix) > 1]
        ] = True

    def segment_offsets(self, texts: Texts) -> np.ndarray:
        """Return offsets that split texts at byte pairs found in no piece. All segmentations share these splits."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner_pair[
            texts.codes[:-1].astype(np.uint16) << 8 | texts.codes[1:]
        ]
        is_boundary[texts.offsets] = True
        return subdivide_offsets(np.flatnonzero(is_boundary), MAX_SEGMENT_LENGTH)

    def occurrences(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and ids of all piece matches, in groups where no two matches end at the same byte.

        Groups are ordered by increasing piece length. The last holds the byte fallback for characters with no piece.
        """
        codes = texts.codes
        text_ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        has_piece = np.zeros(len(codes), bool)
        starts = np.arange(len(codes))
        states = np.zeros(len(codes), np.int32)
        length = 0
        while len(starts):
            edge_keys = states << 8 | codes[starts + length]
            edge_indices = np.searchsorted(self._edges, edge_keys).astype(np.int32)
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            starts = starts[has_edge]
            states = edge_indices[has_edge] + 1
            length = length + 1

            ids = self._piece_at[states]
            piece_starts = starts[ids >= 0]
            ids = ids[ids >= 0]
            has_piece[
                piece_starts[self.is_character[ids], None] + np.arange(length)
            ] = True
            yield piece_starts, ids
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        fallback_positions = np.flatnonzero(~has_piece)
        yield fallback_positions, self.byte_ids[codes[fallback_positions]]

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode sequences of piece ids to bytes. Control ids and the unknown id produce no output."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.lengths):
            raise ValueError("a piece id is null or outside the vocabulary")
        lengths = self.lengths[ids]
        data = self.spellings.codes[concat_ranges(self.spellings.offsets[ids], lengths)]
        return Texts(data.tobytes(), lengths_to_offsets(lengths)[offsets])


def _log_probabilities(scores: np.ndarray, vocab_ids: list[int]) -> np.ndarray:
    """Return piece log probabilities: unigram scores, or a Zipf estimate for BPE, whose scores are only integer ranks.

    Byte fallback tokens get the probability of the rarest piece.
    """
    log_probs = scores[vocab_ids]
    if np.array_equal(log_probs, log_probs.round()):
        zipf_weights = 1 / np.arange(1, len(log_probs) + 1)
        log_probs = np.log(zipf_weights / zipf_weights.sum())
    result = np.full(len(scores), log_probs.min())
    result[vocab_ids] = log_probs
    return result
