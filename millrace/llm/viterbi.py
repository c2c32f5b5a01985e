"""Batched subword tokenization using Viterbi search over each word's lattice of vocabulary pieces.

For a unigram vocabulary, the best path has the highest total score. In a BPE vocabulary, scores are merge priorities,
so their sum is meaningless. BPE produces the unique path on which every pair of adjacent pieces, encoded in isolation,
yields the same two pieces. Disallowing all other transitions therefore lets the same search find that path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    lengths_to_offsets,
    from_strings,
    offsets_to_row_indices,
    to_lists,
)

NO_PIECE = -1

_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 20
_BATCH_BYTES = 1 << 16
# Above this byte length, too few words have the same length for batching to amortize the per-step overhead.
_LONG_WORD_THRESHOLD = 256
_CHUNK_BYTES = 1 << 12


class Segmenter:
    """Segments words into piece IDs. A byte not covered by any piece falls back to its ID in `byte_ids`."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        merged: bool,
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._merged = merged
        self._scores = np.zeros(len(scores)) if merged else np.array(scores, float)
        # The priority and the two inputs of the final merge that produces each piece. Single characters have none.
        self._priority = np.full(len(scores), np.inf)
        self._halves = np.full((2, len(scores)), NO_PIECE, np.int32)
        if merged:
            merges = {
                piece: _find_last_merge(piece, vocab, scores)
                for piece in vocab
                if len(piece) > 1
            }
            for piece in filter(merges.get, merges):
                self._priority[vocab[piece]], self._halves[:, vocab[piece]] = (
                    scores[vocab[piece]],
                    merges[piece],
                )
            vocab = {
                piece: piece_id
                for piece, piece_id in vocab.items()
                if merges.get(piece, True)
            }

        self._hashes = np.zeros(len(scores), np.uint64)
        self._lengths = np.ones(len(scores), np.int64)
        for piece, piece_id in vocab.items():
            self._hashes[piece_id], self._lengths[piece_id] = _hash(
                piece.encode()
            ), len(piece.encode())
        self._longest = int(self._lengths.max())
        self._powers = np.array(
            [pow(_BASE, length, 1 << 64) for length in range(self._longest + 1)],
            np.uint64,
        )
        self._sorted_ids = np.array(
            sorted(vocab.values(), key=self._hashes.item), np.int32
        )
        self._sorted_keys = self._hashes[self._sorted_ids]
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._sorted_keys >> (64 - _FILTER_BITS)] = True

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece IDs of each non-empty word. Words of equal length are batched together."""
        data, offsets = from_strings(words)
        order = np.argsort(np.diff(offsets), kind="stable")
        lengths, counts = np.unique(np.diff(offsets), return_counts=True)
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for length, word_indices in zip(lengths, np.split(order, np.cumsum(counts))):
            batch_size = max(1, _BATCH_BYTES // length)
            for start in range(0, len(word_indices), batch_size):
                word_bytes = data[
                    offsets[word_indices[start : start + batch_size]]
                    + np.arange(length)[:, None]
                ]
                if length > _LONG_WORD_THRESHOLD:
                    chunks.append(
                        pa.array(map(self._segment_alone, word_bytes.T), chunks[0].type)
                    )
                else:
                    chunks.append(self._trace_back(self._last_pieces(word_bytes)))
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _last_pieces(self, word_bytes: np.ndarray) -> np.ndarray:
        """Compute backpointers: the last piece on the best path for each prefix (row) of each word (column)."""
        length, num_words = word_bytes.shape
        word_indices = np.arange(num_words)
        prefix_hashes = np.zeros((length + 1, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), NO_PIECE, np.int32)
        for end in range(1, length + 1):
            prefix_hashes[end] = (
                prefix_hashes[end - 1] + word_bytes[end - 1] + 1
            ) * np.uint64(_BASE)
            starts = slice(max(0, end - self._longest), end)
            pieces = self._probe(
                prefix_hashes[end]
                - prefix_hashes[starts]
                * self._powers[end - starts.start : 0 : -1, None]
            )
            if self._merged:
                pairs = np.nonzero(
                    (pieces != NO_PIECE) & (backpointers[starts] != NO_PIECE)
                )
                pieces[pairs] = np.where(
                    self._stay_apart(backpointers[starts][pairs], pieces[pairs]),
                    pieces[pairs],
                    NO_PIECE,
                )
            path_scores = np.where(
                pieces == NO_PIECE, -np.inf, best_scores[starts] + self._scores[pieces]
            )
            best_rows = path_scores.argmax(axis=0)
            backpointers[end] = pieces[best_rows, word_indices]
            best_scores[end] = np.where(
                backpointers[end] == NO_PIECE,
                best_scores[end - 1],
                path_scores[best_rows, word_indices],
            )
        return np.where(
            backpointers[1:] == NO_PIECE, self._byte_ids[word_bytes], backpointers[1:]
        )

    def _trace_back(self, backpointers: np.ndarray) -> pa.ListArray:
        on_path = np.zeros(backpointers.shape, bool)
        word_indices = np.arange(backpointers.shape[1])
        positions = np.full(len(word_indices), len(backpointers) - 1)
        while len(word_indices):
            on_path[positions, word_indices] = True
            positions = positions - self._lengths[backpointers[positions, word_indices]]
            word_indices = word_indices[positions >= 0]
            positions = positions[positions >= 0]
        return to_lists(
            backpointers.T[on_path.T], lengths_to_offsets(on_path.sum(axis=0))
        )

    def _segment_alone(self, word: np.ndarray) -> list[int]:
        """Segment one long word. Piece lookups are vectorised per chunk; only the score updates are sequential."""
        best_scores = [0.0] * (len(word) + 1)
        backpointers = [NO_PIECE] * (len(word) + 1)
        position = 0
        for chunk_start in range(0, len(word), _CHUNK_BYTES):
            window_start = max(chunk_start - 2 * self._longest, 0)
            ends, pieces = self._occurrences(
                word[window_start : chunk_start + _CHUNK_BYTES]
            )
            starts, in_chunk = (
                ends - self._lengths[pieces],
                ends + window_start > chunk_start,
            )
            invalid_pairs = (
                self._barred_pairs(starts, ends, pieces) if self._merged else ()
            )
            columns = (
                starts + window_start,
                ends + window_start,
                pieces,
                self._scores[pieces],
            )
            for start, end, piece, score in zip(
                *(column[in_chunk].tolist() for column in columns)
            ):
                while position < end:
                    best_scores[position + 1], position = (
                        best_scores[position],
                        position + 1,
                    )
                if (
                    backpointers[end] == NO_PIECE
                    or best_scores[start] + score > best_scores[end]
                ) and (backpointers[start], piece) not in invalid_pairs:
                    best_scores[end], backpointers[end] = (
                        best_scores[start] + score,
                        piece,
                    )
        ids, end = [], len(word)
        while end:
            ids.append(
                self._byte_ids.item(word[end - 1])
                if backpointers[end] == NO_PIECE
                else backpointers[end]
            )
            end -= self._lengths.item(ids[-1])
        return ids[::-1]

    def _occurrences(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and IDs of all matching pieces, ordered by end offset and then longest first."""
        matches = np.full((len(word_bytes) + 1, self._longest), NO_PIECE)
        hashes = np.zeros(len(word_bytes) + 1, np.uint64)
        for length in range(1, self._longest + 1):
            hashes = (hashes[:-1] + word_bytes[length - 1 :] + 1) * np.uint64(_BASE)
            matches[length:, -length] = self._probe(hashes)
        return np.nonzero(matches != NO_PIECE)[0], matches[matches != NO_PIECE]

    def _barred_pairs(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the pairs of adjacent pieces that are not valid BPE transitions."""
        low = np.searchsorted(ends, starts)
        high = np.searchsorted(ends, starts, "right")
        offsets = lengths_to_offsets(high - low)
        right = offsets_to_row_indices(offsets)
        left = np.arange(offsets[-1]) + (low - offsets[:-1])[right]
        left, right = np.divmod(np.unique(pieces[left] << 32 | pieces[right]), 1 << 32)
        is_invalid = ~self._stay_apart(left, right)
        return set(zip(left[is_invalid].tolist(), right[is_invalid].tolist()))

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece IDs by hash. A bitmap prefilter skips the binary search for most misses."""
        flat_hashes = hashes.ravel()
        pieces = np.full(len(flat_hashes), NO_PIECE, np.int32)
        candidates = np.flatnonzero(
            self._maybe[(flat_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted_keys[:-1], flat_hashes[candidates])
        pieces[candidates] = np.where(
            self._sorted_keys[positions] == flat_hashes[candidates],
            self._sorted_ids[positions],
            NO_PIECE,
        )
        return pieces.reshape(hashes.shape)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of each pair yields the same two pieces.

        Undoes their merges from last to first. At no point may a merge across the boundary take precedence over the
        merge just undone. Ties in priority go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        undone_priority = np.full(len(left), -np.inf)
        while len(pairs):
            merged_ids = self._probe(
                self._hashes[left] * self._powers[self._lengths[right]]
                + self._hashes[right]
            )
            would_merge = (merged_ids != NO_PIECE) & (
                self._priority[merged_ids] > undone_priority
            )
            is_valid[pairs[would_merge]] = False
            last_priority = np.minimum(self._priority[left], self._priority[right])
            active = np.flatnonzero(~would_merge & (last_priority < np.inf))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            last_priority = last_priority[active]
            split_right = self._priority[right] == last_priority
            undone_priority = np.where(
                split_right, np.nextafter(last_priority, -np.inf), last_priority
            )
            left = np.where(split_right, left, self._halves[1, left])
            right = np.where(split_right, self._halves[0, right], right)
        return is_valid


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value + byte + 1) * _BASE % (1 << 64)
    return value


def _find_last_merge(
    piece: str, vocab: Mapping[str, int], scores: Sequence[float]
) -> tuple[int, int] | None:
    """Return the IDs of the two pieces whose merge produces `piece`, or None if BPE never produces it."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = map("".join, zip(parts, parts[1:]))
        candidates = [
            (-scores[vocab[pair]], index)
            for index, pair in enumerate(pairs)
            if pair in vocab
        ]
        if not candidates:
            return None
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (
        (vocab[parts[0]], vocab[parts[1]])
        if parts[0] in vocab and parts[1] in vocab
        else None
    )
