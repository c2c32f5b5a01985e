"""SentencePiece encoding and decoding without a shuffle. The model's fixed-size vocabulary is shipped with each task."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.arrays import (
    lengths_to_offsets,
    iter_row_slices,
    from_lists,
    from_strings,
    to_lists,
    to_strings,
)
from millrace.llm.texts import with_computed_columns
from millrace.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ ".encode()
_SLICE_TOKENS = 1 << 21


class Vocabulary:
    """A SentencePiece vocabulary whose pieces use literal spaces instead of the whitespace marker.

    `ids` maps normal pieces to token ids, `scores` has one value per id, and `byte_ids` lists the byte-fallback ids.
    `merged` indicates that the scores are merge priorities (BPE) rather than log probabilities (unigram).
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        *,
        merged: bool,
        unknown_id: int = 0,
        leading_space: bool = True,
    ):
        self._segmenter = Segmenter(ids, scores, byte_ids, merged)
        self._unknown_id = unknown_id
        self._leading_space = leading_space
        bytes_by_id = {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        } | {unknown_id: _UNKNOWN_TEXT}
        bytes_by_id |= {token_id: piece.encode() for piece, token_id in ids.items()}
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(len(scores))],
            pa.large_binary(),
        )
        self._inner_pairs = np.zeros(1 << 16, bool)
        for piece in map(str.encode, ids):
            self._inner_pairs[
                [first << 8 | second for first, second in zip(piece, piece[1:])]
            ] = True

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a unigram or BPE model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Raises ValueError if the model is lossy because it normalises text or lacks byte fallback.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  ﬁ\tＡ "
        normalised = model.normalize(probe).replace(_SPACE_MARK, " ")
        if normalised.removeprefix(" ") != probe or not all(
            map(model.is_byte, byte_ids)
        ):
            raise ValueError(f"{path} cannot encode every text without loss.")
        all_ids = list(range(model.get_piece_size()))
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_token_checks], axis=0)
        ).tolist()
        scores = model.get_score(all_ids)
        return cls(
            {
                model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
                for token_id in normal_ids
            },
            scores,
            byte_ids,
            merged=all(score.is_integer() for score in scores),
            unknown_id=model.unk_id(),
            leading_space=normalised != probe,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Texts are split into words between byte pairs that occur in no piece, and each distinct word is segmented once.
        """
        data, offsets = from_strings(texts)
        if self._leading_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inner_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_strings(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_lists(
            self._segmenter.segment(words.dictionary).take(words.indices)
        )
        return to_lists(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id
        )
        data, offsets = from_strings(self._spellings.take(valid_ids))
        texts = to_strings(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if not self._leading_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text`, adding `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Existing columns with these names are replaced, and rows are encoded independently, including duplicates. A null or
    empty text has no tokens. The ids match the sentencepiece library, except that a literal U+2581 uses byte fallback
    and so does not decode to a space. Ties between unigram paths are broken by the longer last piece.
    Texts and words are never truncated, and empty input returns no rows.
    """

    def encode_slice(texts: pa.Array) -> tuple:
        ids = vocabulary.encode(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(vocabulary.decode(ids), to_strings(*from_strings(texts))),
        )

    return with_computed_columns(
        docs, encode_slice, "token_ids array<int>, n_tokens bigint, round_trips boolean"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into the `text` column.

    A null or empty list decodes to an empty string. Control ids are dropped, null and unknown ids decode to
    " ⁇ ", and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = iter_row_slices(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            _SLICE_TOKENS,
        )
        texts = (
            text
            for row_slice in slices
            for text in vocabulary.decode(id_lists[row_slice]).to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("text", arrow_udf(decode_batch, "string")("token_ids"))
