"""Encode text to SentencePiece token IDs and decode token IDs back to text.

The ``sentencepiece`` package loads the model and normalises text. Segmentation is done by
``viterbi``, once per distinct word in a batch, and produces the same IDs as the package. Unigram
and BPE models are supported; user-defined symbols and pieces that span words are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from carestrata.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    chunk_slices,
    split_arrays,
)
from carestrata.llm.rows import pack_row, unpack_rows, valid_utf8_text
from carestrata.llm.viterbi import Segmenter

# SentencePiece's word boundary marker, which replaces spaces and prefixes each word.
WORD_MARK = "▁"

_ENCODED_BYTES = 1 << 23
_WORDS_AT_ONCE = 1 << 17
_MAX_REMEMBERED = 1_000_000


def encode(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize each row's full text, adding ``token_ids``, ``n_tokens`` and ``lossless`` columns.

    ``lossless`` is true if the IDs decode to the original text. The round trip fails if the model
    normalises a character, a character is out of vocabulary, or the text contains the word boundary
    marker. Null text is treated as empty and has no tokens. Existing columns with these names are
    overwritten. The model file is read on the driver. No shuffle is required.
    """
    model_proto = _load_validated_model(model_file)

    @arrow_udf("token_ids array<int>, lossless boolean")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(model_proto)
        for texts in split_arrays(batches, _ENCODED_BYTES):
            for row_slice, ids in codec.encode(texts):
                lossless = pc.equal(codec.decode(ids), texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["token_ids", "lossless"]
                )

    return unpack_rows(
        docs.select(pack_row(), encode_batches(valid_utf8_text()).alias("encoded")),
        token_ids=col("encoded.token_ids"),
        n_tokens=size("encoded.token_ids").cast("bigint"),
        lossless=col("encoded.lossless"),
    )


def decode_tokens(token_ids: Column, model_file: str | Path) -> Column:
    """Decode a column of token ID arrays to text. A null array decodes to null.

    Control IDs produce no output, null and out-of-range IDs decode as the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_proto = _load_validated_model(model_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(model_proto)
        for ids in batches:
            for rows in chunk_slices(
                ids.value_lengths().fill_null(0).to_numpy(), _WORDS_AT_ONCE
            ):
                yield codec.decode(ids[rows])

    return decode(token_ids)


def _load_validated_model(model_file: str | Path) -> bytes:
    model_proto = Path(model_file).read_bytes()
    SentencePieceCodec(model_proto)
    return model_proto


class _PieceIdMap(dict):
    """Map pieces to token IDs, with byte fallback for unknown characters if the model has it."""

    def __init__(
        self, vocab: dict[str, int], byte_ids: dict[int, int], unk_id: int
    ) -> None:
        super().__init__((piece, (piece_id,)) for piece, piece_id in vocab.items())
        self.byte_ids, self.unknown = byte_ids, unk_id

    def __missing__(self, character: str) -> tuple[int, ...]:
        if not self.byte_ids:
            return (self.unknown,)
        return tuple(self.byte_ids[byte] for byte in character.encode())


class SentencePieceCodec:
    """Encode and decode Arrow arrays with a SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        vocab, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(WORD_MARK, " ").encode())
                vocab[piece] = piece_id
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in vocab):
            raise ValueError("pieces that span several words are not supported")
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        self._segmenter = Segmenter(scores, _is_bpe_model(processor))
        self._ids = _PieceIdMap(vocab, byte_ids, processor.unk_id())

        # The first piece of a text uses a second set of surface forms, without the dummy prefix.
        initial_surfaces = list(surfaces)
        if processor.normalize("a").startswith(WORD_MARK):
            for piece_id in vocab.values():
                initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode non-null texts in chunks, yielding each chunk's row slice and token IDs."""
        words, text_offsets = _pretokenize(self._normalised(texts))
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        if self._segmenter.remembered > _MAX_REMEMBERED:
            self._segmenter.forget()
        splits = self._segmenter.segment(words.dictionary.take(order).to_pylist())
        id_map = self._ids
        ids = (
            list(chain.from_iterable(map(id_map.__getitem__, pieces)))
            for pieces in splits
        )
        ids_by_word = pa.array(ids, pa.list_(pa.int32())).take(
            np.argsort(order.to_numpy())
        )
        for row_slice in chunk_slices(np.diff(text_offsets), _WORDS_AT_ONCE):
            bounds = text_offsets[row_slice.start : row_slice.stop + 1]
            chunk_ids = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
            offsets = chunk_ids.offsets.to_numpy()[bounds - bounds[0]]
            yield row_slice, self._without_repeated_unknowns(
                chunk_ids.values.to_numpy(), offsets
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        vocab_size = len(self._visible)
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < vocab_size), flat, self._ids.unknown
        ).astype(np.int32)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        visible = np.flatnonzero(self._visible[flat])
        first_visible = np.unique(np.searchsorted(visible, offsets[:-1]))
        flat[visible[first_visible[first_visible < len(visible)]]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(flat))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        null_mask = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.string(), null_mask
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (self._model.normalize(text.as_py()) for text in texts), pa.string()
        )

    def _without_repeated_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown tokens within each text into one."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._ids.unknown) | (
            ids[:-1] != self._ids.unknown
        )
        keep_mask[offsets] = True
        if not keep_mask.all():
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Return whether the model uses byte-pair encoding.

    The package does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading boundary markers, and per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    marker = WORD_MARK.encode()
    starts = np.flatnonzero(data == marker[0])
    starts = starts[(data[starts + 1] == marker[1]) & (data[starts + 2] == marker[2])]
    boundary = np.zeros(len(data) + 1, bool)
    boundary[starts[np.diff(starts, prepend=-len(marker) - 1) > len(marker)]] = (
        boundary[offsets]
    ) = True
    bounds = np.flatnonzero(boundary)
    return to_binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )
