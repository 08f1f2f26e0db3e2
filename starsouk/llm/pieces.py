"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Normalisation records a source offset for every output byte. The pieces cover the normalised text
without gaps or overlaps, so looking up their cumulative lengths in that alignment gives spans of
the original bytes. The spans map labels such as PII or citations from raw text to tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from starsouk.llm.batches import (
    BatchFunction,
    list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    struct_array,
)
from starsouk.llm.piece_model import BYTE, PieceModel

ENCODING_SCHEMA = "ids array<int>, begins array<int>, ends array<int>"


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = model.segmenter()
        self._widths = np.array(
            [
                1 if kind == BYTE else len(p.encode())
                for p, kind in zip(model.pieces, model.kinds)
            ]
        )

    def _encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalized, source_offsets = self._model.normalizer.normalize(text)
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        if self._model.byte_fallback:
            widths = self._widths[ids]
        else:
            # An unknown token can cover any number of characters, so measure the piece text.
            pieces = self._segmenter.encode(normalized.decode(), out_type=str)
            widths = [len(piece.encode()) for piece in pieces]
        boundaries = source_offsets[lengths_to_offsets(widths)]
        return ids, boundaries[:-1], boundaries[1:]

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text) for text in texts.cast(pa.binary()).to_pylist()]
        offsets = lengths_to_offsets([len(ids) for ids, _, _ in encoded])
        ids, begins, ends = (
            list_array(offsets, np.concatenate(arrays, dtype=np.int32))
            for arrays in zip(*encoded)
        )
        return struct_array(ids=ids, begins=begins, ends=ends)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._processor = model.processor()

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        rows = (row.values.drop_null().to_numpy().tolist() for row in id_lists)
        return pa.array(
            [self._processor.decode(row) if row else "" for row in rows], pa.string()
        )


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as a struct of piece ``ids`` with UTF-8 byte offsets ``begins`` and ``ends``.

    The ids match the sentencepiece library's, without BOS or EOS tokens. Spans never overlap or
    split a character: when one character yields several pieces, the last gets its span and the
    others get empty spans. A standalone dummy space also gets an empty span.

    Null and empty texts give empty arrays, and long texts are not truncated. As this is a column
    expression, duplicate rows, other columns and empty tables pass through unchanged.
    """
    return map_texts(text, ENCODING_SCHEMA, lambda: _Encoder(model))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text. A null array gives an empty string; null ids are skipped.

    An out-of-vocabulary id fails the job, as it means the ids came from a different model.
    """
    return map_batches(coalesce(ids, array()), "string", lambda: _Decoder(model))


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Return the :func:`encode` struct plus the ``decoded`` text, to show where the model is lossy.

    Doing both in one step avoids transferring the ids between Spark and Python a second time.
    """

    def make_batch_function() -> BatchFunction:
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids, begins, ends = encoder(texts).flatten()
            return struct_array(ids=ids, begins=begins, ends=ends, decoded=decoder(ids))

        return encode_and_decode

    return map_texts(text, f"{ENCODING_SCHEMA}, decoded string", make_batch_function)
