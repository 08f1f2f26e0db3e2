"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its last word is tokenized, so prefix counts cannot be read from the
offsets of a full encoding. They follow instead from two properties of byte-pair encoding (BPE).
Dropping the last token of an encoding gives the encoding of the remaining text, and a token
sequence is a valid encoding if and only if every adjacent pair is. So exactly one of the pieces
ending at a position is compatible with the last token of the preceding prefix, and
``count[i] = count[i - len(piece)] + 1``.

:func:`prefix_token_counts` computes that table once. The other functions use it for length lookups
and truncation with built-in Spark array functions, without tokenizing again.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    element_at,
    get,
    least,
    lit,
    transform,
    when,
)

from starsouk.llm.batches import ARROW_MAX_BATCH_BYTES, list_array, map_texts
from starsouk.llm.piece_model import NORMAL, UNUSED, WORD_BOUNDARY_MARKER, PieceModel
from starsouk.llm.words import WordCache, split_words

CACHED_PAIRS = 2**18


def _check_supported(model: PieceModel) -> None:
    normalizer = model.normalizer
    rewrites_text = (
        normalizer.rules
        or normalizer.protected
        or normalizer.squeeze_spaces
        or not normalizer.escape_spaces
    )
    spans_words = any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in model.pieces
    )
    if not model.is_bpe or UNUSED in model.kinds:
        raise ValueError("Prefix counts need a plain byte-pair model")
    if (
        rewrites_text
        or normalizer.space_as_suffix
        or spans_words
        or not normalizer.dummy_space
    ):
        raise ValueError(
            "Prefix counts need a model that keeps text as written and marks words"
        )


class _PrefixCounter:
    """Computes prefix token counts once per distinct word, as no piece crosses a word boundary."""

    def __init__(self, model: PieceModel) -> None:
        self._segmenter = model.segmenter()
        self._byte_fallback = model.byte_fallback
        self._ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        self._merged_pieces = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._merged_pieces.add_word(piece, (piece, len(piece)))
        self._merged_pieces.make_automaton()
        self._follows = lru_cache(CACHED_PAIRS)(self._stays_apart)
        self._words = WordCache(lambda words: map(self._steps, words))

    def _stays_apart(self, left: str, right: str) -> bool:
        return self._segmenter.encode(left + right)[-1] == self._ids[right]

    def _last_tokens(self, word: str) -> list[str]:
        """Return each prefix's last token: the compatible piece, or else its final character."""
        last_tokens = ["", *word]
        is_compatible = self._follows
        matched_end = -1
        for end, (piece, length) in self._merged_pieces.iter(word):
            if end != matched_end and is_compatible(
                last_tokens[end + 1 - length], piece
            ):
                last_tokens[end + 1], matched_end = piece, end
        return last_tokens

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, as packed integers."""
        last_tokens = self._last_tokens(word.replace(" ", WORD_BOUNDARY_MARKER))
        vocab = self._ids
        counts, deltas = [0], array("i")
        for prev_token, token in zip(last_tokens, last_tokens[1:]):
            if token in vocab:
                count = counts[-len(token)] + 1
            elif self._byte_fallback:
                count = counts[-1] + len(token.encode())
            else:
                count = counts[-1] + (prev_token in vocab)
            deltas.append(count - counts[-1])
            counts.append(count)
        return deltas.tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        # The dummy space takes the place of the empty prefix, whose count is zero.
        words, first_word_indices = split_words(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        deltas, word_offsets = self._words.look_up(words)
        offsets = word_offsets[first_word_indices]
        starts = offsets[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return list_array(offsets, counts)


def prefix_token_counts(text: Column | str, model: PieceModel) -> Column:
    """Return an array whose element ``i`` is the token count of the text's first ``i`` characters.

    Each count matches the sentencepiece library's for that prefix alone, without BOS or EOS tokens.
    Raises ``ValueError`` unless the model is a BPE model that does not rewrite text. Null and empty
    texts give ``[0]``, and long texts are not truncated. As this is a column expression, duplicate
    rows, other columns and empty tables pass through unchanged.
    """
    _check_supported(model)
    return map_texts(
        text, "array<int>", lambda: _PrefixCounter(model), ARROW_MAX_BATCH_BYTES
    )


def total_tokens(counts: Column | str) -> Column:
    """Return the token count of the whole text."""
    return element_at(counts, -1)


def tokens_in_prefix(counts: Column | str, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, capped at the text's length."""
    return get(counts, least(lit(num_chars), array_size(counts) - 1).cast("int"))


def longest_prefix_within(counts: Column | str, max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``max_tokens`` tokens.

    Counts can decrease when a word is completed, so the result may extend past the first prefix
    that exceeds the limit. Returns null if ``max_tokens`` is null or negative.
    """
    return array_max(
        transform(counts, lambda count, length: when(count <= max_tokens, length))
    )


def truncate(
    text: Column | str, counts: Column | str, max_tokens: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return F.left(text, longest_prefix_within(counts, max_tokens))
