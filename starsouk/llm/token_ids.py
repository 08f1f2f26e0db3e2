"""Encode text with the tokenizers library, packing ids as little-endian unsigned 32-bit ints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from starsouk.llm.batches import ARROW_MAX_BATCH_BYTES, map_texts
from starsouk.llm.words import WordCache, split_words

ID_BYTES = 4

_WORD_ENDS = b".,!?;:\n"
_WORDS_PER_BATCH = 256
_LATIN_LETTERS = "".join(
    chr(codepoint)
    for codepoint in (*range(128), *range(192, 256))
    if chr(codepoint).isalpha()
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Words are split between a letter and a full stop, so no word can contain this separator.
_SEPARATOR = "<|word.end|>"
_PROBE_TEXT = f"It's one of\n\n  two, e.g. 3.14;\tÉté... (or not!)  <|endoftext|> A: 字 {_LATIN_LETTERS} b?\n"


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # encode_batch_fast skips token strings and offsets, which account for half the encoding time.
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, "<u4")


def _encode_words_separately(
    tokenizer: Tokenizer, words: list[str], translation_table: dict
) -> Iterator[bytes]:
    """Yield each word's packed ids, batching words into one call with a separator token."""
    separator_id = tokenizer.token_to_id(_SEPARATOR)
    for batch_start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[batch_start : batch_start + _WORDS_PER_BATCH]
        joined = _SEPARATOR.join([word.translate(translation_table) for word in batch])
        ids = _ids(tokenizer, joined)
        ends = (np.flatnonzero(ids == separator_id) * ID_BYTES).tolist()
        starts, data = [0, *(end + ID_BYTES for end in ends)], ids.tobytes()
        yield from (data[start:end] for start, end in zip(starts, [*ends, None]))


class _WordEncoder:
    """Encodes word by word with a per-task cache, calling the tokenizer only on cache misses.

    The tokenizer spends most of its time on normalisation and pre-tokenization. A word of Latin
    letters needs no splitting and is normalised letter by letter, so such words are mapped through
    a translation table and passed directly to the model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._full = _load_tokenizer(tokenizer_json)
        self._bare = Tokenizer(self._full.model)
        for tokenizer in (self._full, self._bare):
            tokenizer.add_special_tokens([_SEPARATOR])
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_input(" a")[:-1]
        self._cache = WordCache(self._encode_words)

    def _as_model_input(self, text: str) -> str:
        if self._full.normalizer is not None:
            text = self._full.normalizer.normalize_str(text)
        if self._full.pre_tokenizer is None:
            return text
        return "".join(
            part for part, _ in self._full.pre_tokenizer.pre_tokenize_str(text)
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        is_latin = [_LATIN_WORD_PATTERN.fullmatch(word) is not None for word in words]
        latin_ids = _encode_words_separately(
            self._bare, list(compress(words, is_latin)), self._spelling
        )
        other_ids = _encode_words_separately(
            self._full, list(compress(words, map(not_, is_latin))), {}
        )
        return (next(latin_ids if flag else other_ids) for flag in is_latin)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = split_words(texts, _WORD_ENDS)
        ids, word_offsets = self._cache.look_up(words)
        offsets = (word_offsets[first_word_indices] * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


class _TextEncoder:
    """Encodes whole texts, for tokenizers where a word's tokens depend on its context."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = _load_tokenizer(tokenizer_json)

    def __call__(self, texts: pa.Array) -> pa.Array:
        packed = [_ids(self._tokenizer, text).tobytes() for text in texts.to_pylist()]
        return pa.array(packed, pa.binary())


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed_token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Return the whole text's packed ids, without added special tokens. Null is treated as empty.

    If a probe text shows that the tokenizer encodes words independently, it is run once per
    distinct word. The ``.json`` file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array([_PROBE_TEXT])
    can_encode_by_word = _WordEncoder(tokenizer_json)(probe).equals(
        _TextEncoder(tokenizer_json)(probe)
    )
    encoder_cls = _WordEncoder if can_encode_by_word else _TextEncoder
    return map_texts(
        text, "binary", lambda: encoder_cls(tokenizer_json), ARROW_MAX_BATCH_BYTES
    )
