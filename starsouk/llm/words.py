"""Word splitting and caching, to tokenize once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from starsouk.llm.batches import list_array, lengths_to_offsets, utf8_bytes

MAX_CACHED_WORDS = 600_000


def split_words(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible character, preserving every byte.

    Also split before any of ``delimiters`` that follows a letter from a to z. Return a flat array
    of the words of all texts, and the offset in that array at which each text starts.
    """
    data, offsets = utf8_bytes(texts)
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace and the word marker U+2581 have the UTF-8 lead bytes C2 and E1 to E3.
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in delimiters:
        positions = np.flatnonzero(data == delimiter)
        prev_bytes = data.take(positions - 1, mode="clip")
        is_boundary[positions] = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary[spaces[follows_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class WordCache:
    """A bounded cache that maps words to lists of 32-bit integers.

    ``compute`` takes the uncached words and returns each one's list, packed as bytes.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated lists of all the words, and the per-word offsets."""
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, unique_words))
        misses = [i for i, value in enumerate(packed) if value is None]
        for i, value in zip(misses, self._compute([unique_words[i] for i in misses])):
            packed[i] = self._known[unique_words[i]] = value
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        lists = list_array(
            lengths_to_offsets(sizes), np.frombuffer(b"".join(packed), np.int32)
        )
        result = lists.take(encoded.indices)
        return result.values.to_numpy(), result.offsets.to_numpy()
