"""Helpers for converting text to code point arrays and hashing substrings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starsouk.llm.batches import lengths_to_offsets

WORD_BOUNDARY = ord(" ")

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, a bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the text offsets."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codepoints, lengths_to_offsets([len(text) for text in texts])


def letter_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`code_points` for the lowercased words (runs of letters) in each text.

    A :data:`WORD_BOUNDARY` starts each text and follows each word.
    """
    codepoints, offsets = code_points([f" {text} " for text in texts])
    counts = np.bincount(codepoints)
    lowercase_lookup = np.full(len(counts), WORD_BOUNDARY, np.uint32)
    for codepoint in np.flatnonzero(counts).tolist():
        if chr(codepoint).isalpha():
            lowercase_lookup[codepoint] = ord(chr(codepoint).lower()[0])
    codepoints = lowercase_lookup.take(codepoints)
    is_letter = codepoints != WORD_BOUNDARY
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return codepoints.take(keep_indices), np.searchsorted(keep_indices, offsets)
