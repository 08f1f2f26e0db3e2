"""Parse a SentencePiece model file and apply its text normalisation, tracking source offsets."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

_SPACE = ord(" ")
_INVALID_UTF8_BYTE = b"\xff"

# Maps the start offset of each candidate match to its (end offset, replacement).
Matches = dict[int, tuple[int, bytes]]


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


class CharacterMap:
    """Precompiled normalisation rules: a byte-level double-array trie and its replacements."""

    def __init__(self, compiled: bytes) -> None:
        (trie_size,) = struct.unpack_from("<I", compiled)
        self._units = np.frombuffer(compiled, "<u4", trie_size // 4, 4)
        self._replacements = compiled[4 + trie_size :]

    def longest_matches(self, text: bytes) -> Matches:
        """Find the longest matching rule, if any, that starts at each character.

        The trie traversal is vectorized over all start positions and advances one byte per step.
        """
        data = np.frombuffer(text + _INVALID_UTF8_BYTE, np.uint8)
        starts = np.flatnonzero(data[:-1] & 0xC0 != 0x80)
        nodes = self._child_offsets(self._units[:1])
        length = 0
        matches = {}
        while len(starts):
            labels = data[starts + length]
            nodes, length = nodes ^ labels, length + 1
            active = np.flatnonzero(self._units[nodes] & 0x800000FF == labels)
            starts, nodes = starts[active], nodes[active]
            units = self._units[nodes]
            nodes ^= self._child_offsets(units)
            has_leaf = units & 0x100 != 0
            values = self._units[nodes[has_leaf]] & 0x7FFFFFFF
            for start, value in zip(starts[has_leaf].tolist(), values.tolist()):
                matches[start] = start + length, self._replacement(value)
        return matches

    def _replacement(self, offset: int) -> bytes:
        return self._replacements[offset : self._replacements.index(0, offset)]

    @staticmethod
    def _child_offsets(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """Normalises UTF-8 text for segmentation and tracks the source offset of each output byte."""

    rules: CharacterMap | None
    protected: tuple[bytes, ...]
    dummy_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    escape_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus a final end offset.

        All bytes of a character or replacement map to the start offset of its source.
        """
        matches = self._longest_prefixes(text)
        data, offsets = _apply_replacements(text, matches)
        if self.squeeze_spaces:
            data, offsets = _collapse_spaces(data, offsets)
        if self.dummy_space and len(data):
            if self.space_as_suffix:
                data = data + b" "
                offsets = np.concatenate([offsets, offsets[-1:]])
            else:
                start = (
                    _skip_leading_spaces(text, matches) if self.squeeze_spaces else 0
                )
                data = b" " + data
                offsets = np.concatenate([[start], offsets])
        if self.escape_spaces:
            marker = WORD_BOUNDARY_MARKER.encode()
            widths = np.where(
                np.frombuffer(data + b"$", np.uint8) == _SPACE, len(marker), 1
            )
            data = data.replace(b" ", marker)
            offsets = np.repeat(offsets, widths)
        return data, offsets

    def _longest_prefixes(self, text: bytes) -> Matches:
        """Match the longest protected symbol at each offset, falling back to the longest rule."""
        matches = self.rules.longest_matches(text) if self.rules else {}
        for symbol in sorted(self.protected, key=len):
            pos = -1
            while (pos := text.find(symbol, pos + 1)) >= 0:
                matches[pos] = pos + len(symbol), symbol
        return matches


def _character_starts(text: bytes) -> np.ndarray:
    """Return the start offset of each byte's character, followed by the end offset of the text."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    if not text.isascii():
        offsets[:-1][np.frombuffer(text, np.uint8) & 0xC0 == 0x80] = 0
        offsets = np.maximum.accumulate(offsets)
    return offsets


def _apply_replacements(text: bytes, matches: Matches) -> tuple[bytes, np.ndarray]:
    """Apply matches left to right, skipping overlapping ones and copying unmatched text."""
    char_starts = _character_starts(text)
    text_parts, offset_parts, pos = [], [], 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= pos:
            text_parts += text[pos:start], replacement
            offset_parts += char_starts[pos:start], char_starts[
                start : start + 1
            ].repeat(len(replacement))
            pos = end
    return b"".join([*text_parts, text[pos:]]), np.concatenate(
        [*offset_parts, char_starts[pos:]]
    )


def _skip_leading_spaces(text: bytes, matches: Matches) -> int:
    """Return the offset after any leading characters that are, or normalise to, a space."""
    pos = 0
    while (match := matches.get(pos, (pos + 1, text[pos : pos + 1])))[1] == b" ":
        pos = match[0]
    return pos


def _collapse_spaces(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading, trailing and repeated spaces, along with trailing word boundary markers."""
    values = np.frombuffer(
        data.decode().rstrip(" " + WORD_BOUNDARY_MARKER).encode(), np.uint8
    )
    is_space = values == _SPACE
    keep_indices = np.flatnonzero(~(is_space & np.concatenate([[True], is_space])[:-1]))
    return values[keep_indices].tobytes(), offsets[np.append(keep_indices, len(values))]


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model, with the text and type of each piece indexed by id."""

    serialized: bytes
    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    byte_fallback: bool
    normalizer: Normalizer

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        serialized = Path(path).read_bytes()
        entries = []
        trainer_spec = {}
        normalizer_spec = {}
        for field_number, value in _fields(serialized):
            if field_number == _PIECES:
                entries.append(dict(_fields(value)))
            elif field_number in (_TRAINER, _NORMALIZER):
                (trainer_spec if field_number == _TRAINER else normalizer_spec).update(
                    _fields(value)
                )
        pieces = tuple(entry[_PIECE_TEXT].decode() for entry in entries)
        kinds = tuple(entry.get(_PIECE_TYPE, NORMAL) for entry in entries)
        normalizer = Normalizer(
            rules=(
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            protected=tuple(
                p.encode() for p, kind in zip(pieces, kinds) if kind == USER_DEFINED
            ),
            dummy_space=bool(normalizer_spec.get(_DUMMY_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
        )
        is_bpe = trainer_spec.get(_MODEL_TYPE, _UNIGRAM) == _BPE
        return cls(
            serialized,
            pieces,
            kinds,
            is_bpe,
            bool(trainer_spec.get(_BYTE_FALLBACK)),
            normalizer,
        )

    def processor(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(model_proto=self.serialized)

    def segmenter(self) -> SentencePieceProcessor:
        """Create a processor that segments already normalised text without modifying it."""
        # In a protobuf message a later value overrides an earlier one.
        disabled_spec = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        override = bytes([_NORMALIZER << 3 | 2, len(disabled_spec)]) + disabled_spec
        return SentencePieceProcessor(model_proto=self.serialized + override)
