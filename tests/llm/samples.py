"""Shared synthetic texts and helpers for the corpus tests."""

from __future__ import annotations

import random
import string
import struct
from collections.abc import Hashable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starsouk.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


# Synthetic texts that deliberately cover whitespace, control characters, non-Latin scripts and
# special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "one two",
    "  Two  spaces,\ttabs\r\nand line ends.  ",
    "It's 3.14, isn't it?! e.g. ÉTÉ déjà Straße İstanbul ΟΔΟΣ",
    "é a ́b ﬁn ｆｕｌｌ ① ㍿ ｶﾞ",
    "no  break  wide　 next\u0085 line\x1c end",
    "字 漢字かな 한글 مرحبا بالعالم नमस्ते दुनिया",
    "emoji 😀👩‍👩‍👧 𝔘 \U0010ffff",
    "nul\x00 byte \x00",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y <0x41> <|word.end|>",
    "▁mark ▁ ▁▁ twice▁ " + " " * 40 + "end▁",
    "x" * 5000,
    "ab " * 3000,
    "12345 67890 !!! ???",
    random_text(1, 40),
    random_text(1, 40),
    random_text(2, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_doc_id(docs: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    rows = docs.select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def reference_component_roots(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def toy_model(
    model_dir: Path,
    is_bpe: bool = True,
    symbols: Iterable[str] = (),
    space_as_suffix: bool = False,
) -> PieceModel:
    """Build a hand-encoded SentencePiece model with a small vocabulary and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", UNKNOWN), *((symbol, USER_DEFINED) for symbol in symbols)]
    pieces += [(piece, NORMAL) for piece in "ab ▁a bé aa ▁ab aab ▁▁ a b é ▁".split()]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, -rank, 0x18, piece_type)
        for rank, (piece, piece_type) in enumerate(pieces)
    )
    trainer = encode_field(2, bytes([0x18, 1 + is_bpe, 0xC0, 0x01, space_as_suffix]))
    normalizer = encode_field(3, bytes([0x20, 0]))
    path = model_dir / "toy.model"
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries) + trainer + normalizer
    )
    return PieceModel.load(str(path))


def toy_texts() -> list[str]:
    """Generate texts mixing in- and out-of-vocabulary characters for :func:`toy_model`."""
    rng = random.Random(1)
    return ["".join(rng.choices([*"aabbé  z字<", "<x>"], k=n % 14)) for n in range(500)]
