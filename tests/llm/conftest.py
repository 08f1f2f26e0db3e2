"""Shared model and configuration fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from starsouk.llm.corpus import tokenizer_file
from starsouk.llm.piece_model import PieceModel
from starsouk.llm.queries import PIECE_MODEL
from starsouk.operators import joins, skew


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture
def as_at_scale(many_partitions, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force salted joins by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 60)
