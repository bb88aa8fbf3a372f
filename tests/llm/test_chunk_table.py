"""The table of encoded chunks when it is full."""

from __future__ import annotations

from pathlib import Path

from fernlake.llm import pieces


def test_full_table_keeps_decodings(piece_model, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 10)
    table = pieces.ChunkTable(Path(piece_model).read_bytes())
    marked = f"a{pieces.MARK}b"
    assert [t for _, t in table.encode([marked, "several other words"])] == ["a b", "several other words"]
    assert [t for _, t in table.encode([marked, "new words"])] == ["a b", "new words"]
    # The first text is known and the second one is not when the table is full.
    table.chars = 11
    assert [t for _, t in table.encode([marked, "unseen"])] == ["a b", "unseen"]
