"""White space in token counts, against the library's own encoding; the texts are made up."""

from __future__ import annotations

from pathlib import Path

import pytest
import sentencepiece

from fernlake.llm import token_counts


@pytest.mark.parametrize("text", ["a\nb", "a\n\n\tb", "the  end", "if x:\n    the end\n", "the end   ", " the end", " "])
def test_white_space_costs_tokens(piece_model, text):
    parts = token_counts.pre_tokens(text)
    assert "".join(parts) == token_counts.MARK + text.replace(" ", token_counts.MARK)
    counts = token_counts.count_words(parts, token_counts.piece_scores(Path(piece_model).read_bytes()))
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    assert sum(counts[p] for p in parts) == len(library.encode(text))
