"""The pieces of a SentencePiece model with byte-pair merges, and how they join up."""

from __future__ import annotations

import re

import sentencepiece

SPACE_MARK = "▁"


class PieceTable:
    """Pieces by text, each with its id and merge score (higher merges first)."""

    #: A text's parts that no piece crosses: a word with the spaces before it, or a line end.
    PARTS = re.compile(rb" *[^ \n]+|\n| +")

    def __init__(self, model: bytes) -> None:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(loaded)) if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
        self.ids = {loaded.id_to_piece(i): i for i in plain}
        self.scores = {piece: loaded.get_score(i) for piece, i in self.ids.items()}
        self.first_byte = loaded.piece_to_id("<0x00>")
        self.longest = max(map(len, self.ids))
        if self.first_byte == loaded.unk_id():
            raise ValueError("the model has no pieces for single bytes")
        if any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        self._joins: dict[tuple[str, str], bool] = {}

    @classmethod
    def parts(cls, text: bytes) -> list[bytes]:
        """Cut a text into parts; a text starts as if a space came first."""
        return cls.PARTS.findall(b" " + text) if text else []

    def merge(self, text: str) -> list[str]:
        """Join neighbouring symbols, the best-scored pair first, until no pair is a piece."""
        symbols = list(text)
        while len(symbols) > 1:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in self.scores]
            if not pairs:
                break
            at = -max(pairs)[1]
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' joint text ends with exactly these pieces."""
        key = (left, right)
        if key not in self._joins:
            if len(self._joins) > 2_000_000:
                self._joins.clear()
            self._joins[key] = self.merge(left + right) == ([left, right] if left else [right])
        return self._joins[key]
