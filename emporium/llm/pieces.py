"""Pieces of a SentencePiece model and the units a text falls into.

Pieces and scores come from the model file; a text is normalised as the model
asks, which for identity normalisation means a space in front and ``▁`` for
spaces.  No piece continues over the start of a word or over a line break, so
the best segmentation of a text is that of its units one after another.
"""

from __future__ import annotations

import os
import re

import sentencepiece

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n")
# Units up to this length are solved once per worker, as long as the table has room.
CACHED_LENGTH, CACHED_UNITS = 48, 300_000
WORST = -1e300
LONG = 10_000  # characters from which a unit's tables are packed


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


class Vocabulary:
    """Scores and ids of a model's ordinary pieces, with its fallback for unknown characters."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(sp.get_piece_size()) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)}
        self.texts = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.pieces = {self.texts[i]: (i, sp.get_score(i)) for i in range(len(self.texts)) if i not in special}
        joined = [p for p in self.pieces if SPACE in p.lstrip(SPACE) or "\n" in p]
        if joined:
            raise ValueError(f"pieces that go beyond one word are not supported: {joined[:3]}")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = all(sp.is_byte(i) for i in self.bytes)
        self.unknown = sp.unk_id()
        # an unknown character costs 10 more than the worst piece, as in unigram models
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10.0
        self.single = frozenset(p for p in self.pieces if len(p) == 1)

    def units(self, text: str | None) -> list[str]:
        """The normalised text, cut where no piece can join both sides."""
        return _UNITS.findall(self.processor.normalize(text)) if text else []

    def fallback(self, character: str) -> list[int]:
        """Ids for a character that no piece holds: its UTF-8 bytes, or the unknown piece."""
        return [self.bytes[b] for b in character.encode()] if self.has_bytes else [self.unknown]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
