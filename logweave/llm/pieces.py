"""The piece table of a SentencePiece model file."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import sentencepiece

SPACE = "▁"


@dataclass(frozen=True)
class Pieces:
    """Pieces of a model: ``ids`` and ``scores`` by text, and the ids that stand for single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))


def model_path(model_file: str | None = None) -> str:
    """``model_file``, or ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model_file: str | None = None) -> Pieces:
    """The piece table of a SentencePiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path(model_file))
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Pieces(
        {model.id_to_piece(i): i for i in usable},
        {model.id_to_piece(i): model.get_score(i) for i in usable},
        [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        model.unk_id(),
    )


def log_probabilities(pieces: Pieces) -> tuple[dict[str, float], float]:
    """Natural log probability of each piece, and of each byte where no piece has a character.

    Scores that are log probabilities are used as they are, normalised.  Scores of merge
    models only give the order of the pieces; by Zipf's law, the probability then falls
    with the inverse of the place in that order.
    """
    ranked = min(pieces.scores.values()) < -1000
    logs = {p: -math.log(2.7 - s) if ranked else s for p, s in pieces.scores.items()}
    byte = min(logs.values())
    total = math.log(sum(map(math.exp, logs.values())) + 256 * math.exp(byte))
    return {p: v - total for p, v in logs.items()}, byte - total
