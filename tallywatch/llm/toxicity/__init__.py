"""Weakly supervised toxicity scoring: noisy labelling functions train a linear classifier."""

from tallywatch.llm.toxicity.classifier import (
    TOXIC_FROM,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

__all__ = [
    "TOXIC_FROM",
    "ToxicityModel",
    "drop_toxic",
    "score_toxicity",
    "train_toxicity",
]
