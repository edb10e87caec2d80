"""A sentiment model learnt from rated reviews, kept as a table of word weights."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from opinio.schemas import SENTIMENTS

_WORD = re.compile(r"[^\W\d_]+")


class WordSentiment:
    """Labels texts by the weights of their distinct words.

    The label with the highest sum wins; words without weights don't count,
    so a text without known words gets the first label.
    """

    def __init__(self, weights: dict[str, tuple[float, ...]]):
        self.weights = weights

    @classmethod
    def load(cls, table: DataFrame) -> "WordSentiment":
        """Read a stored model: one row a word, with one weight for each label."""
        return cls({r[0]: tuple(r[1:]) for r in table.select("word", *SENTIMENTS).collect()})

    def __call__(self) -> Callable[[list[str]], list[str]]:
        return self.predict

    def predict(self, texts: list[str]) -> list[str]:
        def label(text: str) -> str:
            known = [self.weights[w] for w in sorted(set(_WORD.findall(text.lower()))) if w in self.weights]
            sums = [sum(column) for column in zip(*known)] or [0.0] * len(SENTIMENTS)
            return SENTIMENTS[sums.index(max(sums))]
        return [label(t) for t in texts]
