"""Deterministic stand-in models: a word-list sentiment model and keyword
rules for complaint classes and summaries. They exercise the data flow of
the scoring jobs; they do not reproduce a trained model's judgement."""

from __future__ import annotations

import re

from opinio.models.prompts import CLASSIFY_INSTRUCTION, review_from_prompt

_WORD = re.compile(r"[^\W\d_]+", re.UNICODE)
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]?")

# Words that mark a positive review.
POSITIVE_WORDS = frozenset("""
adore amazing awesome beautiful best excellent fantastic good great happy impressed love
loved lovely nice perfect perfectly recommend solid sturdy superb wonderful encanta gut
""".split())

# Words that mark a negative review.
NEGATIVE_WORDS = frozenset("""
awful bad broke broken cheap cracked damaged defective disappointed disappointing expensive
fell flimsy hate hated late lost missing overpriced poor refund return returned terrible
useless waste worse worst wrong
""".split())

# Keywords of each problem class, checked in this order.
PROBLEM_KEYWORDS = [
    ("Shipping Problem", ("parcel", "package", "delivery", "delivered", "shipping", "shipped",
                          "arrived late", "late", "courier", "lost in")),
    ("High Price", ("overpriced", "expensive", "price", "pricey", "cost", "money")),
    ("Product Quality Problem", ("broke", "broken", "cracked", "defective", "stopped working",
                                 "flimsy", "fell apart", "damaged", "quality", "leaks")),
    ("Disliked Product", ("hate", "dislike", "ugly", "disappointed", "not like", "colour",
                          "color", "smell", "uncomfortable")),
]


def _keyword_pattern(words) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(re.escape(w) for w in words) + r")\b", re.IGNORECASE)


_CLASS_PATTERNS = [(label, _keyword_pattern(words)) for label, words in PROBLEM_KEYWORDS]
_ANY_PROBLEM = _keyword_pattern([w for _, words in PROBLEM_KEYWORDS for w in words])


class LexiconSentiment:
    """Sentiment from counts of positive and negative words.

    More negative than positive words gives NEG, more positive gives POS,
    otherwise NEU (also for empty text).
    """

    def __call__(self):
        return self.predict

    @staticmethod
    def predict(texts: list[str]) -> list[str]:
        out = []
        for t in texts:
            words = [w.lower() for w in _WORD.findall(t or "")]
            pos = sum(w in POSITIVE_WORDS for w in words)
            neg = sum(w in NEGATIVE_WORDS for w in words)
            out.append("NEG" if neg > pos else "POS" if pos > neg else "NEU")
        return out


class KeywordProblemModel:
    """Answers the classification and summary prompts with keyword rules.

    The classification reply names the first class whose keywords occur in
    the review (or says it found none); the summary reply is the first
    sentence holding a problem keyword, else the first sentence.
    """

    def __call__(self):
        return self.answer

    @staticmethod
    def _classify(text: str) -> str:
        for label, pattern in _CLASS_PATTERNS:
            if pattern.search(text):
                return label
        return "None of the listed problems"

    @staticmethod
    def _summarize(text: str) -> str:
        sentences = [s.strip() for s in _SENTENCE.findall(text) if s.strip()]
        if not sentences:
            return ""
        for s in sentences:
            if _ANY_PROBLEM.search(s):
                return s
        return sentences[0]

    def answer(self, prompts: list[str]) -> list[str]:
        replies = []
        for p in prompts:
            text = review_from_prompt(p)
            if p.startswith(CLASSIFY_INSTRUCTION):
                replies.append(self._classify(text))
            else:
                replies.append(self._summarize(text))
        return replies
