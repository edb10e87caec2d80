"""Small texts for the tests, made up from a seeded generator."""

from __future__ import annotations

import random

WORDS = [a + b for a in "ba de fi go lu mo ne pa ri su ta vo".split() for b in "rn lt ck sh m x".split()]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Documents with copies, near copies, a shared passage and odd texts, all invented."""
    rng = random.Random(seed)
    shared = sentence(rng, 40)
    docs: list[str | None] = [" ".join(sentence(rng, rng.randint(30, 120))) for _ in range(30)]
    base = sentence(rng, 150)
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = rng.choice(WORDS)
        docs.append(" ".join(near))
    docs += [" ".join(sentence(rng, 50) + shared + sentence(rng, 50)) for _ in range(12)]
    docs += [docs[3], docs[3], str(docs[4]).upper(), None, None, "", " \n\t ", "one", "one", "One two three four",
             "a b c d e", "été naïve \U0001f600 café", " ".join(["same"] * 90), " ".join(sentence(rng, 6000)),
             "\n".join(" ".join(shared) for _ in range(2)), "a b  c\x0bd\x00e"]
    return [(3 * i, text) for i, text in enumerate(docs)]


SCHEMA = "doc_id bigint, text string"
