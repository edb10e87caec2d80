"""Prompts sent to a text model to classify and summarise a complaint."""

from __future__ import annotations

from opinio.schemas import PROBLEM_CLASSES

CLASSIFY_INSTRUCTION = (
    "Classify the problem described in this product review. Answer with exactly one of: "
    + ", ".join(f"'{c}'" for c in PROBLEM_CLASSES) + ".\n\nReview: ")

SUMMARY_INSTRUCTION = (
    "Summarize in one short sentence the issue the customer complains about in this "
    "product review.\n\nReview: ")


def review_from_prompt(prompt: str) -> str:
    """The review text at the end of one of our prompts."""
    for prefix in (CLASSIFY_INSTRUCTION, SUMMARY_INSTRUCTION):
        if prompt.startswith(prefix):
            return prompt[len(prefix):]
    return prompt


def problem_class_of(reply: str | None) -> str | None:
    """The problem class a model reply names, or None if it names none.

    The class mentioned earliest in the reply wins; matching ignores case.
    """
    if reply is None:
        return None
    low = reply.lower()
    found = [(low.find(c.lower()), c) for c in PROBLEM_CLASSES if c.lower() in low]
    return min(found)[1] if found else None
