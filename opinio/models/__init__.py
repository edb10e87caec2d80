"""Pluggable text models used by the scoring jobs.

A *sentiment model* is a picklable zero-argument factory returning a
function from a list of texts to an equally long list of labels
(``POS``, ``NEG`` or ``NEU``). A *text model* is a factory returning a
function from one request (a list of prompts) to an equally long list of
replies. Factories are shipped to the executors and called once per task.
The stand-ins here are deterministic rule-based models for tests and
pipelines without a served model; :mod:`opinio.models.endpoint` adapts a
served model over HTTP.
"""

from opinio.models.standins import LexiconSentiment, KeywordProblemModel

__all__ = ["LexiconSentiment", "KeywordProblemModel"]
