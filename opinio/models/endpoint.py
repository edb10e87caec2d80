"""Adapters for models served over HTTP.

Requests carry a batch of texts as ``{"inputs": {"input_signature": [...]}}``
and the reply is a list with one object per text holding the label under
key ``"0"``. TLS certificates are verified, every call has a timeout and a
bounded number of retries; a reply of the wrong length is a failure, so the
caller marks that batch instead of pairing labels with the wrong texts.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable


def encode_sentiment_request(texts: list[str]) -> bytes:
    return json.dumps({"inputs": {"input_signature": list(texts)}}).encode("utf-8")


def decode_sentiment_reply(reply: bytes | str, expected: int) -> list[str]:
    items = json.loads(reply)
    if not isinstance(items, list) or len(items) != expected:
        raise ValueError("reply does not hold one label per text")
    return [str(item["0"]) for item in items]


def _urllib_transport(url: str, body: bytes, headers: dict[str, str], timeout: float) -> bytes:
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


class EndpointSentiment:
    """Factory for a function that labels texts through an HTTP endpoint.

    ``transport(url, body, headers, timeout) -> bytes`` can be replaced,
    for example to route through a client with connection pooling.
    """

    def __init__(self, url: str, token: str | None = None, timeout: float = 30.0,
                 retries: int = 2, backoff: float = 1.0,
                 transport: Callable[[str, bytes, dict, float], bytes] | None = None):
        self.url = url
        self.token = token
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.transport = transport or _urllib_transport

    def __call__(self):
        return self.predict

    def predict(self, texts: list[str]) -> list[str]:
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        body = encode_sentiment_request(texts)
        last: Exception | None = None
        for attempt in range(self.retries + 1):
            try:
                reply = self.transport(self.url, body, headers, self.timeout)
                return decode_sentiment_reply(reply, len(texts))
            except Exception as exc:  # any failure is retried, then reported
                last = exc
                if attempt < self.retries:
                    time.sleep(self.backoff * (2 ** attempt))
        raise RuntimeError("sentiment endpoint failed") from last


def encode_text_request(prompts: list[str]) -> bytes:
    return json.dumps({"inputs": list(prompts)}).encode("utf-8")


def decode_text_reply(reply: bytes | str, expected: int) -> list[str]:
    """Replies as a list of strings, or of objects holding ``generated_text``."""
    items = json.loads(reply)
    if not isinstance(items, list) or len(items) != expected:
        raise ValueError("reply does not hold one answer per prompt")
    return [item["generated_text"] if isinstance(item, dict) else str(item) for item in items]


class EndpointTextModel(EndpointSentiment):
    """Factory for a function that sends one request of prompts and returns one reply each."""

    def predict(self, prompts: list[str]) -> list[str]:
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        body = encode_text_request(prompts)
        last: Exception | None = None
        for attempt in range(self.retries + 1):
            try:
                return decode_text_reply(self.transport(self.url, body, headers, self.timeout), len(prompts))
            except Exception as exc:  # any failure is retried, then reported
                last = exc
                if attempt < self.retries:
                    time.sleep(self.backoff * (2 ** attempt))
        raise RuntimeError("text model endpoint failed") from last
