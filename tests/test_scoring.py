"""Scoring flows with stand-in and deliberately failing models."""

from __future__ import annotations

import json

import pytest

from opinio.models.endpoint import EndpointSentiment, decode_sentiment_reply
from opinio.models.prompts import CLASSIFY_INSTRUCTION, SUMMARY_INSTRUCTION, problem_class_of
from opinio.models.standins import KeywordProblemModel, LexiconSentiment
from opinio.operators import scoring as sc
from opinio.schemas import NO_RESPONSE

# Sample review texts written for these tests, with the labels the stand-ins give.
GOLDEN = [
    ("Great kettle. I love it.", "POS", None),
    ("It is a blue notebook.", "NEU", None),
    ("Bought it in May. The handle broke within a week.", "NEG", "Product Quality Problem"),
    ("The parcel arrived late. Terrible delivery.", "NEG", "Shipping Problem"),
    ("I hate the colour.", "NEG", "Disliked Product"),
    ("Overpriced for its size.", "NEG", "High Price"),
    ("", "NEU", None),
]


def test_stand_in_labels():
    texts = [t for t, _, _ in GOLDEN]
    assert LexiconSentiment()()(texts) == [s for _, s, _ in GOLDEN]
    answer = KeywordProblemModel()()
    for text, _, cls in GOLDEN:
        reply, summary = answer([CLASSIFY_INSTRUCTION + text, SUMMARY_INSTRUCTION + text])
        assert problem_class_of(reply) == cls
        assert summary in text


class FailOnMarker:
    """A model that fails whenever its batch holds the marker text."""

    def __call__(self):
        def predict(texts):
            if "boom" in texts:
                raise RuntimeError("model unavailable")
            return ["POS"] * len(texts)
        return predict


class RecordSizes:
    """A model that labels every text with the size of its batch."""

    def __call__(self):
        return lambda texts: [str(len(texts))] * len(texts)


def _frame(spark, n, text=lambda i: f"t{i}"):
    return spark.createDataFrame([(i, text(i)) for i in range(1, n + 1)], "ID BIGINT, reviewText STRING")


@pytest.mark.parametrize("n", [0, 1, 399, 400, 401, 1000])
def test_every_row_scored_once(spark, n):
    df = _frame(spark, n, text=lambda i: None if i % 97 == 0 else f"t{i}").repartition(3)
    out = sc.score_sentiment(df, LexiconSentiment()).collect()
    assert sorted(r.ID for r in out) == list(range(1, n + 1))
    assert all((r.Sentiment is None) == (r.reviewText is None) for r in out)


def test_batches_hold_at_most_400_consecutive_ids(spark):
    out = sc.score_sentiment(_frame(spark, 1000).repartition(1, "ID"), RecordSizes()).collect()
    assert max(int(r.Sentiment) for r in out) <= 400


def test_scattered_ids_fill_calls_without_sorting_the_partition(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(29_600, 0, -37)], "ID BIGINT, reviewText STRING").coalesce(1)
    scored = sc.score_sentiment(df, RecordSizes())
    sizes = sorted(int(r.Sentiment) for r in scored.collect())
    assert len(sizes) == 800 and 380 <= sizes[400] <= sizes[-1] <= 400
    assert "Sort" not in scored._jdf.queryExecution().executedPlan().toString()


def test_failed_batch_marks_only_its_rows(spark):
    df = _frame(spark, 1000, text=lambda i: "boom" if i == 450 else f"t{i}").coalesce(1)
    out = {r.ID: r.Sentiment for r in sc.score_sentiment(df, FailOnMarker()).collect()}
    assert {out[i] for i in range(401, 801)} == {NO_RESPONSE}
    assert {out[i] for i in list(range(1, 401)) + list(range(801, 1001))} == {"POS"}


def test_requests_parse_back_to_texts(spark):
    df = _frame(spark, 450, text=lambda i: None if i % 10 == 0 else ('say "hi"\n' if i == 3 else ""))
    rows = {r.batch: r for r in sc.sentiment_requests(df).collect()}
    assert sorted(rows) == [1, 2]
    for r in rows.values():
        texts = json.loads(r.request)["inputs"]["input_signature"]
        assert len(texts) == len(r.ids) and r.ids == sorted(r.ids)
        assert all(i % 10 for i in r.ids)
    assert json.loads(rows[1].request)["inputs"]["input_signature"][2] == 'say "hi"\n'


def test_problem_requests_and_failures(spark):
    reviews = spark.createDataFrame([
        (1, 1.0, "The parcel arrived late."), (2, 2.0, "boom"), (3, 5.0, "Great."), (4, 1.0, None),
    ], "ID BIGINT, overall DOUBLE, reviewText STRING")
    prompts = sc.problem_prompts(sc.complaints(reviews))
    reqs = {r.ID: json.loads(r.request)["inputs"] for r in sc.problem_requests(prompts).collect()}
    assert sorted(reqs) == [1, 2]
    assert reqs[1][0].endswith("The parcel arrived late.") and reqs[1][1].startswith(SUMMARY_INSTRUCTION)

    class Flaky(KeywordProblemModel):
        def __call__(self):
            base = super().__call__()

            def answer(prompts):
                if prompts[0].endswith("boom"):
                    raise RuntimeError("model unavailable")
                return base(prompts)
            return answer

    got = {r.ID: (r.problem_category, r.issue_summary) for r in sc.identify_problems(prompts, Flaky()).collect()}
    assert got == {1: ("Shipping Problem", "The parcel arrived late."), 2: (NO_RESPONSE, NO_RESPONSE)}


def test_endpoint_adapter_with_injected_transport():
    calls = []

    def transport(url, body, headers, timeout):
        calls.append(json.loads(body))
        texts = calls[-1]["inputs"]["input_signature"]
        return json.dumps([{"0": "POS"} for _ in texts]).encode()

    predict = EndpointSentiment("https://model.invalid/score", transport=transport)()
    assert predict(["a", "b"]) == ["POS", "POS"]
    assert calls[0] == {"inputs": {"input_signature": ["a", "b"]}}

    def short_reply(url, body, headers, timeout):
        return b'[{"0": "POS"}]'

    with pytest.raises(RuntimeError):
        EndpointSentiment("https://model.invalid", retries=1, backoff=0, transport=short_reply)()(["a", "b"])
    assert decode_sentiment_reply('[{"0":"POS"},{"0":"NEG"}]', 2) == ["POS", "NEG"]


def test_text_model_adapter_reads_both_reply_shapes():
    from opinio.models.endpoint import EndpointTextModel

    def plain(url, body, headers, timeout):
        return json.dumps([p.upper() for p in json.loads(body)["inputs"]]).encode()

    def generated(url, body, headers, timeout):
        return json.dumps([{"generated_text": "ok"} for _ in json.loads(body)["inputs"]]).encode()

    assert EndpointTextModel("https://model.invalid", transport=plain)()(["a", "b"]) == ["A", "B"]
    assert EndpointTextModel("https://model.invalid", transport=generated)()(["a"]) == ["ok"]
