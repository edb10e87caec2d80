"""Property tests: unique cleaned names, one score per input row."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from opinio.functions.names import plan_catalog_columns
from opinio.models.standins import LexiconSentiment
from opinio.operators import scoring as sc
from opinio.schemas import NO_RESPONSE

names = st.lists(st.text(alphabet=st.characters(codec="utf-8"), min_size=1, max_size=8),
                 unique=True, max_size=12)


@given(names, names)
def test_cleaned_names_are_unique(top, details):
    plan = plan_catalog_columns(top, details)
    cleaned = [c.clean_name for c in plan]
    assert len(set(cleaned)) == len(cleaned) == len(top) + len(details)
    assert [c.position for c in plan] == list(range(len(plan)))
    assert all(ch.isascii() and (ch.isalnum() or ch == "_") for n in cleaned for ch in n)


class SometimesFails:
    """Fails on batches whose first text starts with an exclamation mark."""

    def __call__(self):
        base = LexiconSentiment()()

        def predict(texts):
            if texts and texts[0].startswith("!"):
                raise RuntimeError("model unavailable")
            return base(texts)
        return predict


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), max_size=60), st.integers(1, 5),
       st.integers(1, 50))
def test_one_label_per_row(spark, texts, parts, size):
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "ID BIGINT, reviewText STRING").repartition(parts)
    out = sc.score_sentiment(df, SometimesFails(), batch_size=size).collect()
    assert sorted(r.ID for r in out) == list(range(1, len(texts) + 1))
    for r in out:
        if r.reviewText is None:
            assert r.Sentiment is None
        else:
            assert r.Sentiment in {"POS", "NEG", "NEU", NO_RESPONSE}
