"""Catalogue of runnable jobs: name -> plan function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opinio.plans import batch, dashboard, events, insights, profiling, scoring, streams

Plan = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Plan]:
    """Every job by name, grouped as in the package layout."""
    modules = [batch, profiling, dashboard, insights, events, scoring, streams]
    jobs: dict[str, Plan] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and list(getattr(fn, "__code__", None).co_varnames[:2]) == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs
