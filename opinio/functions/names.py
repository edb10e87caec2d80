"""Cleaned, position-suffixed column names for the product catalog.

Raw product field names are open-ended scraped keys (``"\\n Item Weight:"``,
``"ASIN: "``). A name is cleaned by keeping only ASCII letters and digits,
in their case, and appending ``_<position>`` (0-based), which keeps names
unique even when two raw names clean to the same letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_NOT_ALNUM = re.compile(r"[^A-Za-z0-9]")


def clean_name(raw: str, position: int) -> str:
    """``"\\n Item Weight:"`` at position 17 gives ``ItemWeight_17``."""
    return f"{_NOT_ALNUM.sub('', raw)}_{position}"


@dataclass(frozen=True)
class CatalogColumn:
    position: int
    raw_name: str
    from_details: bool
    clean_name: str


def plan_catalog_columns(top_level: list[str], detail_keys: list[str]) -> list[CatalogColumn]:
    """Order and name the catalog's output columns.

    Top-level fields come first, then details fields, each group sorted by
    raw name in code-point order; positions run across both groups.
    """
    ordered = [(n, False) for n in sorted(top_level)] + [(n, True) for n in sorted(detail_keys)]
    return [CatalogColumn(i, raw, det, clean_name(raw, i)) for i, (raw, det) in enumerate(ordered)]
