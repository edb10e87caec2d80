"""Conform raw review and product records to the stored layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.columns import json_boolean
from opinio.functions.names import CatalogColumn, plan_catalog_columns
from opinio.schemas import REVIEW_SCHEMA

LINEAGE_COLUMNS = ("source_file",)


def _review_field(df: DataFrame, name: str, target: T.DataType) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    src = df.schema[name].dataType
    c = df[name]
    if name == "image" and isinstance(src, T.ArrayType):
        out = F.when(c.isNotNull(), F.to_json(c))
    elif isinstance(target, T.BooleanType) and isinstance(src, T.StringType):
        out = json_boolean(F.lower(F.trim(c)))
    elif isinstance(target, (T.DoubleType, T.LongType)) and isinstance(src, T.StringType):
        out = F.trim(c).try_cast(target)
    elif src == target:
        out = c
    else:
        out = c.try_cast(target)
    return out.alias(name)


def conform_reviews(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reduce review records to the 11 stored review columns, in order.

    ``overall`` accepts a number or numeric text (other text becomes NULL);
    ``image`` lists become their JSON text; absent fields become typed NULLs.
    Columns named in ``keep`` (such as lineage) are carried after them.
    """
    cols = [_review_field(df, f.name, f.dataType) for f in REVIEW_SCHEMA.fields]
    cols += [df[k] for k in keep if k in df.columns]
    return df.select(*cols)


def catalog_columns(df: DataFrame, detail_keys: list[str] | None = None,
                    details: str = "details") -> list[CatalogColumn]:
    """Plan the cleaned catalog columns for a raw product DataFrame.

    ``details`` may be a struct (its fields are the keys) or a
    ``map<string,string>``, whose keys must be passed in ``detail_keys``
    (see :func:`distinct_detail_keys`). Lineage columns take no position.
    """
    top = [f.name for f in df.schema.fields if f.name != details and f.name not in LINEAGE_COLUMNS]
    if detail_keys is None:
        if details not in df.columns:
            detail_keys = []
        else:
            dtype = df.schema[details].dataType
            if isinstance(dtype, T.StructType):
                detail_keys = [f.name for f in dtype.fields]
            else:
                raise ValueError("detail_keys are required when details is a map")
    return plan_catalog_columns(top, detail_keys)


def distinct_detail_keys(df: DataFrame, details: str = "details") -> list[str]:
    """The distinct keys of an open-ended ``map`` details column.

    A distributed distinct; only the (small) set of key names reaches the
    driver.
    """
    keys = (df.select(F.explode(F.map_keys(F.col(details))).alias("k"))
            .where(F.col("k").isNotNull()).distinct())
    return sorted(r["k"] for r in keys.collect())


def clean_catalog(df: DataFrame, detail_keys: list[str] | None = None,
                  details: str = "details", keep_lineage: bool = False) -> DataFrame:
    """Expand the details struct and give every column its cleaned name.

    One output row per input row. Top-level fields come first in code-point
    order of their raw names, then the details fields in the same order; a
    NULL details value gives NULL in all its columns.
    """
    plan = catalog_columns(df, detail_keys, details)
    is_map = details in df.columns and isinstance(df.schema[details].dataType, T.MapType)
    cols = []
    for c in plan:
        if not c.from_details:
            cols.append(df[c.raw_name].alias(c.clean_name))
        elif is_map:
            cols.append(F.element_at(F.col(details), F.lit(c.raw_name)).alias(c.clean_name))
        else:
            cols.append(F.col(details).getField(c.raw_name).alias(c.clean_name))
    if keep_lineage:
        cols += [df[k] for k in LINEAGE_COLUMNS if k in df.columns]
    return df.select(*cols)
