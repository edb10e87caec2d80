"""Rating counts and sums per product, kept current by every load.

History is read once. From then on each load of new reviews adds a small
partition with its own counts and sums, so comparing new ratings with earlier
ones never scans the reviews again. A replayed load replaces its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.sources.tables import TableStore


class RatingParts:
    """A table of ``asin, ratings, total`` with one partition for each load."""

    HISTORY = "history"

    def __init__(self, store: TableStore, table: str = "product_rating_parts"):
        self.store = store
        self.table = table

    def _write(self, reviews: DataFrame, part: str) -> None:
        rated = reviews.where(F.col("asin").isNotNull() & F.col("overall").isNotNull())
        parts = rated.groupBy("asin").agg(F.count(F.lit(1)).alias("ratings"), F.sum("overall").alias("total"))
        self.store.write_partition(parts, self.table, "part_id", part)

    def start_from(self, reviews: DataFrame) -> None:
        """Take in the stored reviews as history."""
        self._write(reviews, self.HISTORY)

    def __call__(self, appended: DataFrame, batch_id: int) -> None:
        """Take in the reviews that a micro-batch appended."""
        self._write(appended, f"batch-{batch_id:012d}")

    def merge_up_to(self, batch_id: int) -> None:
        """Make all loads up to ``batch_id`` part of the history."""
        part = F.col("part_id")
        old = (part == self.HISTORY) | (part <= f"batch-{batch_id:012d}")
        merged = (self.store.read(self.table).groupBy("asin", F.when(old, self.HISTORY).otherwise(part).alias("part_id"))
                  .agg(F.sum("ratings").alias("ratings"), F.sum("total").alias("total")))
        self.store.replace(merged.select("asin", "ratings", "total", "part_id"), self.table, partition_by=["part_id"])

    def shift(self) -> DataFrame:
        """Products with new ratings: how many and how good, beside those in the history."""
        new = F.col("part_id") != self.HISTORY
        only = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
        sums = self.store.read(self.table).groupBy("asin").agg(
            only("ratings", ~new).alias("earlier_ratings"), only("total", ~new).alias("earlier_total"),
            only("ratings", new).alias("new_ratings"), only("total", new).alias("new_total")).where("new_ratings > 0")
        earlier = F.when(F.col("earlier_ratings") > 0, F.col("earlier_total") / F.col("earlier_ratings"))
        average = F.col("new_total") / F.col("new_ratings")
        return sums.select("asin", "earlier_ratings", earlier.alias("earlier_average"), "new_ratings",
                           average.alias("new_average"), (average - earlier).alias("rating_change"))
