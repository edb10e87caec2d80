"""Reports of complaints, written as the event ingest appends them.

Each micro-batch first saves the text model's replies by review ID and then
writes its reports from them. A replayed micro-batch gets the same IDs, finds
its replies saved, and replaces its own reports: the model isn't asked again,
and no report changes, gets lost or comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.scoring import complaints, identify_problems, problem_prompts
from opinio.schemas import PRODUCT_KEY
from opinio.sources.tables import TableStore

REPORT_COLUMNS = ["asin", "title_16", "maincat_10", "overall", "reviewText", "reviewerID", "unixReviewTime",
                  "problem_category", "issue_summary"]


def product_titles(catalog: DataFrame) -> DataFrame:
    """One title and main category per product code, however often it is listed."""
    return catalog.groupBy(PRODUCT_KEY).agg(F.min("title_16").alias("title_16"), F.min("maincat_10").alias("maincat_10"))


class ComplaintReports:
    """Called with the reviews that each micro-batch appended; see ``ingest_stream``."""

    def __init__(self, store: TableStore, catalog: DataFrame, model_factory, reports: str = "complaint_reports",
                 replies: str = "complaint_replies", titles: str = "product_titles"):
        self.store = store
        self.model_factory = model_factory
        self.reports = reports
        self.replies = replies
        self.titles = store.replace(product_titles(catalog), titles)
        if not store.exists(replies):
            empty = store.spark.createDataFrame([], "ID BIGINT, problem_category STRING, issue_summary STRING, batch_id BIGINT")
            store.create(empty, replies, partition_by=["batch_id"])

    def _answered(self, found: DataFrame, batch_id: int) -> DataFrame:
        """Replies for the batch's complaints, asking the model only for those not saved yet."""
        def saved() -> DataFrame:
            return self.store.read(self.replies).where(F.col("batch_id") == batch_id).drop("batch_id")
        missing = problem_prompts(found).join(saved().select("ID"), "ID", "left_anti")
        new = identify_problems(missing, self.model_factory).withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint()
        self.store.append(new, self.replies)
        return saved()

    def __call__(self, appended: DataFrame, batch_id: int) -> None:
        found = complaints(appended)
        answered = found.join(self._answered(found, batch_id), "ID")
        named = answered.join(self.titles, answered["asin"] == self.titles[PRODUCT_KEY], "left")
        self.store.write_partition(named.select(*REPORT_COLUMNS), self.reports, "batch_id", batch_id)

    def read(self) -> DataFrame:
        """All reports so far."""
        return self.store.read(self.reports).select(*REPORT_COLUMNS)
