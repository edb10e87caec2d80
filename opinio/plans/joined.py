"""The joined table of reviews and products, kept current instead of rebuilt.

``reviews_x_product`` lies in partitions by the load that a review came with
and by a part of the product codes. New loads are joined on their own, and a
catalog delivery rewrites only the partitions that hold reviews of its
products. Both steps overwrite what they wrote before, so each can be run
again after a failure, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.operators.joins import join_products
from opinio.plans import marks
from opinio.plans.batch import JOINED_COMMENT, LOAD_ID
from opinio.plans.common import NUMBERED_COLUMNS
from opinio.schemas import JOINED_PRODUCT_COLUMNS, PRODUCT_KEY
from opinio.session import scratch_tables
from opinio.sources.tables import TableStore

CODE_PART = "code_part"


class JoinedReviews:
    """Keeps ``reviews_x_product`` equal to the join of the stored reviews and catalog.

    ``code_parts`` is the number of parts that product codes are dealt over
    when the table is built; later updates go on with the table's own number.
    Jobs that change stored reviews in place, such as a new numbering, need
    another :meth:`build`.
    """

    def __init__(self, store: TableStore, code_parts: int = 16, reviews: str = "reviews",
                 catalog: str = "products_metadata", table: str = "reviews_x_product"):
        self.store = store
        self.code_parts = code_parts
        self.reviews = reviews
        self.catalog = catalog
        self.table = table
        #: Names the loads that the table holds, with its number of code parts.
        self.taken_in = f"{table}_loads"

    def build(self) -> None:
        """Join all stored reviews, replacing the table."""
        loads = marks.stored_loads(self.store, self.reviews)
        self.store.drop(self.taken_in)
        rows = self._join(self.store.read(self.reviews), self.store.read(self.catalog), self.code_parts)
        self.store.replace(rows, self.table, comment=JOINED_COMMENT, partition_by=[LOAD_ID, CODE_PART])
        self._remember(loads, self.code_parts)

    def take_in_reviews(self) -> None:
        """Join the loads that were stored since the last time; builds the table if need be.

        Loads that are gone, as those merged by a compaction, leave the table.
        """
        if not self.store.exists(self.taken_in):
            return self.build()
        known, parts = self._known()
        loads = marks.stored_loads(self.store, self.reviews)
        gone, new = sorted(known - set(loads)), sorted(set(loads) - known)
        if gone:
            self._remember(sorted(known & set(loads)), parts)
        # Loads that an interrupted run didn't get to remember are dropped here as well.
        self._drop_loads(keep=known & set(loads))
        if new:
            reviews = self.store.read(self.reviews).where(F.col(LOAD_ID).isin(new))
            self.store.overwrite_partitions(self._arranged(self._join(reviews, self.store.read(self.catalog), parts)), self.table)
            self._remember(loads, parts)

    def take_in_products(self, delivered: DataFrame) -> None:
        """Replace the catalog records of the delivered codes, and the joined rows with them.

        ``delivered`` has the columns of the stored catalog; those it lacks
        become NULL. Records without a code are left out. Codes that aren't
        delivered keep their records.
        """
        if not self.store.exists(self.taken_in):
            self.build()
        known, parts = self._known()
        with scratch_tables(self.store.spark, "catalog_delivery") as stored:
            delivered = stored(delivered.where(F.col(PRODUCT_KEY).isNotNull()))
            codes = stored(delivered.select(PRODUCT_KEY).distinct())
            self.store.rewrite(self.catalog, lambda rows: (
                rows.join(codes, PRODUCT_KEY, "left_anti").unionByName(delivered, allowMissingColumns=True).select(*rows.columns)))

            codes = codes.withColumnRenamed(PRODUCT_KEY, "asin")
            reviews = self.store.read(self.reviews).where(F.col(LOAD_ID).isin(sorted(known))).select("*", self._code_part(parts))
            # At most a row for each partition of the table, so it is safe to broadcast.
            touched = F.broadcast(stored(reviews.join(codes, "asin", "left_semi").select(LOAD_ID, CODE_PART).distinct()))
            # These partitions are joined anew as a whole, as their joined rows are far larger than the reviews.
            reviews = reviews.join(touched, [LOAD_ID, CODE_PART], "left_semi")
            catalog = self.store.read(self.catalog).select("*", self._code_part(parts, PRODUCT_KEY)).join(touched, CODE_PART, "left_semi")
            self.store.overwrite_partitions(self._join(reviews, catalog, parts), self.table)

    def read(self) -> DataFrame:
        return self.store.read(self.table).select(*NUMBERED_COLUMNS, *JOINED_PRODUCT_COLUMNS)

    def _join(self, reviews: DataFrame, catalog: DataFrame, parts: int) -> DataFrame:
        joined = join_products(reviews.select(*NUMBERED_COLUMNS, LOAD_ID), catalog)
        return joined.select("*", self._code_part(parts))

    def _code_part(self, parts: int, code: str = "asin") -> Column:
        return F.pmod(F.xxhash64(code), F.lit(parts)).cast("int").alias(CODE_PART)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """One file for each partition of a small load.

        Not for the whole table: its joined rows are far larger than the
        reviews, and are written where they were joined.
        """
        return rows.hint("rebalance", LOAD_ID, CODE_PART)

    def _known(self) -> tuple[set[str], int]:
        rows = self.store.read(self.taken_in).collect()
        return {r[LOAD_ID] for r in rows if r[LOAD_ID] is not None}, rows[0]["code_parts"]

    def _remember(self, loads: list[str], parts: int) -> None:
        # The row without a load keeps the number of parts of a table without loads.
        rows = [(load, parts) for load in [None, *loads]]
        self.store.replace(self.store.spark.createDataFrame(rows, f"{LOAD_ID} string, code_parts int"), self.taken_in)

    def _drop_loads(self, keep: set[str]) -> None:
        name = self.store.qualified(self.table)
        parts = self.store.spark.sql(f"SHOW PARTITIONS {name}").select(
            F.regexp_extract("partition", f"{LOAD_ID}=([^/]*)", 1), F.regexp_extract("partition", f"{CODE_PART}=([^/]*)", 1))
        for load, part in parts.collect():
            if load not in keep:
                self.store.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({LOAD_ID} = '{load}', {CODE_PART} = {part})")
