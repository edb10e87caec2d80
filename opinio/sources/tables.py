"""Stored tables of one deployment, kept in a Spark catalog database.

The store wraps the catalog operations the jobs need: create (fail if it
exists), create-or-replace, overwrite, append by column name, rewrite in
place, partition overwrite and drop. Parquet has no transactions, so a
replacement is written under a staging name first and swapped in by
rename: readers never see a half-written table, but between the drop of the
old table and the rename the name is briefly absent. One writer per table
is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import new_run_folder, prepare_session

_SAFE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by catalog name, or a table folder by path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


class TableStore:
    """Managed tables in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 fmt: str = "parquet"):
        if not _SAFE.match(database):
            raise ValueError(f"invalid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.fmt = fmt
        self.location = location
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, fmt: str = "parquet") -> "TableStore":
        """A new, empty store under the shared root, for one run of a job."""
        prepare_session(spark)
        folder = new_run_folder(spark, label)
        name = f"opinio_{re.sub(r'[^A-Za-z0-9_]', '_', label)}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, location=folder, fmt=fmt)

    # -- naming -----------------------------------------------------------
    def qualified(self, table: str) -> str:
        if not _SAFE.match(table):
            raise ValueError(f"invalid table name: {table!r}")
        return f"`{self.database}`.`{table}`"

    def path_for(self, name: str) -> str:
        """A folder inside the store for files that are not tables."""
        base = self.location or self.spark.conf.get("spark.sql.warehouse.dir")
        return f"{base.rstrip('/')}/{name}"

    # -- reads --------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The table as it is now; cached file listings are refreshed first,
        since streaming writers replace partitions from another session."""
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    # -- writes -------------------------------------------------------------
    def create(self, df: DataFrame, table: str, comment: str | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
        """Save a new table; fails if one of that name exists."""
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))
        if comment is not None:
            self.set_comment(table, comment)
        return self.read(table)

    def replace(self, df: DataFrame, table: str, comment: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Create or replace a table from ``df``, which may read the table itself.

        The new contents are written under a staging name, then the old
        table is dropped and the staging table renamed.
        """
        staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
        self.create(df, staging, partition_by=partition_by)
        self.drop(table)
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(table)}")
        if partition_by:
            # The rename moves the files; the catalog relearns the partitions.
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RECOVER PARTITIONS")
        if comment is not None:
            self.set_comment(table, comment)
        return self.read(table)

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the contents of a result table (created if absent)."""
        return self.replace(df, table)

    def rewrite(self, table: str, transform) -> DataFrame:
        """Rewrite a table with ``transform(current)``; new columns are added.

        Partition columns that the new rows still have stay partition columns.
        """
        rows = transform(self.read(table))
        listed = self.spark.catalog.listColumns(f"{self.database}.{table}")
        kept = [c.name for c in listed if c.isPartition and c.name in rows.columns]
        return self.replace(rows.select(*[c for c in rows.columns if c not in kept], *kept), table, partition_by=kept or None)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name rather than position."""
        target = self.columns(table)
        missing = set(target) - set(df.columns)
        if missing:
            raise ValueError(f"append to {table}: missing columns {sorted(missing)}")
        df.select(*target).write.insertInto(self.qualified(table))

    def overwrite_partition(self, df: DataFrame, table: str, column: str, value) -> None:
        """Replace exactly the partition ``column = value`` with the rows of ``df``.

        A static partition overwrite touches no other partition, so writing
        the same micro-batch again replaces its own rows and nothing else.
        """
        target = [c for c in self.columns(table) if c != column]
        view = f"_opinio_part_{uuid.uuid4().hex[:12]}"
        df.select(*target).createOrReplaceTempView(view)
        literal = value if isinstance(value, int) else "'" + str(value).replace("'", "\\'") + "'"
        session = df.sparkSession
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION (`{column}` = {literal}) "
                f"SELECT {', '.join(f'`{c}`' for c in target)} FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replace the partitions that ``df`` has rows of, and no others.

        ``df`` must not read the table itself; checkpoint it if it does.
        """
        setting = "spark.sql.sources.partitionOverwriteMode"
        session = df.sparkSession
        before = session.conf.get(setting)
        session.conf.set(setting, "dynamic")
        try:
            df.select(*self.columns(table)).write.insertInto(self.qualified(table), overwrite=True)
        finally:
            session.conf.set(setting, before)

    def write_partition(self, df: DataFrame, table: str, column: str, value) -> None:
        """Create the table partitioned by ``column`` if needed, then replace one partition."""
        if not self.exists(table):
            empty = df.limit(0).withColumn(column, F.lit(value))
            self.create(empty, table, partition_by=[column])
        self.overwrite_partition(df.drop(column) if column in df.columns else df, table, column, value)

    def set_comment(self, table: str, comment: str) -> None:
        text = comment.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"COMMENT ON TABLE {self.qualified(table)} IS '{text}'")

    def comment(self, table: str) -> str | None:
        return self.spark.catalog.getTable(f"{self.database}.{table}").description

    def drop(self, table: str, view: bool = False) -> None:
        """Drop a stored table if there is one.

        With ``view``, a temporary view of that name goes instead when the
        store has no such table.
        """
        if self.exists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        elif view:
            self.spark.catalog.dropTempView(table)
