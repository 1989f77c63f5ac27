"""Catalog tables that are reloaded one partition at a time: daily usage and invoice lines."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, md5, substring, when
from pyspark.sql.types import StructField, StructType

from billweave import filesystem
from billweave.functions.locations import to_folder_name
from billweave.operators.frames import conform_to_schema
from billweave.runtime import bounded_writes, session_settings
from billweave.schemas import STORED_LINES, TEXT, USAGE

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_MAX_FOLDER_NAME_LENGTH = 80


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table in the session's catalog.

    With a ``location`` the table is external, so its data persists even without a metastore.
    Plain Parquet has no transactions, so allow only one writer at a time.

    ``hidden`` columns are used only for partitioning. If there are any, ``name`` is a view that
    excludes them from the underlying table ``stored_name``.
    """

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    location: str | None = None
    hidden: tuple[str, ...] = ()

    @property
    def stored_name(self) -> str:
        """The catalog name of the underlying table."""
        return "_by_".join([self.name, *self.hidden])

    def create_if_absent(self) -> None:
        """Create the table if it does not exist, recovering any partitions at its location."""
        if self.spark.catalog.tableExists(self.name):
            return
        # The catalog would resolve a relative location against the warehouse directory.
        location = self.location and filesystem.make_folder(self.spark, self.location)
        if location and filesystem.glob(self.spark, location, "[^._]*.parquet"):
            raise ValueError(
                f"{location} has files outside partitions by {self.partition_by}"
            )
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) "
            + ("LOCATION :location" if location else ""),
            location=location,
        )
        if location and filesystem.glob(self.spark, location, "*=*"):
            self.spark.catalog.recoverPartitions(self.stored_name)
        if self.hidden:
            # View definitions cannot be parameterized. The name was parsed as an identifier above.
            view_query = (
                f"SELECT * EXCEPT ({', '.join(self.hidden)}) FROM {self.stored_name}"
            )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_query}")

    def read(self) -> DataFrame:
        """Read the table in schema column order, excluding hidden columns."""
        return self.read_stored().drop(*self.hidden)

    def read_stored(self) -> DataFrame:
        """Read the table, including hidden columns."""
        return self.spark.table(self.stored_name).select(*self.schema.names)

    def folder(self) -> str:
        """Return the table's storage location."""
        if self.location:
            return self.location
        (description,) = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()
        return json.loads(description)["location"]

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        Old files are deleted only after all new files are written.
        """
        with session_settings(df.sparkSession, {_OVERWRITE_MODE: "dynamic"}):
            self._insert(df, overwrite=True)

    def clear_partition(self, value: object) -> None:
        """Delete the rows whose first partition column equals ``value``, if there are any."""
        self.create_if_absent()
        partition_col, *subpartition_cols = self.partition_by
        partition_spec = ", ".join([f"{partition_col} = :value", *subpartition_cols])
        null_placeholders = ", ".join(
            ["NULL"] * (len(self.spark.table(self.stored_name).columns) - 1)
        )
        # Dropping a partition of an external table would leave its files behind.
        with session_settings(self.spark, {_OVERWRITE_MODE: "static"}):
            self._sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({partition_spec}) "
                f"SELECT {null_placeholders} WHERE false",
                value=str(value),
            )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({partition_col} = :value)",
            value=str(value),
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create_if_absent()
        conformed_df = conform_to_schema(df, self.spark.table(self.stored_name).schema)
        with bounded_writes(df.sparkSession):
            conformed_df.write.insertInto(self.stored_name, overwrite=overwrite)
        # A micro-batch writes through its own session, so this session's metadata may be stale.
        self.spark.catalog.refreshTable(self.stored_name)

    def _sql(self, statement: str, **parameters: object) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.stored_name, **parameters})


def usage_table(
    spark: SparkSession, name: str, location: str | None = None
) -> PartitionedTable:
    """Return the 53-column daily usage table, partitioned by billing month."""
    return PartitionedTable(spark, name, USAGE, ("billing_month",), location)


def usage_table_by_currency(
    spark: SparkSession, name: str, location: str | None = None
) -> PartitionedTable:
    """Return the 53-column usage table, partitioned by billing month and export currency."""
    schema = StructType([*USAGE, StructField("currency", TEXT)])
    partition_cols = ("billing_month", "currency")
    return PartitionedTable(
        spark, name, schema, partition_cols, location, hidden=("currency",)
    )


def line_table(
    spark: SparkSession, name: str, location: str | None = None
) -> PartitionedTable:
    """Return the invoice line table, partitioned by invoice."""
    schema = StructType([*STORED_LINES, StructField("invoice", TEXT)])
    return PartitionedTable(spark, name, schema, ("invoice",), location)


def invoice_folder(id_column: str) -> Column:
    """Encode an invoice id as a path-safe name. Long names are truncated and get a hash suffix."""
    name = to_folder_name(col(id_column))
    truncated = concat(
        substring(name, 1, _MAX_FOLDER_NAME_LENGTH), lit("~~"), md5(name)
    )
    return when(length(name) <= _MAX_FOLDER_NAME_LENGTH, name).otherwise(truncated)


def with_invoice_partition(lines: DataFrame) -> DataFrame:
    """Add the ``invoice`` partition column, the path-safe form of ``invoiceid``."""
    return lines.withColumn("invoice", invoice_folder("invoiceid"))
