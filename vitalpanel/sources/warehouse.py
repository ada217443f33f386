"""Storage for job results: an output folder and the catalog database for its tables."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from vitalpanel.sources import folders
from vitalpanel.sources.inputs import InputTable
from vitalpanel.sources.tables import (
    StoredTable,
    drop_table_if_exists,
    register_external_table,
)


class Warehouse:
    """A catalog database whose tables are stored under one folder.

    The folder defaults to a new one in the shared scratch space. The database defaults to a name
    derived from the folder, so that jobs with different folders never collide in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = folders.qualify_path(
            spark, folder or folders.new_scratch_path(spark, "warehouse")
        )
        self.database = database or f"vitalpanel_{folders.short_digest(self.folder)}"
        if not re.fullmatch(r"[A-Za-z_]\w*", self.database, re.ASCII):
            raise ValueError(f"Not a valid database name: {self.database!r}")
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": self.folder},
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.database}.{name}", self.path(name))

    def mounted_name(self, source: InputTable) -> str:
        return f"{self.database}.input_{source.name}"

    def mount(self, source: InputTable, data_dir: str) -> DataFrame:
        """Validate an input's schema, register it in place as an external table, and read it."""
        source.require_schema(self.spark, data_dir)
        table_name = self.mounted_name(source)
        path = folders.qualify_path(self.spark, source.path(data_dir))
        register_external_table(
            self.spark, table_name, path, StructType.fromDDL(source.schema)
        )
        return self.spark.table(table_name)

    def stage(self, name: str, schema_ddl: str, df: DataFrame) -> DataFrame:
        """Recreate a staging table, insert the rows cast to its schema, and read it.

        A value that cannot be cast fails the insert, even when ANSI mode is disabled.
        """
        table_name = f"{self.database}.{name}"
        schema = StructType.fromDDL(schema_ddl)
        # Dropping an external table leaves its files, so use a new location to start empty.
        path = f"{self.path(name)}/{uuid.uuid4().hex}"
        drop_table_if_exists(self.spark, table_name)
        folders.make_folder(self.spark, path)
        self.spark.catalog.createTable(table_name, path, "parquet", schema)
        df.select(*map(_cast_or_raise, schema)).write.insertInto(table_name)
        return self.spark.table(table_name)

    def point_view_at(self, name: str, query: str) -> DataFrame:
        """Atomically create or replace a view in the database, and read it."""
        view_name = f"{self.database}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return self.spark.table(view_name)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Drop and recreate a view in the database, without materializing it, and read it.

        Also registers a temporary view so that this session can use the unqualified name.
        """
        self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{name}")
        view_df = self.point_view_at(name, query)
        view_df.createOrReplaceTempView(name)
        return view_df


def _cast_or_raise(column: StructField) -> Column:
    value = col(column.name)
    cast_value = value.try_cast(column.dataType)
    error_message = concat(
        value.cast("string"), lit(f" does not fit {column.simpleString()}")
    )
    cast_failed = value.isNotNull() & cast_value.isNull()
    return (
        when(cast_failed, raise_error(error_message))
        .otherwise(cast_value)
        .alias(column.name)
    )
