"""Jobs that load the yearly panel from CSV exports.

They read the files under ``csv_dir``. If it is not given, they first unpack the exports into files
from the table of archived raw lines.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.longevity import cleaning
from vitalpanel.longevity.exports import parse_exports
from vitalpanel.operators.caching import cached
from vitalpanel.plans.life_cleaning import write_audit_publish
from vitalpanel.plans.steps import validate_and_tag_inputs, store_tables_concurrently
from vitalpanel.sources import csv_files, folders
from vitalpanel.sources.inputs import LIFE_CSV_LINES
from vitalpanel.sources.tables import VersionedFolder
from vitalpanel.sources.warehouse import Warehouse

EXPORTS_FOLDER = "life_csv_files"
LOADED_TABLE = "life_csv_rows"
QUARANTINE_TABLE = "life_csv_quarantine"
CLEAN_TABLE = "life_csv_clean"


def life_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports into a typed table and quarantine malformed lines."""
    warehouse = Warehouse(spark, output_dir, database)
    return load_exports(warehouse, csv_dir or unpack_exports(warehouse, data_dir))


def life_csv_to_clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports into a raw table, then write a cleaned copy to a separate table."""
    warehouse = Warehouse(spark, output_dir, database)
    raw_df = load_exports(warehouse, csv_dir or unpack_exports(warehouse, data_dir))
    tag = warehouse.table(LOADED_TABLE).tag
    return write_audit_publish(
        warehouse, CLEAN_TABLE, tag, lambda: cleaning.clean(raw_df, unique_ids=False)
    )


def unpack_exports(warehouse: Warehouse, data_dir: str) -> str:
    """Write the archived lines to files in the warehouse and return their directory."""
    spark = warehouse.spark
    tag = validate_and_tag_inputs(spark, data_dir, LIFE_CSV_LINES)
    lines_df = LIFE_CSV_LINES.read(spark, data_dir)
    export_folder = VersionedFolder(spark, warehouse.path(EXPORTS_FOLDER))
    return export_folder.ensure(
        tag, lambda path: csv_files.write_lines_as_files(lines_df, path)
    ).path


def load_exports(warehouse: Warehouse, csv_dir: str) -> DataFrame:
    """Overwrite the loaded and quarantine tables with the records parsed from ``csv_dir``."""
    spark = warehouse.spark
    with cached(parse_exports(csv_files.read_lines(spark, csv_dir))) as parsed_df:
        builders = {
            LOADED_TABLE: lambda: csv_files.get_valid_records(parsed_df),
            QUARANTINE_TABLE: lambda: csv_files.get_rejected_records(parsed_df),
        }
        return store_tables_concurrently(
            warehouse, folders.fingerprint(spark, csv_dir), builders
        )[LOADED_TABLE]
