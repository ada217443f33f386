"""Parse the source CSV exports of the yearly panel."""

from pyspark.sql import DataFrame

from vitalpanel.sources import csv_files
from vitalpanel.sources.inputs import LIFE_PANEL

# Expected CSV header. Its fields map to the panel's columns by position.
HEADER = "Row_ID,Country,Year,Status,Life expectancy,Adult Mortality,BMI,GDP"


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse CSV lines. Split the result with ``csv_files.get_valid_records`` and ``get_rejected_records``."""
    return csv_files.parse_lines(lines, LIFE_PANEL.columns, HEADER, key="row_id")
