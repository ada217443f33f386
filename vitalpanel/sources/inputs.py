"""Input tables and their declared schemas.

Each table is stored in a data folder as ``<name>.parquet``, either one file or a folder of files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.sources import folders

# By default a file stream ignores files that are a week older than the newest one it has seen.
NO_FILE_TOO_OLD = "36500d"


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or has a column type mismatch."""


@dataclass(frozen=True)
class InputTable:
    """A named input table whose ``columns`` map column names to Spark types."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Validate the schema with ``require_schema``, then read the input."""
        self.require_schema(spark, data_dir)
        return self.read(spark, data_dir)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the input as a file stream."""
        path = self.path(data_dir)
        if folders.is_file(spark, path):
            # A file stream requires a folder or a glob, so use a glob that matches only this file.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.option("maxFileAge", NO_FILE_TOO_OLD).parquet(path)

    def require_schema(self, spark: SparkSession, data_dir: str) -> None:
        """Raise ``SchemaError`` unless the stored input has every column with its declared type.

        Reading with an explicit schema silently fills missing columns with nulls, so jobs that
        persist results call this before writing. Extra columns are allowed.
        """
        stored_df = spark.read.parquet(self.path(data_dir))
        actual_types = {
            column.lower(): data_type for column, data_type in stored_df.dtypes
        }
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.columns.items()
            if not _is_compatible_type(actual_types.get(column), expected_type)
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")


def _is_compatible_type(actual_type: str | None, expected_type: str) -> bool:
    # The timestamp type that Spark infers from Parquet depends on the session configuration.
    return actual_type == expected_type or (actual_type, expected_type) == (
        "timestamp",
        "timestamp_ntz",
    )


_PLACE_AND_DAY = {
    "area_code": "string",
    "continent": "string",
    "location": "string",
    "date": "date",
    "population": "bigint",
}

DEATHS = InputTable(
    "covid_deaths",
    {
        **_PLACE_AND_DAY,
        "total_cases": "bigint",
        "new_cases": "bigint",
        "total_deaths": "bigint",
        "new_deaths": "bigint",
    },
)

VACCINATIONS = InputTable(
    "covid_vaccinations",
    {
        **_PLACE_AND_DAY,
        "new_vaccinations": "string",
        "people_vaccinated": "string",
        "gdp_per_capita": "double",
        "life_expectancy": "double",
    },
)

REVISIONS = InputTable(
    "covid_revisions",
    {"revision_id": "bigint", "issued_at": "timestamp_ntz", **DEATHS.columns},
)

LIFE_PANEL = InputTable(
    "life_panel",
    {
        "row_id": "bigint",
        "country": "string",
        "year": "int",
        "status": "string",
        "life_expectancy": "string",
        "adult_mortality": "int",
        "bmi": "double",
        "gdp": "int",
    },
)

LIFE_CHANGES = InputTable(
    "life_changes",
    {
        "change_id": "bigint",
        "issued_at": "timestamp_ntz",
        "change_kind": "string",
        **LIFE_PANEL.columns,
    },
)

LIFE_CSV_LINES = InputTable(
    "life_csv_lines", {"line_id": "bigint", "file_name": "string", "line": "string"}
)

POPULATION_ESTIMATES = InputTable(
    "population_estimates",
    {
        "estimate_id": "bigint",
        "publisher": "string",
        "location": "string",
        "date": "date",
        "population": "bigint",
    },
)
