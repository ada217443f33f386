"""Strict parsing of CSV files with one record per line.

Spark's CSV reader is lenient: it closes an unterminated quote at the end of a line and parses
``1e3`` as a number. That is unsuitable for a load that must account for every line. This module
reads files as text and validates each line against the record format and the declared types.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructType

from vitalpanel.functions.parsing import is_integer, is_plain_decimal
from vitalpanel.sources.inputs import NO_FILE_TOO_OLD

# A field is either quoted, with inner quotes doubled, or unquoted. Quotes inside an unquoted
# field are literal text, but must be balanced. Possessive quantifiers keep matching linear.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",]++(?:"[^",]*+"[^",]*+)*+)?+'
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}),"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lines_as_files(lines_df: DataFrame, folder: str) -> None:
    """Write (line_id, file_name, line) rows as text files, partitioned by file name.

    A large file is split into consecutive part files so that no single task writes all of it.
    """
    file_name = col("file_name")
    # Sanitize file names: Spark ignores some folder names and file systems reject others.
    sanitized_name = left(regexp_replace(file_name, r"[^\w.-]|\._", "-"), lit(100))
    safe_name = when(sanitized_name == file_name, file_name).otherwise(
        concat_ws("-", sanitized_name, md5(file_name))
    )
    (
        lines_df.withColumn("file_name", safe_name)
        .repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under a folder as (source_file, line) rows."""
    return _with_source_file(spark.read.text(folder, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream files arriving in a folder, with the same schema as ``read_lines``."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": NO_FILE_TOO_OLD}
    return _with_source_file(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )


def parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, str], header: str, key: str
) -> DataFrame:
    """Parse lines into typed columns and a ``fault`` column, skipping empty and header lines.

    ``fault`` is null for a valid record and otherwise holds the rejection reason. Empty fields
    become null, and only ``key`` is required.

    Cache the result before filtering it. Otherwise predicate pushdown duplicates the parsing
    expressions many times in the filter.
    """
    line, fields = col("line"), col("fields")
    # Matching stops at the first malformed field, so the rejoined fields then differ from the line.
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN)
    )
    string_cols = {
        name: _unquote_field(get(fields, i)) for i, name in enumerate(column_types)
    }
    numeric_names = [
        name for name, data_type in column_types.items() if data_type != "string"
    ]
    numeric_cols = {
        f"{name}_value": _parse_number(col(name), column_types[name])
        for name in numeric_names
    }
    rejection_reason = coalesce(
        when(array_join(fields, ",") != line, "broken quotes"),
        when(size(fields) != len(column_types), "wrong number of fields"),
        when(col(key).isNull(), f"missing {key}"),
        *(
            when(
                col(name).isNotNull() & col(f"{name}_value").isNull(),
                f"unreadable {name}",
            )
            for name in numeric_names
        ),
    )
    typed_cols = [
        col(f"{name}_value" if name in numeric_names else name).alias(name)
        for name in column_types
    ]
    return (
        lines_df.filter(~line.isin("", header))
        .withColumn("fields", extracted_fields)
        .withColumns(string_cols)
        .withColumns(numeric_cols)
        .select(*lines_df.columns, *typed_cols, rejection_reason.alias("fault"))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid records in the output of ``parse_lines``."""
    return parsed_df.filter(col("fault").isNull()).drop("source_file", "line", "fault")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the source file, raw line and reason for each record rejected by ``parse_lines``."""
    return parsed_df.filter(col("fault").isNotNull()).select(
        "source_file", "line", "fault"
    )


def write_export(df: DataFrame, folder: str) -> None:
    """Export CSV with a header, writing nulls as empty fields and preserving whitespace."""
    df.write.options(header=True, lineSep="\n", **_CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_export``. As in most tools, empty strings are read as null."""
    reader = spark.read.schema(schema).options(
        header=True, lineSep="\n", **_CSV_OPTIONS
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")


def _with_source_file(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("source_file"), text_df.value.alias("line")
    )


def _unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_number(text: Column, data_type: str) -> Column:
    """Cast text to the declared numeric type. Return null if it is malformed or out of range."""
    value = text.try_cast(data_type)
    if data_type == "double":
        return when(is_plain_decimal(text) & (F.abs(value) < float("inf")), value)
    if data_type in ("int", "bigint"):
        return when(is_integer(text), value)
    raise ValueError(f"CSV columns of type {data_type} are not supported")
