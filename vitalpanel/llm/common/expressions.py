"""Column expressions for text normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def strip_white_space(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
