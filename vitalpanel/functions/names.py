"""Place name normalisation, so that spelling variants of the same name compare equal."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from vitalpanel.functions.columns import ColumnOrName
from vitalpanel.functions.python import self_contained_pandas_udf

_ACCENTS = r"\p{InCombiningDiacriticalMarks}"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Parts of a title: forms of state, generic modifiers, and modifiers that often distinguish states.
_STATE_FORMS = (
    "commonwealth|confederation|duchy|emirate|federated states|federation|kingdom|principality"
    "|republic|state|sultanate|union"
)
_GENERIC_MODIFIERS = (
    "arab|bolivarian|federal|federative|free|grand|hashemite|independent|islamic|oriental"
    "|plurinational|united"
)
_DISTINGUISHING_MODIFIERS = "autonomous|democratic|people s|peoples|socialist"

_TITLE_PATTERN = rf"(?:(?:{_GENERIC_MODIFIERS}|{_DISTINGUISHING_MODIFIERS}) )*(?:{_STATE_FORMS}) of(?: the)?"


def fold_name(name: ColumnOrName) -> Column:
    """Apply Unicode NFKD normalisation, case-fold the name and strip accents."""
    return regexp_replace(
        self_contained_pandas_udf(_decompose_unicode, "string")(name), _ACCENTS, ""
    )


def normalize_name_words(folded_name: Column) -> Column:
    """Normalise a folded name to space-separated words.

    Expands ``&``, moves a trailing title to the front, and drops a leading or trailing "the".
    """
    expanded = replace(folded_name, lit("&"), lit(" and "))
    words = trim(regexp_replace(expanded, _NON_WORD_PATTERN, " "))
    reordered = regexp_replace(words, rf"^(.+?) (?:the )?({_TITLE_PATTERN})$", "$2 $1")
    return regexp_replace(reordered, "^the | the$", "")


def name_key(words: Column) -> Column:
    """Build a match key that ignores spaces."""
    return replace(words, lit(" "))


def extract_short_name(words: Column) -> Column:
    """Extract the words after a title, or two or more words before a trailing "of ..."; else null.

    Text after a comma or in parentheses is a geographic qualifier and is never the short name.
    """
    titled_pattern = rf"^{_TITLE_PATTERN} (.+)$"
    qualified_pattern = r"^(\S+ .+?) of .+$"
    return when(
        words.rlike(titled_pattern), regexp_extract(words, titled_pattern, 1)
    ).when(words.rlike(qualified_pattern), regexp_extract(words, qualified_pattern, 1))


def has_distinguishing_title(words: Column) -> Column:
    return regexp_extract(words, f"^{_TITLE_PATTERN} ", 0).rlike(
        _DISTINGUISHING_MODIFIERS
    )


def _decompose_unicode(names: pd.Series) -> pd.Series:
    """Apply NFKD and case folding in Python, as Spark has no Unicode normalisation function."""
    return names.map(
        lambda name: unicodedata.normalize("NFKD", name).casefold(), "ignore"
    )
