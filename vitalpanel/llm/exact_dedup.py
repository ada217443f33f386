"""Exact text deduplication by most-significant-digit radix partitioning, without hash digests.

All documents start in one group. Each level splits every active group by the next *digit*, a
fixed-width byte range. A group is resolved once it has a single member or its texts are exhausted,
and only rows in active groups pass their remaining bytes to the next level. The digit width grows
with each level, so even long duplicates are resolved in a few levels.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring,
    when,
)

from vitalpanel.llm.common.expressions import WHITE_SPACE, text_or_empty
from vitalpanel.llm.common.tables import (
    salted_join,
    select_documents_by_id,
    materialize,
)

_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 1 << 20


def normalized_text_bytes() -> Column:
    """Return the text as UTF-8 bytes with all ASCII whitespace removed, treating null as empty."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    return normalized.cast("binary")


def group_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), first_digit_bytes: int = 64
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and select one row to keep per group.

    The row with the most code points is kept, with ties broken by the smallest ``doc_id``. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for every input row.

    Null, empty and blank texts form one group. Duplicate rows are each counted and get the same
    result. A row with a null id forms its own group and is kept, with a null ``keep_id``.
    """
    rows = docs.select(
        "doc_id",
        struct(col("doc_id"), *carry).alias("carried"),
        length(text_or_empty()).alias("n_chars"),
        lit(0).cast("long").alias("group"),
        normalized_text_bytes().alias("unread"),
    )
    columns = ("doc_id", "carried", "keep_id", "size")
    null_id_rows = rows.filter(col("doc_id").isNull())
    resolved = [
        null_id_rows.withColumns({"keep_id": lit(None), "size": lit(None)}).select(
            *columns
        )
    ]
    active_rows = rows.filter(col("doc_id").isNotNull())
    width = first_digit_bytes
    while not active_rows.isEmpty():
        regrouped = _split_by_next_digit(active_rows, width)
        resolved.append(regrouped.filter(col("group").isNull()).select(*columns))
        active_rows = regrouped.filter(col("group").isNotNull()).drop("keep_id", "size")
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
    keep_id = coalesce("keep_id", "doc_id")
    return reduce(DataFrame.unionByName, resolved).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """Return each document kept by ``group_exact_duplicates`` once, with all its columns."""
    return select_documents_by_id(docs, group_exact_duplicates(docs).filter("kept"))


def _split_by_next_digit(df: DataFrame, width: int) -> DataFrame:
    """Split each group by its next ``width`` bytes; ``group`` is null for resolved groups."""
    unread = col("unread")
    with_digit = df.withColumns(
        {"digit": substring(unread, 1, width), "unread": substr(unread, lit(width + 1))}
    )
    keep_order = struct((-col("n_chars")).alias("brevity"), "doc_id")
    subgroups = with_digit.groupBy("group", "digit").agg(
        count("*").alias("size"), F.min(keep_order)["doc_id"].alias("keep_id")
    )
    is_full_digit = length("digit") == width
    duplicate_groups = subgroups.filter(col("size") > 1).withColumn(
        "subgroup", when(is_full_digit, monotonically_increasing_id())
    )
    return materialize(
        salted_join(
            with_digit, materialize(duplicate_groups), ["group", "digit"], "left"
        ).select(
            "doc_id",
            "carried",
            "n_chars",
            "keep_id",
            "size",
            col("subgroup").alias("group"),
            when(col("subgroup").isNotNull(), unread).alias("unread"),
        )
    )
