"""Line-level deduplication across documents, for boilerplate such as menus, footers and licences."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from vitalpanel.functions.columns import let
from vitalpanel.llm.common.expressions import (
    lower_ascii,
    strip_white_space,
    text_or_empty,
)
from vitalpanel.llm.common.tables import salted_join, materialize, join_results

_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10, report: bool = True
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the smallest ``doc_id``.

    Lines are compared by a 128-bit hash of their key: the trimmed line with ASCII letters
    lowercased. Lines with keys shorter than ``min_length`` code points are never removed. Only
    hashes and positions are aggregated; the texts are shuffled once, by document.

    Returns every input row with its remaining ``text``. If ``report`` is set, also adds ``n_lines``
    (the original count) and ``n_dropped``. A null or empty text counts as one empty line and is
    unchanged. Rows with the same id count as one document, but each is filtered by its own lines.
    Rows with a null id are unchanged and do not affect other rows.
    """
    lines = materialize(_hash_lines(docs, min_length))
    counts_per_doc = lines.groupBy(*_HASH_COLUMNS, "doc_id").count()
    line_stats = counts_per_doc.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("n_documents"),
        F.min("doc_id").alias("owner"),
        F.sum("count").alias("size"),
    )
    repeated = materialize(
        line_stats.filter(col("n_documents") >= min_documents).drop("n_documents")
    )
    dropped = (
        salted_join(lines, repeated, _HASH_COLUMNS)
        .filter(col("doc_id") != col("owner"))
        .groupBy("doc_id", "version")
        .agg(collect_set("position").alias("positions"))
    )
    return join_results(
        docs, dropped, _row_key(), partial(_result_columns, report=report)
    )


def _row_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "version": xxhash64("text")}


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.filter(col("doc_id").isNotNull()).withColumns(_row_key())
    lines = keyed_docs.select(
        "doc_id", "version", posexplode(_split_lines()).alias("position", "line")
    )
    stripped = strip_white_space(col("line"))
    line_keys = lines.filter(length(stripped) >= min_length).withColumn(
        "key", lower_ascii(stripped)
    )
    hashes = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return line_keys.select("doc_id", "version", "position", *hashes)


def _result_columns(dropped: Column, report: bool) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped["positions"]
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    text = when(dropped.isNull(), col("text")).otherwise(
        let(_split_lines(), rebuild_text)
    )
    counts = {
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(array_size(dropped["positions"]), lit(0)).cast("long"),
    }
    return {"text": text, **(counts if report else {})}
