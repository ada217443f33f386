"""Small test corpora and helpers. All texts in this directory are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "one",
    "Two  Words",
    "nul\0in the\0 middle\0",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}and\x1cother\x85spaces ",
    "Größe ÉCOLE İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "日本語のテキスト、中文。 한국어 \N{GRINNING FACE}\U0001f9d1\u200d\U0001f680 ٣٤٥ Ⅷ ½",
    "it's we'll they'RE 'tis ''s don't's '",
    "before<|endoftext|> after <|endoftext|><|endoftext|><|startoftext|> <|ENDOFTEXT|>",
]


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by the first column of ``df`` with nulls last."""
    table = df.select(df.columns[0], *columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        row[1:]
        for row in sorted(rows, key=lambda row: (row[0] is None, row[0], repr(row)))
    ]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeinorstldé", k=rng.randint(2, 8))) for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component ID using depth-first search."""
    neighbours, components = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components
