"""Corpus input table schemas and tokenizer file paths."""

import os
from pathlib import Path

from vitalpanel.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents through Spark.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
