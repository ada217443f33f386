"""Convert raw documents into packed training sequences in five stages.

Toxicity filtering runs first, so that the model scores the full text. Line deduplication runs
before near-duplicate detection, so that a shared footer does not make documents look similar. PII
is replaced only in the remaining documents, and packing runs last because it needs the final text.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the input columns. Null text is treated as empty, and no stage fails on nulls,
duplicate rows or an empty table; each operator documents how it handles these cases.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from vitalpanel.llm.defaults import (
    PACKING_TOKENIZER,
    get_surrogate_key,
    train_toxicity_model,
)
from vitalpanel.llm.inputs import DOCUMENTS, tokenizer_path
from vitalpanel.llm.line_dedup import drop_repeated_lines
from vitalpanel.llm.packing import pack_documents
from vitalpanel.llm.pii import replace_personal_data
from vitalpanel.llm.simhash import drop_near_duplicates
from vitalpanel.llm.toxicity import drop_toxic
from vitalpanel.session import build_session
from vitalpanel.sources.folders import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Documents left empty are retained."""
    return _refresh_n_chars(drop_repeated_lines(docs, report=False))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return _refresh_n_chars(
        replace_personal_data(docs, get_surrogate_key(spark), report=False)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("pii", replace_pii),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and labels"
    )
    parser.add_argument("result_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.result_dir
    )
