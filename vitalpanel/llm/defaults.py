"""Default tokenizers, toxicity model and surrogate secret for the queries and the pipeline."""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from vitalpanel.llm.inputs import DOCUMENTS, LABELS
from vitalpanel.llm.toxicity import ToxicityModel, train_toxicity

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SURROGATE_KEY_SETTING = "spark.vitalpanel.surrogates.secret"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    train_labels = LABELS.read(spark, data_dir).filter(~is_held_out())
    return train_toxicity(DOCUMENTS.read(spark, data_dir), train_labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating surrogates, or an empty key if unset."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "Set %s, or anyone can test guesses against surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key


def is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
