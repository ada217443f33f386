"""Queries that apply each corpus operator to a full table in a data directory.

When an operator returns texts or tokens, its query returns their hashes so that results are cheap
to compare between runs. Call the operator directly to get the texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, regexp_replace, sha2, size

from vitalpanel.llm.common.expressions import strip_white_space, text_or_empty
from vitalpanel.llm.defaults import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    PIECE_MODEL,
    is_held_out,
    get_surrogate_key,
    train_toxicity_model,
)
from vitalpanel.llm.embedding_dedup import group_near_vectors
from vitalpanel.llm.exact_dedup import normalized_text_bytes, group_exact_duplicates
from vitalpanel.llm.inputs import DOCUMENTS, EMBEDDINGS, tokenizer_path
from vitalpanel.llm.line_dedup import drop_repeated_lines
from vitalpanel.llm.packing import pack_documents
from vitalpanel.llm.pii import replace_personal_data
from vitalpanel.llm.sentence_pieces import encode_pieces
from vitalpanel.llm.simhash import group_near_duplicates
from vitalpanel.llm.substring_dedup import drop_repeated_passages
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.llm.toxicity import THRESHOLD, score_toxicity


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped as duplicates of earlier documents and hash the remaining text."""
    return drop_repeated_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(DOCUMENTS.read(spark, data_dir), tokenizer, capacity)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context length ``limit``."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Count the words removed as duplicates of earlier passages and hash the remaining words."""
    words = regexp_replace(strip_white_space(col("text")), r"\s{2,}|[\x09-\x0D]", " ")
    return drop_repeated_passages(DOCUMENTS.read(spark, data_dir), window).select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacements made."""
    cleaned = replace_personal_data(
        DOCUMENTS.read(spark, data_dir), get_surrogate_key(spark)
    )
    n_replaced = size("replacements").cast("long").alias("n_replaced")
    return cleaned.select("doc_id", "text", n_replaced, "replacements")


def sentencepiece_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Encode each document with BPE dropout and check whether the ids decode to its text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = DOCUMENTS.read(spark, data_dir)
    return encode_pieces(docs, model_file, dropout, seed, decode_again=True).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
        (col("decoded_text") == text_or_empty()).alias("lossless"),
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count, its component id and whether it is kept."""
    return group_near_vectors(EMBEDDINGS.read(spark, data_dir), threshold).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    return group_near_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out."""
    scored = score_toxicity(
        DOCUMENTS.read(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "toxic_spans"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep."""
    hashed = DOCUMENTS.read(spark, data_dir).withColumn(
        "text_sha256", sha2(normalized_text_bytes(), 256)
    )
    return group_exact_duplicates(hashed, carry=["text_sha256"])
