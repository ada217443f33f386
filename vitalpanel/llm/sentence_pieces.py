"""SentencePiece encoding with BPE dropout, and the corresponding decoding.

These operators work row by row and need no shuffle. They require a BPE model with byte fallback and
no text normalization, since only such a model round-trips every text losslessly.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from vitalpanel.llm.common.tables import with_struct_fields
from vitalpanel.llm.common.workers import WorkerSingleton, map_text_batches
from vitalpanel.llm.merge_dropout import PieceModel

# Contains text that a normalizing model would change, plus an out-of-vocabulary character.
_PROBE_TEXT = (
    "  Unbelievably \N{LATIN SMALL LIGATURE FI}ne\ttokenizations,\n 12345 \U0010fffd "
)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    dropout: float = 0.1,
    seed: int = 0,
    decode_again: bool = False,
) -> DataFrame:
    """Add a ``piece_ids`` column with the encoding of each row's full text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed,
    ``doc_id``, merge position and piece. The ids are therefore deterministic for a given seed,
    regardless of partitioning or task retries, and a different seed gives a different segmentation.
    Without dropout the ids match the ``sentencepiece`` library, except that U+2581 is encoded as
    bytes because the library would convert it to a space.

    If ``decode_again`` is set, the ids are decoded into ``decoded_text`` in the same pass. A null
    or empty text yields no ids. Duplicate rows get identical ids, and a null ``doc_id`` is hashed
    like any other.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")
    model = _load_model(docs.sparkSession, Path(model_file))

    def encode(texts: list[bytes], keys: pa.Array) -> pa.StructArray:
        ids = model.get().encode(texts, keys.to_numpy().view(np.uint64), dropout)
        fields = {"piece_ids": ids}
        if decode_again:
            fields["decoded_text"] = model.get().decode(ids).cast(pa.string())
        return pa.StructArray.from_arrays(fields.values(), names=fields)

    schema = "piece_ids array<int>" + (", decoded_text string" if decode_again else "")
    key = xxhash64(lit(seed), col("doc_id").cast("long"))
    return with_struct_fields(docs, map_text_batches(encode, schema, key))


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column.

    A null array decodes to an empty string, and control pieces produce no output. Null or
    out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD.
    """
    model = _load_model(df.sparkSession, Path(model_file))

    def decode(ids: pa.Array) -> pa.Array:
        return model.get().decode(ids)

    decoded = arrow_udf(decode, "binary")("piece_ids")
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _load_model(spark: SparkSession, path: Path) -> WorkerSingleton:
    model_bytes = path.read_bytes()
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    (ids,) = model.encode(
        [_PROBE_TEXT.encode()], np.zeros(1, np.uint64), dropout=0
    ).to_pylist()
    if ids != reference.encode(_PROBE_TEXT) or reference.decode(ids) != _PROBE_TEXT:
        raise ValueError(f"{path.name} is not a lossless BPE model with byte fallback")
    return WorkerSingleton(spark, PieceModel, model_bytes)
