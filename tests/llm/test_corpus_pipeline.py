import random
import struct

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    collect_sorted_by_id,
    random_words,
    make_documents_with_ids,
)
from tests.support import collect_tuples
from vitalpanel.llm.defaults import PACKING_TOKENIZER
from vitalpanel.llm.inputs import DOCUMENTS, tokenizer_path
from vitalpanel.sources.folders import materialize


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    body = " ".join(random_words(random.Random(1), 3000))
    footer = "\nAll rights reserved."
    # The toxic text and the email address are synthetic test data.
    rows = [
        (1, f"you stupid idiot, you worthless moron{footer}"),
        (2, f"{body}{footer}"),
        (3, f"{body} again{footer}"),
        *[(4, f"write to someone@example.org{footer}")] * 2,
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("score", "n_lines", "fingerprint", "replacements")
    }
    docs = make_documents_with_ids(spark, rows).withColumns(
        {"n_chars": lit(None).cast("long"), **extra_columns}
    )
    *cleaned_dfs, pieces_df = run_stages(spark, docs, medium_dir)

    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    assert [df.count() for df in cleaned_dfs] == [7, 7, 4, 4]
    doc_ids, texts, lengths = zip(
        *collect_sorted_by_id(cleaned_dfs[-1], "doc_id", "text", "n_chars")
    )
    assert doc_ids == (2, 4, 5, None)
    assert texts[0] == body + footer and texts[2:] == (None, "no id")
    assert texts[1].startswith("write to ") and texts[1].endswith(".org")
    assert "someone" not in texts[1] and lengths[1] == len(texts[1])
    tokenizer = Tokenizer.from_file(str(tokenizer_path(PACKING_TOKENIZER)))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    expected = [token_id for encoding in encodings for token_id in [*encoding.ids, 0]]
    packed = b"".join(
        token_ids
        for _, token_ids in collect_sorted_by_id(pieces_df, "piece", "token_ids")
    )
    assert packed == struct.pack(f"<{len(expected)}I", *expected)


def test_empty_input_gives_empty_output_at_every_stage(spark, small_dir):
    empty_df = DOCUMENTS.read(spark, small_dir).filter(lit(False))
    assert all(df.isEmpty() for df in run_stages(spark, empty_df, small_dir))


def test_full_pipeline_packs_most_documents(spark, small_dir):
    pieces_df = corpus_pipeline.run_pipeline(spark, small_dir)
    retention_rate = (
        len(set(collect_tuples(pieces_df, "doc_id")))
        / DOCUMENTS.read(spark, small_dir).count()
    )
    assert 0.7 < retention_rate < 0.97
    assert (
        max(
            n for _, n in collect_tuples(pieces_df.groupBy("sequence_id").sum("length"))
        )
        == 2048
    )
