import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import make_documents_with_ids, reference_connected_components
from tests.support import assert_same_rows, settings, collect_tuples
from vitalpanel.llm.common import workers
from vitalpanel.llm.common.arrays import IntMap, prefix_scan
from vitalpanel.llm.common.components import EDGE_SCHEMA, connected_components
from vitalpanel.llm.common.tables import (
    salted_join,
    select_documents_by_id,
    materialize,
)
from vitalpanel.sources.literals import create_literal_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("length", [0, 1, 2, 3, 8, 37])
def test_prefix_scan_preserves_element_order(length):
    letters = np.array([chr(ord("A") + n) for n in range(length)], object)
    assert list(prefix_scan(letters, np.add)) == [
        "".join(letters[: n + 1]) for n in range(length)
    ]


def test_int_map_returns_stored_values_and_default_for_missing_keys():
    keys = np.random.default_rng(0).choice(1 << 40, 20_000, replace=False)
    int_map = IntMap(10_000, missing=-1)
    int_map.put(keys[:10_000], np.arange(10_000))
    assert int_map.get(keys).tolist() == [*range(10_000), *[-1] * 10_000]


def test_text_blocks_split_long_texts_losslessly(monkeypatch):
    monkeypatch.setattr(workers, "BLOCK_BYTES", 16)
    texts = ["short", "", "some wörds  and\nlines " * 9, "x" * 50]
    reassembled = ["", "", "", ""]
    for block in workers.iter_text_blocks(text.encode() for text in texts):
        for row, offset, start, end in zip(
            block.rows, block.offsets, block.starts, block.ends
        ):
            assert offset == len(reassembled[row])
            reassembled[row] += "".join(map(chr, block.codes[start:end]))
    assert reassembled == texts


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "if(id < 4000, -1, id) AS key")
    key_counts_df = materialize(
        skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(skewed_df, key_counts_df, ["key"])
        partition_stats = collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("size"))
        )
    assert sum(total for _, _, total in partition_stats) == 4000 * 4000 + 4000
    assert max(count for _, count, _ in partition_stats) < 2000


def test_connected_components_handles_chain_and_hub_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 1500), 1500)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[-1], node) for node in nodes[100:]),
        (7, 7),
    ]
    one_file_per_task_conf = {
        **NO_COALESCE_CONF,
        "spark.sql.files.minPartitionNum": "64",
    }
    with settings(spark, one_file_per_task_conf):
        actual = collect_tuples(
            connected_components(
                create_literal_df(spark, edges, EDGE_SCHEMA), links_per_task=10
            )
        )
    expected = reference_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_select_documents_by_id_deduplicates_ids_and_keeps_null_ids(spark):
    docs = make_documents_with_ids(
        spark, [(1, "b"), (1, "a"), (1, "a"), (2, "x"), (None, "y"), (None, "y")]
    )
    selected_df = select_documents_by_id(
        docs, make_documents_with_ids(spark, [(1, None), (1, None), (None, None)])
    )
    assert_same_rows(collect_tuples(selected_df), [(1, "a"), (None, "y"), (None, "y")])
