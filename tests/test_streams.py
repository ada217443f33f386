"""Each stream over several batches in arbitrary order, with a stop in the middle of one."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    get_final_plan,
    collect_tuples,
)
from vitalpanel.epidemic import revisions
from vitalpanel.operators import skew
from vitalpanel.sources.incremental import hash_bucket
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL, REVISIONS, VACCINATIONS
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.tables import VersionedFolder
from vitalpanel.streaming import daily_reports, revision_feed, sql, yearly_panel

STREAMS = [
    (daily_reports.stream_global_daily, [DEATHS], "totals"),
    (daily_reports.stream_running_doses, [VACCINATIONS], "totals"),
    (daily_reports.stream_panel_join, [DEATHS, VACCINATIONS], "pairs"),
    (revision_feed.stream_latest_revisions, [REVISIONS], "latest"),
    (revision_feed.stream_revision_delays, [REVISIONS], "weeks"),
    (yearly_panel.stream_clean_panel, [LIFE_PANEL], "cleaned"),
]


@pytest.mark.parametrize(("stream", "sources", "table"), STREAMS)
def test_a_stream_neither_loses_nor_repeats_rows(
    spark, awkward, data_dir, output_dir, stop_at_commit, stream, sources, table
):
    def deliver(part: int) -> None:
        for source in sources:
            add_parquet_file(data_dir, source, awkward[source.name][part::3])

    def run():
        return stream(spark, data_dir, output_dir, files_per_batch=1)

    deliver(0)
    deliver(1)
    with stop_at_commit(table, after=1):
        run()
    # Now the table takes the batch but Spark does not learn of it, and will replay it.
    with stop_at_commit(table, committed=True):
        run()
    deliver(2)
    assert_matches_sql(run(), getattr(sql, stream.__name__.upper()), data_dir)


def test_revisions_without_a_key_are_quarantined_once(spark, awkward_dir, output_dir):
    for _ in range(2):
        revision_feed.stream_latest_revisions(spark, awkward_dir, output_dir)
    quarantine = spark.read.parquet(f"{output_dir}/latest_revisions/quarantine")
    keyless = "FROM covid_revisions WHERE location IS NULL OR date IS NULL"
    assert_matches_sql(quarantine, keyless, awkward_dir)


def test_each_landed_export_is_loaded_once(spark, tmp_path, output_dir, stop_at_commit):
    landing = tmp_path / "landing"
    landing.mkdir()
    ingest = partial(
        yearly_panel.stream_csv_ingest, spark, "", output_dir, csv_dir=str(landing)
    )
    # The broken lines are made up for the test.
    (landing / "a.csv").write_text("1,A,2020,,,,,\n1,A,2020,,,,,\nbroken a\n")
    with stop_at_commit("quarantine"):
        ingest()
    (landing / "b.csv").write_text("2,B,2020,,,,,\nbroken b\n")
    for _ in range(2):
        rows = ingest()
        assert sorted(collect_tuples(rows, "row_id", "country")) == [
            (1, "A"),
            (1, "A"),
            (2, "B"),
        ]
    parts = VersionedFolder(spark, f"{output_dir}/csv_ingest/quarantine").newest_first()
    quarantine = spark.read.parquet(*(part.path for part in parts))
    assert sorted(collect_tuples(quarantine, "line")) == [("broken a",), ("broken b",)]


def test_a_late_report_rewrites_only_its_own_and_later_days(spark):
    first, late, last = (date(2021, 1, day) for day in (1, 2, 3))
    days = "location string, date date, daily_doses bigint"
    stored = [("A", first, 1, 1), ("A", last, 10, 11), ("B", last, 5, 5)]
    corrected = daily_reports.recompute_running_totals(
        create_literal_df(spark, stored, f"{days}, running_doses bigint"),
        create_literal_df(spark, [("A", late, 100)], days),
    )
    assert sorted(collect_tuples(corrected)) == [
        ("A", late, 100, 101),
        ("A", last, 10, 111),
    ]


def test_more_doses_make_more_tasks_that_each_write_one_slice(
    spark, monkeypatch, data_dir, output_dir
):
    def reports(day: int) -> list[dict]:
        common = {
            "continent": "North",
            "date": date(2021, 1, day),
            "new_vaccinations": str(day),
        }
        return [common | {"location": f"L{number}"} for number in range(1000)]

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    large = [row for day in range(2, 12) for row in reports(day)] + reports(5)[:1] * 500
    # The second batch is small, but corrects every stored row.
    for batch in (large, reports(1)):
        add_parquet_file(data_dir, VACCINATIONS, batch)
        totals = daily_reports.stream_running_doses(spark, data_dir, output_dir)
        part = VersionedFolder(spark, f"{output_dir}/running_doses/totals").newest()
        sizes = [
            pq.read_metadata(path).num_rows
            for path in Path(part.path).glob("*/*.parquet")
        ]
        assert len(sizes) == 64 and max(sizes) < 2 * 200
    assert_matches_sql(totals, sql.STREAM_RUNNING_DOSES, data_dir)


def corrupt_other_slices(table: str, but: set[int]) -> dict[Path, bytes]:
    """Make all other slices of a table unreadable, and return what their files held."""
    spared = {f"slice={number}" for number in but}
    files = [
        path
        for path in Path(table).glob("*/*/*.parquet")
        if path.parent.name not in spared
    ]
    contents = {path: path.read_bytes() for path in files}
    assert len(contents) > 10
    for path in files:
        path.write_bytes(b"deliberately corrupted for the test")
    return contents


def test_a_batch_of_two_far_apart_dates_reads_only_those(spark, data_dir, output_dir):
    days = [date(2021, month, 1) for month in range(1, 13)]
    rows = [{"continent": "North", "location": "A", "date": day} for day in days]
    for source in (DEATHS, VACCINATIONS, VACCINATIONS):
        add_parquet_file(data_dir, source, rows)
    run = partial(
        daily_reports.stream_panel_join, spark, data_dir, output_dir, files_per_batch=1
    )
    assert run().count() == 24
    touched = {(day - date(1970, 1, 1)).days for day in (days[0], days[-1])}
    corrupt_other_slices(f"{output_dir}/panel_join/reports", but=touched)
    add_parquet_file(data_dir, DEATHS, [rows[0], rows[-1]])
    assert run().count() == 28


@pytest.mark.parametrize(
    ("stream", "source", "entity", "table"),
    [
        (
            daily_reports.stream_running_doses,
            VACCINATIONS,
            "location",
            "running_doses/totals",
        ),
        (yearly_panel.stream_clean_panel, LIFE_PANEL, "country", "clean_panel/cleaned"),
    ],
)
def test_a_batch_of_one_country_reads_only_its_slice(
    spark, monkeypatch, awkward, data_dir, output_dir, stream, source, entity, table
):
    late = [row for row in awkward[source.name] if row[entity] == "Albania"][:5]
    early = [row for row in awkward[source.name] if row not in late]
    for rows in (early[::2], early[1::2]):
        add_parquet_file(data_dir, source, rows)
    stream(spark, data_dir, output_dir, files_per_batch=1)
    albania = create_literal_df(spark, [("Albania",)], "name string")
    (own_slice,) = albania.select(hash_bucket("name")).first()
    contents = corrupt_other_slices(f"{output_dir}/{table}", but={own_slice})
    add_parquet_file(data_dir, source, late)
    stream(spark, data_dir, output_dir)
    for path, content in contents.items():
        path.write_bytes(content)
    statement = getattr(sql, stream.__name__.upper())
    assert_matches_sql(stream(spark, data_dir, output_dir), statement, data_dir)


def test_redelivered_revisions_are_thinned_before_any_shuffle(spark, awkward_dir):
    plan = get_final_plan(
        revisions.get_latest_revised_metrics(REVISIONS.read(spark, awkward_dir))
    )
    assert "MapInArrow" in plan.rpartition("Exchange")[2]


def test_the_state_of_a_stream_is_on_disk_in_any_session(
    spark, awkward_dir, output_dir
):
    revision_feed.stream_revision_delays(spark.newSession(), awkward_dir, output_dir)
    (first_batch,) = Path(output_dir).glob("*/checkpoints/weeks/offsets/0")
    assert "RocksDBStateStoreProvider" in first_batch.read_text()
