"""Jobs that keep tables can be stopped, repeated and fed in any order without a different result."""

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from crossweave.plans import (
    incremental,
    incremental_sql,
    intake,
    linking_sql,
    resumable,
)
from crossweave.plans.plants import (
    CROSSWALK_COLUMNS,
    Plants,
    load_targets,
    plant_linker,
)
from crossweave.plans.resumable import CountryCrosswalk
from crossweave.scratch import run_concurrently
from crossweave.sources.stored import KeyedTable
from crossweave.sources.tables import ENTSO_CHANGES, table_path
from crossweave.streaming import feeds, feeds_sql
from crossweave.streaming.batches import StreamJob, read_stream
from crossweave.streaming.deliveries import watch_anchor_folder
from tests.brute_force import Expected
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.odd_tables import write_tables

FEEDS = ["entso_changes.parquet", "gppd_changes.parquet"]


@pytest.fixture
def arriving(odd_dir, tmp_path):
    """A data folder with a random half of each feed, and a call that delivers the rest."""
    folder = tmp_path / "tables"
    shutil.copytree(
        odd_dir,
        folder,
        ignore=lambda parent, _: (
            ["part-1.parquet"] if Path(parent).name in FEEDS else []
        ),
    )

    def deliver_rest():
        for feed in FEEDS:
            shutil.copy(f"{odd_dir}/{feed}/part-1.parquet", folder / feed)

    return str(folder), deliver_rest


def list_data_files(folder):
    return set(Path(folder).rglob("rows/*/*.parquet"))


def test_streams_that_stop_after_writing_a_batch_repeat_nothing(
    spark, arriving, tmp_path, monkeypatch
):
    folder, deliver_rest = arriving
    streams = {
        feeds.stream_link_arrivals: feeds_sql.ARRIVAL_LINKS,
        feeds.stream_crosswalk_upsert: incremental_sql.MERGED_CROSSWALK,
        feeds.stream_daily_unmatched: feeds_sql.DAILY_UNMATCHED,
        feeds.stream_pair_units_with_plants: feeds_sql.UNIT_PLANT_PAIRS,
        feeds.stream_canonicalize_names: None,
    }
    runs = [
        partial(job, spark, folder, str(tmp_path / job.__name__)) for job in streams
    ]
    run_batch = StreamJob._run_batch

    def stop_before_saving_progress(*arguments):
        run_batch(*arguments)
        raise OSError("stopped")

    def run_until_stopped(run):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run()

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "_run_batch", stop_before_saving_progress)
        run_concurrently(spark, *(partial(run_until_stopped, run) for run in runs))
    deliver_rest()
    for sql, result in zip(streams.values(), run_concurrently(spark, *runs)):
        assert_rows_equal(
            result,
            (
                collect_rows(run_sql(sql, folder))
                if sql
                else Expected(folder).stream_canonicalize_names()
            ),
        )


def test_anchor_files_are_linked_as_they_are_delivered(spark, tmp_path):
    plant = {
        "pos": 1,
        "gppd_plant_id": "G1",
        "plant_name": "Tarn",
        "country_long": "Oman",
        "plant_primary_fuel": "Gas",
    }
    linker = plant_linker(
        load_targets(spark, write_tables(tmp_path / "tables", gppd=[plant]))
    )
    header = "entso_unit_id,plant_name,country,unit_fuel,unit_name,unit_capacity,plant_capacity\n"
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()

    (inbox / "b.csv").write_text(f"{header}E1,TARN 2,Oman,Gas\nE1,Other,Oman,Gas\n")
    (inbox / "0.csv").write_text("")
    (inbox / "bad.csv").write_text("entso_unit_id\nE9\n")
    assert_rows_equal(
        watch_anchor_folder(spark, str(inbox), linker, output).catch_up(),
        [("b.csv", "E1", None, "G1")],
    )
    (inbox / "a.csv").write_text(f"{header}E1,Other,Oman,Gas\nE1,Tarn,Oman,Gas\n")
    both = watch_anchor_folder(spark, str(inbox), linker, output).catch_up()
    assert_rows_equal(both, [("b.csv", "E1", None, "G1"), ("a.csv", "E1", None, None)])

    (inbox / "c.csv").write_text("")
    assert (
        watch_anchor_folder(spark, str(inbox), linker, output).catch_up().count() == 2
    )
    statuses = {
        "a.csv": "usable",
        "b.csv": "usable",
        "bad.csv": "missing_columns",
        "c.csv": "empty",
        "0.csv": "empty",
    }
    assert_rows_equal(
        spark.read.parquet(f"{output}/files").select("file_name", "status"),
        statuses.items(),
    )


def test_one_run_may_cut_a_feed_into_several_batches(spark, odd_dir, tmp_path):
    changes = read_stream(
        spark, table_path(odd_dir, ENTSO_CHANGES), ENTSO_CHANGES, files_per_batch=1
    )
    job = feeds.build_arrival_links_job(
        changes, plant_linker(load_targets(spark, odd_dir)), str(tmp_path)
    )
    assert_matches_sql(job.catch_up(), feeds_sql.ARRIVAL_LINKS, odd_dir)
    assert len(list(tmp_path.glob("links/batch=*"))) == 2


def test_merging_a_feed_in_parts_and_again(spark, arriving, tmp_path):
    folder, deliver_rest = arriving
    output = str(tmp_path / "output")
    incremental.merge_unit_changes(spark, folder, output)
    deliver_rest()
    incremental.merge_unit_changes(spark, folder, output)
    files = list_data_files(f"{output}/units")

    assert_matches_sql(
        incremental.merge_unit_changes(spark, folder, output),
        incremental_sql.MERGED_UNITS,
        folder,
    )
    assert list_data_files(f"{output}/units") == files
    set_aside = (
        KeyedTable(spark, f"{output}/without_id", ["change_id"])
        .read()
        .select("change_id")
    )
    without_id = "SELECT DISTINCT change_id FROM entso_changes WHERE coalesce(entso_unit_id, '') = ''"
    assert_matches_sql(set_aside, without_id, folder)


def test_relinking_changed_units_in_parts_equals_a_full_run(spark, arriving, tmp_path):
    folder, deliver_rest = arriving
    output = str(tmp_path / "output")
    incremental.relink_changed_units(spark, folder, output)
    deliver_rest()
    incremental.relink_changed_units(spark, folder, output)
    files = list_data_files(output)

    assert_rows_equal(incremental.relink_changed_units(spark, folder, output), [])
    assert list_data_files(output) == files
    live = (
        KeyedTable(spark, f"{output}/crosswalk", ["entso_unit_id"])
        .read()
        .where("NOT is_delete")
    )
    assert_rows_equal(
        live.select(*CROSSWALK_COLUMNS, "change_id"),
        collect_rows(run_sql(incremental_sql.MERGED_CROSSWALK, folder)),
    )


def test_relinking_after_plant_changes_in_parts_equals_a_full_run(
    spark, arriving, tmp_path
):
    folder, deliver_rest = arriving
    output = str(tmp_path / "output")
    incremental.relink_after_plant_changes(spark, folder, output)
    deliver_rest()
    incremental.relink_after_plant_changes(spark, folder, output)
    files = list_data_files(output)

    expected = collect_rows(
        run_sql(incremental_sql.CROSSWALK_AFTER_PLANT_CHANGES, folder)
    )
    assert_rows_equal(
        incremental.relink_after_plant_changes(spark, folder, output),
        [(*row[:3], False) for row in expected],
    )
    assert list_data_files(output) == files


def write_competing_plant_changes(folder, *changes):
    """One unit, and a feed of changes, each a plant's id and whether it is deleted, to plants that all match it."""
    unit = {
        "pos": 1,
        "entso_unit_id": "E",
        "plant_name": "Tarn",
        "country": "Oman",
        "unit_fuel": "Gas",
    }
    plant = {"plant_name": "Tarn", "country_long": "Oman", "plant_primary_fuel": "Gas"}
    feed = [
        {
            **plant,
            "change_id": day,
            "changed_at": datetime(2024, 1, day),
            "gppd_plant_id": name,
            "is_delete": gone,
        }
        for day, (name, gone) in enumerate(changes, 1)
    ]
    return write_tables(folder, entso=[unit], gppd_changes=feed)


def test_a_new_plant_is_placed_by_its_deciding_change_however_the_feed_is_split(
    spark, tmp_path
):
    feed = [("A", False), ("B", False), ("A", False), ("B", True), ("B", False)]
    for delivered, linked, changed in [
        (2, "A", True),
        (3, "B", True),
        (4, "A", True),
        (5, "A", False),
    ]:
        folder = write_competing_plant_changes(
            tmp_path / f"tables{delivered}", *feed[:delivered]
        )
        links = incremental.relink_after_plant_changes(
            spark, folder, str(tmp_path / "output")
        )
        assert_rows_equal(links, [("E", None, linked, changed)])


def test_changed_links_are_still_reported_after_a_stop_between_the_two_updates(
    spark, tmp_path, monkeypatch
):
    folder = write_competing_plant_changes(tmp_path / "tables", ("A", False))
    output = str(tmp_path / "output")
    upsert = KeyedTable.upsert

    def stop_before_the_registry(table, rows):
        if table.path.endswith("gppd"):
            raise OSError("stopped")
        upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", stop_before_the_registry)
        incremental.relink_after_plant_changes(spark, folder, output)
    assert_rows_equal(
        incremental.relink_after_plant_changes(spark, folder, output),
        [("E", None, "A", True)],
    )


def test_a_restart_keeps_complete_countries_and_redoes_half_written_ones(
    spark, odd_dir, tmp_path, monkeypatch
):
    plants = Plants.load(spark, odd_dir)
    table = CountryCrosswalk(spark, str(tmp_path))
    table.fill(plants, steps=3, stop_after=1)
    complete = set(tmp_path.glob("links/*/*.parquet"))
    replace_partitions = resumable.replace_partitions

    def stop_halfway(rows, *where):
        replace_partitions(rows.limit(20), *where)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(resumable, "replace_partitions", stop_halfway)
        table.fill(plants, steps=1)
    assert table.read().count() == sum(
        pq.read_metadata(path).num_rows for path in complete
    )

    table.fill(plants, steps=2)
    assert complete < set(tmp_path.glob("links/*/*.parquet"))
    assert_matches_sql(table.read(), linking_sql.CROSSWALK_BY_COUNTRY, odd_dir)


def test_every_line_is_stored_or_quarantined_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        intake.quarantine_bad_lines(spark, odd_dir, str(tmp_path))
    lines = Expected(odd_dir).data_lines
    for name in ("entso", "platts", "gppd", "quarantine"):
        table = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        held = [
            [line["line_id"]]
            for line in lines
            if name == ("quarantine" if line["flaw"] else line["registry"])
        ]
        assert_rows_equal(table.select(table.columns[0]), held)
