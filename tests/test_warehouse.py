"""Stored tables survive missing success markers and stops at any step (all rows made up here)."""

import os

import pytest

from feeds import envelope, feed, row, standing
from touchline import schemas
from touchline.plans import ingest
from touchline.plans.refresh import refresh
from touchline.sources.warehouse import Warehouse, stored_schema


def _table(*rows, name="Test League", season="2024"):
    return {**envelope(name, season), "standings": [{"type": "TOTAL", "table": list(rows)}]}


def _points(warehouse):
    return sorted((r.competition or "", r.season, r.team, r.points) for r in warehouse.raw("raw_standings").collect())


def _stored(spark, *rows):
    """Stored standings rows (id, competition, season, team, points), as another system left them."""
    values = [(i, c, s, t, 1, 1, 1, 0, 0, 1, 0, 1, points, None) for i, c, s, t, points in rows]
    return {"raw_standings": spark.createDataFrame(values, schemas.RAW_STANDINGS)}


@pytest.fixture()
def no_success_markers(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_tables_outlive_a_refresh_without_success_markers(spark, scratch, no_success_markers):
    root = os.path.join(scratch, "wh")
    Warehouse(spark, root).create_tables(_stored(spark, (1, "Coast League", "2024/25", "Norvik", 3)))
    Warehouse(spark, root).create_tables()
    refresh(spark, feed(spark, []), Warehouse(spark, root), fail_on_violation=False)
    assert _points(Warehouse(spark, root)) == [("Coast League", "2024/25", "Norvik", 3)]


def test_folder_with_data_of_unknown_origin_is_refused(spark, scratch):
    os.makedirs(os.path.join(scratch, "raw_matches", "season=2024"))
    with pytest.raises(FileExistsError):
        Warehouse(spark, scratch).create_tables()


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_stop_during_an_upsert_leaves_the_old_table(spark, scratch, monkeypatch, step):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    warehouse.create_tables(_stored(spark, (1, "Test League", "2024", "Tolm", 0), (2, "Test League", "2024", "Ulvik", 0)))
    before = _points(warehouse)
    landed = feed(spark, [row(1, "standings", _table(standing("Tolm", 1, 1, 1, 0, 0, 2, 0, 3)), "2024-09-08T00:00:00")])
    real = getattr(Warehouse, step)

    def stop(self, *args, **options):
        if step == "_write":
            real(self, *args, **options)  # the new rows are there, but nothing names them
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, step, stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.load_standings(landed, warehouse)
    assert _points(Warehouse(spark, warehouse.root)) == before
    assert len(warehouse.unused("raw_standings")) == 1
    ingest.load_standings(landed, Warehouse(spark, warehouse.root))
    assert _points(warehouse) == [("Test League", "2024", "Tolm", 3), ("Test League", "2024", "Ulvik", 0)]


def test_second_writer_fails(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    since = warehouse._version("raw_matches")
    warehouse._publish("raw_matches", [], since)
    with pytest.raises(RuntimeError):
        warehouse._publish("raw_matches", [], since)


def test_many_appends_share_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr("touchline.sources.warehouse.SEASON_LOADS", 2)
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    for i in range(5):
        match = (i, i, "L", "2024", 1, "TIMED", "A", "B", None, None, None, None, None, None)
        warehouse.append("raw_matches", spark.createDataFrame([match], stored_schema("raw_matches")))
    assert sorted(r.match_id for r in warehouse.raw("raw_matches").collect()) == [0, 1, 2, 3, 4]
    assert len(warehouse._folders("raw_matches")) <= 2


def test_rows_without_a_competition_end_up_alike_in_one_load_or_two(spark, scratch):
    tables = [_table(standing("Ulvik", 1, 1, 1, 0, 0, 2, 0, points), name=None) for points in (1, 4)]
    early = row(1, "standings", tables[0], "2024-09-01T00:00:00")
    late = row(2, "standings", tables[1], "2024-09-08T00:00:00")
    found = []
    for name, loads in {"one": [[early, late]], "two": [[early], [late]], "late file": [[late], [early]]}.items():
        warehouse = Warehouse(spark, os.path.join(scratch, name))
        # A row of another system has no known origin, and NULL doesn't match it.
        warehouse.create_tables(_stored(spark, (9, None, "2024", "Ulvik", 0)))
        for landed in loads:
            ingest.load_standings(feed(spark, landed), warehouse)
        found.append(_points(warehouse))
    assert found == [[("", "2024", "Ulvik", 0), ("", "2024", "Ulvik", 4)]] * 3


def test_key_stored_twice_is_upserted_to_one_row(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables(_stored(spark, (1, "Test League", "2024", "Tolm", 0), (2, "Test League", "2024", "Tolm", 1)))
    landed = feed(spark, [row(1, "standings", _table(standing("Tolm", 1, 2, 2, 0, 0, 2, 0, 6)), "2024-09-08T00:00:00")])
    report = ingest.load_standings(landed, warehouse)
    assert (report.inserted, report.updated) == (0, 1)
    assert _points(warehouse) == [("Test League", "2024", "Tolm", 6)]
