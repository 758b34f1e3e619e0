"""Readers see the tables of one refresh, however far the next one came before it stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kessler.operators import catalogue, elements, marts
from kessler.plans import recovery, refresh
from kessler.sources.tables import read_table
from kessler.sources.versions import TableStore
from tests.oracle import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_stop_after_each_write(spark, odd_dir, scratch_dir):
    first, last = dt.date(2026, 10, 21), dt.date(2026, 11, 5)
    recovery.refresh_history(spark, scratch_dir, odd_dir, first)
    before = {n: _rows(refresh.Warehouse(spark, scratch_dir).read(n)) for n in recovery.HISTORY_TABLES}
    for writes in range(len(recovery.HISTORY_TABLES)):
        with pytest.raises(recovery.Stopped):
            recovery.refresh_history(spark, scratch_dir, odd_dir, last, stop_after=writes)
        readers = refresh.Warehouse(spark, scratch_dir)
        assert readers.state == str(first)
        assert {n: readers.read(n).count() for n in before} == {n: len(rows) for n, rows in before.items()}
    assert {n: _rows(readers.read(n)) for n in before} == before
    recovery.refresh_history(spark, scratch_dir, odd_dir, last)
    wh, cut = refresh.Warehouse(spark, scratch_dir), F.lit("2026-11-05T00:00:00Z").cast("timestamp")
    gp, satcat = (read_table(spark, odd_dir, n).where(F.col("snapshot_at") < cut) for n in ("gp_snapshots", "satcat_snapshots"))
    assert wh.state == str(last)
    assert _rows(wh.read("build_element_sets").select(*elements.COLUMNS)) == _rows(elements.build_element_sets(gp))
    changes = catalogue.build_catalogue_changes(satcat, last)
    assert _rows(wh.read("build_object_history")) == _rows(catalogue.build_object_history(changes))
    assert _rows(wh.read("build_orbit_population")) == _rows(marts.build_orbit_population(satcat, last))


def test_rehearsal_report(spark, sf_small):
    rows = recovery.stopped_refresh_recovery(spark, sf_small).collect()
    assert len(rows) == 24 and len({(r.refresh_at, r.table_name) for r in rows}) == 24
    days = sorted({r.refresh_at for r in rows})
    assert {(days.index(r.refresh_at), days.index(r.state_of)) for r in rows} == {(0, 0), (1, 1), (2, 1), (3, 3)}


def test_late_rows_are_put_aside_until_a_full_refresh(spark, odd_dir, scratch_dir):
    gp, satcat = (read_table(spark, odd_dir, n) for n in ("gp_snapshots", "satcat_snapshots"))
    late = F.col("snapshot_date") == F.lit(dt.date(2026, 10, 14))
    first_week = gp.where("snapshot_date < '2026-10-20'")
    refreshed = []
    for rows, full in ((first_week.where(~late), False), (gp, False), (gp, False), (gp, True)):
        wh = refresh.Warehouse(spark, scratch_dir)
        refresh.build_history_tables(wh, rows, satcat, dt.date(2026, 11, 5), full)
        wh.commit()
        refreshed.append(refresh.Warehouse(spark, scratch_dir).read("late_element_snapshots"))
    want = _rows(gp.where(late))
    assert [r.count() for r in refreshed] == [0, len(want), len(want), 0] and len(want) > 0
    assert _rows(refreshed[2]) == want


def test_parts_of_a_table(spark, scratch_dir):
    rows = lambda *r: spark.createDataFrame(list(r), "id long, day string, v string")
    store = TableStore(spark, scratch_dir)
    store.write("t", rows((1, "a", "x"), (2, "b", "y")), by="day")
    store.write("none", rows(), by="day")
    store.write("flat", rows((3, None, None)))
    assert not TableStore(spark, scratch_dir).exists("t")
    store.commit()
    store.replace_parts("t", rows((4, "b", "z"), (5, "c", "w")), by="day")
    store.replace_parts("none", rows((6, "a", "q")), by="day")
    readers = TableStore(spark, scratch_dir)
    assert _rows(readers.read("t")) == _rows(rows((1, "a", "x"), (2, "b", "y"))) and readers.read("none").count() == 0
    store.commit("later")
    readers = TableStore(spark, scratch_dir)
    assert readers.state == "later" and readers.stored_bytes("t") > 0
    assert _rows(readers.read("t")) == _rows(rows((1, "a", "x"), (4, "b", "z"), (5, "c", "w")))
    assert _rows(readers.read("none")) == _rows(rows((6, "a", "q"))) and _rows(readers.read("flat")) == _rows(rows((3, None, None)))
