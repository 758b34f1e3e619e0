import datetime as dt
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kessler.operators import catalogue, elements, marts
from kessler.schemas import GP_SNAPSHOTS, SATCAT_SNAPSHOTS
from kessler.sources.tables import read_table
from kessler.sources.versions import TableStore
from kessler.streaming import jobs
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def _split(src_dir, name, dest, parts, order_by, shuffle=False, seed=3):
    """Write the table as ``parts`` files split on ``order_by`` ranges; returns the file list."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    t = t.sort_by(order_by)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if shuffle:
        random.Random(seed).shuffle(chunks)
    os.makedirs(dest, exist_ok=True)
    return [(os.path.join(dest, f"part-{i:03d}.parquet"), c) for i, c in enumerate(chunks)]


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def test_element_set_stream_restart_any_order(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "gp_snapshots", scratch_dir + "/in", 5, "snapshot_at", shuffle=True)
    _land(files[:2])
    table, ck = scratch_dir + "/table", scratch_dir + "/ck"
    jobs.run_element_sets_stream(spark, scratch_dir + "/in", table, ck, max_files=1)
    _land(files[2:])
    jobs.run_element_sets_stream(spark, scratch_dir + "/in", table, ck, max_files=2)
    # Re-running with nothing new changes nothing.
    jobs.run_element_sets_stream(spark, scratch_dir + "/in", table, ck)
    full = elements.build_element_sets(read_table(spark, odd_dir, "gp_snapshots"))
    _same(spark.read.parquet(table).select(*elements.COLUMNS), full)


def test_catalogue_latest_stream(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", scratch_dir + "/in", 4, "snapshot_at", shuffle=True)
    _land(files[:1])
    table, ck = scratch_dir + "/table", scratch_dir + "/ck"
    jobs.run_catalogue_latest_stream(spark, scratch_dir + "/in", table, ck)
    _land(files[1:])
    jobs.run_catalogue_latest_stream(spark, scratch_dir + "/in", table, ck, max_files=1)
    full = catalogue.build_catalogue_latest(read_table(spark, odd_dir, "satcat_snapshots"))
    _same(jobs.read_current(spark, table).select(*catalogue.LATEST_COLUMNS), full)


def test_catalogue_changes_stream_days_out_of_order(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", scratch_dir + "/in", 6, "snapshot_at", shuffle=True, seed=5)
    _land(files[:3])
    ck = scratch_dir + "/ck"
    jobs.run_catalogue_changes_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    _land(files[3:])
    jobs.run_catalogue_changes_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    newest_day = satcat.agg(F.max("snapshot_at")).first()[0].date()
    _same(
        TableStore(spark, scratch_dir).read("changes").select(*catalogue.CHANGE_COLUMNS),
        catalogue.build_catalogue_changes(satcat, newest_day),
    )


def test_daily_population_stream_in_day_order(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", scratch_dir + "/in", 5, "snapshot_at")
    _land(files[:2])
    table, ck = scratch_dir + "/table", scratch_dir + "/ck"
    jobs.run_daily_population_stream(spark, scratch_dir + "/in", table, ck, max_files=1)
    _land(files[2:])
    jobs.run_daily_population_stream(spark, scratch_dir + "/in", table, ck, max_files=1)
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    newest_day = satcat.agg(F.max("snapshot_at")).first()[0].date()
    got = TableStore(spark, table).read("population").select("snapshot_date", "object_type", "orbit_regime", "objects")
    _same(got, marts.build_orbit_population(satcat, newest_day))


def test_manoeuvre_alert_stream_equals_batch(spark, sf_mid, scratch_dir):
    files = _split(sf_mid, "gp_snapshots", scratch_dir + "/in", 4, "epoch", shuffle=True, seed=11)
    _land(files[:2])
    ck = scratch_dir + "/ck"
    jobs.run_manoeuvre_alert_stream(spark, scratch_dir + "/in", scratch_dir, ck)
    _land(files[2:])
    jobs.run_manoeuvre_alert_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    want = elements.detect_manoeuvres(elements.build_element_sets(read_table(spark, sf_mid, "gp_snapshots")))
    _same(jobs.read_current(spark, scratch_dir + "/alerts").select(*elements.MANOEUVRE_COLUMNS), want)


def test_late_set_that_splits_a_pair_retracts_its_alert(spark, sf_small, scratch_dir):
    # Made-up sets of one object: its orbit is raised between day 0 and day 2, and the set of day 1 lands late.
    row = read_table(spark, sf_small, "gp_snapshots").where("mean_motion > 10").first()
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

    def sets(*days_and_motions):
        made = [
            row.asDict() | {"epoch": start + dt.timedelta(days=d), "snapshot_at": start + dt.timedelta(days=d, hours=1), "mean_motion": m}
            for d, m in days_and_motions
        ]
        spark.createDataFrame(made, GP_SNAPSHOTS).coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
        jobs.run_manoeuvre_alert_stream(spark, scratch_dir + "/in", scratch_dir, scratch_dir + "/ck")
        log = spark.read.parquet(scratch_dir + "/alert_log").collect()
        return sorted((r["batch_id"], r["action"], (r["prev_epoch"].day, r["epoch"].day)) for r in log)

    first = [(0, "alert", (1, 3))]
    assert sets((0, 15.0), (2, 14.9)) == first
    assert sets((1, 14.9)) == first + [(1, "alert", (1, 2)), (1, "retract", (1, 3))]
    assert [r["epoch"].day for r in jobs.read_current(spark, scratch_dir + "/alerts").collect()] == [2]


def test_stop_while_a_table_is_replaced_loses_nothing(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", scratch_dir + "/in", 4, "snapshot_at")
    table, ck = scratch_dir + "/table", scratch_dir + "/ck"
    _land(files[:2])
    jobs.run_catalogue_latest_stream(spark, scratch_dir + "/in", table, ck)
    before = jobs.read_current(spark, table).collect()
    # What a stopped write leaves: a folder without the mark of a finished one.
    spark.range(3).write.parquet(table + "/version-2")
    os.remove(table + "/version-2/_SUCCESS")
    assert jobs.read_current(spark, table).collect() == before
    _land(files[2:])
    jobs.run_catalogue_latest_stream(spark, scratch_dir + "/in", table, ck, max_files=1)
    full = catalogue.build_catalogue_latest(read_table(spark, odd_dir, "satcat_snapshots"))
    _same(jobs.read_current(spark, table).select(*catalogue.LATEST_COLUMNS), full)


def test_catalogue_changes_stream_in_day_order(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", scratch_dir + "/in", 6, "snapshot_at")
    _land(files[:2])
    ck = scratch_dir + "/ck"
    jobs.run_catalogue_changes_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    _land(files[2:])
    jobs.run_catalogue_changes_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    newest_day = satcat.agg(F.max("snapshot_at")).first()[0].date()
    _same(
        TableStore(spark, scratch_dir).read("changes").select(*catalogue.CHANGE_COLUMNS),
        catalogue.build_catalogue_changes(satcat, newest_day),
    )


def test_manoeuvre_alert_stream_with_late_sets_in_odd_rows(spark, odd_dir, scratch_dir):
    # Epoch-ordered halves landed in reverse, so later sets arrive first and
    # earlier ones split existing pairs.
    files = _split(odd_dir, "gp_snapshots", scratch_dir + "/in", 3, "epoch")
    _land(files[2:])
    ck = scratch_dir + "/ck"
    jobs.run_manoeuvre_alert_stream(spark, scratch_dir + "/in", scratch_dir, ck)
    _land(files[:2])
    jobs.run_manoeuvre_alert_stream(spark, scratch_dir + "/in", scratch_dir, ck, max_files=1)
    want = elements.detect_manoeuvres(elements.build_element_sets(read_table(spark, odd_dir, "gp_snapshots")))
    _same(jobs.read_current(spark, scratch_dir + "/alerts").select(*elements.MANOEUVRE_COLUMNS), want)


def test_late_day_takes_back_the_change_after_it(spark, sf_small, scratch_dir):
    # Made-up catalogue rows of one object: its status turns on day 3, and day 2, which lands late, has the new status already.
    row = read_table(spark, sf_small, "satcat_snapshots").first()
    start = dt.datetime(2026, 10, 1, 2, tzinfo=dt.timezone.utc)

    def log_days(*days_and_status):
        made = [
            row.asDict() | {"snapshot_at": start + dt.timedelta(days=d), "snapshot_date": (start + dt.timedelta(days=d)).date(), "ops_status_code": s}
            for d, s in days_and_status
        ]
        spark.createDataFrame(made, SATCAT_SNAPSHOTS).coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
        jobs.run_catalogue_changes_stream(spark, scratch_dir + "/in", scratch_dir, scratch_dir + "/ck")
        return sorted((r.snapshot_date.day, r.ops_status_code) for r in TableStore(spark, scratch_dir).read("changes").collect())

    assert log_days((0, "+"), (2, "-"), (4, "-")) == [(1, "+"), (3, "-")]
    assert log_days((1, "-")) == [(1, "+"), (2, "-")]
    assert TableStore(spark, scratch_dir).read("days").count() == 4
