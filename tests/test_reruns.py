"""Ingest, refresh and streams give the same tables when run again, stopped halfway, or fed late."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kessler.operators import catalogue, marts
from kessler.plans import refresh, warehouse
from kessler.sources.tables import read_table
from kessler.sources.versions import TableStore
from kessler.streaming import jobs
from tests.oracle import spark_rows
from tests.test_streaming import _land, _split

DOWNLOADS = "payload_id long, source string, name string, url string, fetched_at timestamp, status int, content binary"
AT = dt.datetime(2026, 11, 5, 1, tzinfo=dt.timezone.utc)


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_population_of_a_day_that_lands_late(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "satcat_snapshots", f"{scratch_dir}/in", 5, "snapshot_at", shuffle=True, seed=2)
    table, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    for part in (files[:3], files[3:]):
        _land(part)
        jobs.run_daily_population_stream(spark, f"{scratch_dir}/in", table, ck, max_files=1)
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    newest = satcat.agg(F.max("snapshot_at")).first()[0].date()
    _same(TableStore(spark, table).read("population").select("snapshot_date", "object_type", "orbit_regime", "objects"), marts.build_orbit_population(satcat, newest))


@pytest.mark.parametrize("stop_at", ["days", "changes", "commit"])
def test_change_log_after_a_stop_between_writes(spark, odd_dir, scratch_dir, monkeypatch, stop_at):
    files = _split(odd_dir, "satcat_snapshots", f"{scratch_dir}/in", 4, "snapshot_at")
    _land(files[:1])
    run = lambda: jobs.run_catalogue_changes_stream(spark, f"{scratch_dir}/in", scratch_dir, f"{scratch_dir}/ck", max_files=1)
    run()
    _land(files[1:])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    def write_until_stop(self, name, *args, **kwargs):
        write(self, name, *args, **kwargs)
        if name == stop_at:
            stop()

    write = TableStore.replace_parts
    with monkeypatch.context() as m:
        m.setattr(TableStore, "replace_parts", write_until_stop)
        if stop_at == "commit":
            m.setattr(TableStore, "commit", stop)
        before = TableStore(spark, scratch_dir).read("days").count()
        with pytest.raises(Exception, match="stopped"):
            run()
        assert TableStore(spark, scratch_dir).read("days").count() == before
    run()
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    newest = satcat.agg(F.max("snapshot_at")).first()[0].date()
    _same(TableStore(spark, scratch_dir).read("changes").select(*catalogue.CHANGE_COLUMNS), catalogue.build_catalogue_changes(satcat, newest))


@pytest.mark.parametrize("job, scans", [(warehouse.reentries, 0), (warehouse.owners_in_orbit, 0), (warehouse.object_dimension, 1)])
def test_catalogue_tables_do_not_read_element_sets(spark, sf_small, job, scans):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "mean_motion" in line for line in plan) == scans


def test_late_day_is_taken_in_by_a_full_refresh(spark, sf_small):
    rows = {r.table_name: r for r in refresh.full_refresh(spark, sf_small).collect()}
    assert len(rows) == 4
    assert all(r.rows_after == r.rows_before + r.keys_added - r.keys_removed for r in rows.values())
    assert rows["build_orbit_population"].keys_added > 0
    assert rows["build_element_sets"].rows_after == warehouse.element_sets(spark, sf_small).count()
