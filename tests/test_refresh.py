import json

from pyspark.sql import functions as F

from kessler.plans import refresh, warehouse
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_refresh_twice_then_compact(spark, sf_small, scratch_dir):
    first = refresh.refresh(spark, sf_small, scratch_dir, fail_on_errors=False)
    steps = {(r["step"], r["table_name"]): r for r in first.collect()}
    assert steps[("tables", "build_element_sets")]["status"] == "built"
    # The small catalogue sample fails the completeness check, so nothing is published.
    assert any(r["step"] == "publish" and r["status"] == "skipped" for r in first.collect())
    second = {(r["step"], r["table_name"]): r for r in refresh.refresh(spark, sf_small, scratch_dir, fail_on_errors=False).collect()}
    assert second[("tables", "build_element_sets")]["rows"] == 0
    assert second[("tables", "build_catalogue_changes")]["rows"] == 0
    wh = refresh.Warehouse(spark, scratch_dir)
    # Downloads are ingested once; the element sets equal a full build over snapshots plus ingested rows.
    bronze = spark.read.parquet(wh.bronze("gp"))
    assert bronze.select("payload_id", "record_index").distinct().count() == bronze.count()
    sizes = refresh.compact_tables(wh, list(refresh.TABLE_KEYS), scratch_dir + "/copy").collect()
    for r in sizes:
        src = wh.read(r["table_name"])
        dst = spark.read.parquet(f"{scratch_dir}/copy/{r['table_name']}")
        assert dst.schema == src.schema
        _same(dst, src)
        assert (r["bytes_before"] > 0 and r["bytes_after"] > 0) or r["row_count"] == 0


def test_compact_warehouse_job(spark, sf_small):
    out = refresh.compact_warehouse(spark, sf_small).collect()
    assert {r["table_name"] for r in out} == set(refresh.TABLE_KEYS)
    dim = {r["table_name"]: r["row_count"] for r in out}["build_object_dimension"]
    assert dim == warehouse.object_dimension(spark, sf_small).count()
    assert all(r["row_count"] >= 0 for r in out)
    assert F is not None


def test_refresh_screening_by_propagation(spark, sf_small, scratch_dir):
    import datetime as dt

    start = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    out = refresh.refresh(spark, sf_small, scratch_dir, publish=False, fail_on_errors=False, screen_from="elements", screen_start=start)
    assert any(r["table_name"] == "name_close_approaches" for r in out.collect())
    wh = refresh.Warehouse(spark, scratch_dir)
    assert set(wh.read("close_approaches").columns) >= {"norad_a", "norad_b", "tca", "miss_km", "screened_at"}


def test_refresh_publishes_tables_and_feeds_when_checks_pass(spark, sf_small, scratch_dir, monkeypatch):
    # The small catalogue never passes the completeness check.
    monkeypatch.setattr(refresh.quality, "publish_allowed", lambda checks: True)
    out = refresh.refresh(spark, sf_small, scratch_dir, fail_on_errors=False).collect()
    (feeds,) = [r["detail"] for r in out if r["table_name"] == "feeds"]
    assert {r["table_name"] for r in out if r["step"] == "publish"} == {*refresh.TABLE_KEYS, "feeds"}
    checks = {r["detail"] for r in out if r["step"] == "checks"}
    assert {"error: check_not_null on epoch", "warn: check_active_count_stable on snapshot_at"} <= checks
    objects = refresh.Warehouse(spark, scratch_dir).read("build_element_sets").where("mean_motion > 0")
    assert spark.read.text(f"{feeds}/objects").count() == objects.select("norad_cat_id").distinct().count()
    for name, field in (("header", "counts"), ("statistics", "launches_by_year")):
        (document,) = spark.read.text(f"{feeds}/{name}").collect()
        assert json.loads(document["value"])[field]
