import re

from pyspark.sql import functions as F

from kessler.operators import catalogue, elements, marts
from kessler.plans import incremental, warehouse
from kessler.sources.tables import read_table
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_merge_element_sets_equals_full_build_and_rerun_is_noop(spark, odd_dir, scratch_dir):
    gp = read_table(spark, odd_dir, "gp_snapshots")
    full = elements.build_element_sets(gp)
    _same(incremental.merge_element_sets(spark, odd_dir), full)
    path = scratch_dir + "/sets"
    cut = incremental.utc_timestamp_literal("2026-10-15 00:00:00")
    incremental.write_element_sets(elements.build_element_sets(gp.where(F.col("snapshot_at") < cut)), path)
    assert incremental.refresh_element_sets(spark, path, gp) > 0
    assert incremental.refresh_element_sets(spark, path, gp) == 0
    _same(incremental.read_element_sets(spark, path), full)


def test_upsert_latest_equals_full_build(spark, odd_dir):
    _same(incremental.upsert_catalogue_latest(spark, odd_dir), warehouse.catalogue_latest(spark, odd_dir))


def test_append_changes_equals_full_and_is_idempotent(spark, odd_dir, scratch_dir):
    _same(incremental.append_catalogue_changes(spark, odd_dir), warehouse.catalogue_changes(spark, odd_dir))
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    path = scratch_dir + "/changes"
    incremental._overwrite_partitions(
        catalogue.build_catalogue_changes(satcat, incremental.DEFAULT_SPLIT_DAY), path, "snapshot_date"
    )
    incremental.refresh_catalogue_changes(spark, path, satcat, catalogue.DEFAULT_TODAY)
    assert incremental.refresh_catalogue_changes(spark, path, satcat, catalogue.DEFAULT_TODAY) == 0


def test_append_changes_reads_new_days_only(spark, odd_dir, scratch_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    read_table(spark, odd_dir, "satcat_snapshots").write.partitionBy("snapshot_date").parquet(scratch_dir + "/in")
    satcat = spark.read.parquet(scratch_dir + "/in")
    stored = catalogue.build_catalogue_changes(satcat, incremental.DEFAULT_SPLIT_DAY)
    newest = stored.agg(F.max("snapshot_date")).first()[0]
    plan = catalogue.append_changes(stored.checkpoint(), satcat)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(rf"PartitionFilters: \[[^]]*snapshot_date#\d+ >= {newest}", plan)


def test_append_population_equals_full(spark, odd_dir, scratch_dir):
    _same(incremental.append_orbit_population(spark, odd_dir), warehouse.orbit_population(spark, odd_dir))
    satcat = read_table(spark, odd_dir, "satcat_snapshots")
    path = scratch_dir + "/pop"
    incremental._overwrite_partitions(marts.build_orbit_population(satcat, incremental.DEFAULT_SPLIT_DAY), path, "snapshot_date")
    assert incremental.refresh_orbit_population(spark, path, satcat, catalogue.DEFAULT_TODAY) > 0
    assert incremental.refresh_orbit_population(spark, path, satcat, catalogue.DEFAULT_TODAY) == 0


def test_split_late_keeps_every_row(spark, odd_dir):
    out = incremental.split_late_snapshots(spark, odd_dir)
    assert out.count() == read_table(spark, odd_dir, "gp_snapshots").count()
    h = incremental.utc_timestamp_literal(incremental.DEFAULT_HIGH_WATER)
    assert out.where(F.col("late") != (F.col("snapshot_at") <= h)).count() == 0
