import datetime as dt

from pyspark.sql import functions as F

from kessler.operators import catalogue, elements, marts
from kessler.plans import warehouse
from kessler.schemas import SATCAT_SNAPSHOTS
from tests.oracle import assert_same_rows, duck

ES = elements.ELEMENT_SETS_SQL


def test_latest_catalogue(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        assert_same_rows(warehouse.catalogue_latest(spark, d), duck(d), catalogue.LATEST_SQL)


def test_changes_and_history(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        con = duck(d)
        assert assert_same_rows(warehouse.catalogue_changes(spark, d), con, catalogue.changes_sql()) > 0
        assert_same_rows(warehouse.object_history(spark, d), con, catalogue.history_sql())
        assert_same_rows(
            warehouse.catalogue_as_of(spark, d), con, catalogue.as_of_sql(dt.date(2026, 10, 20))
        )


def test_history_laws(spark, odd_dir):
    h = warehouse.object_history(spark, odd_dir)
    cur = h.groupBy("norad_cat_id").agg(F.count_if("is_current").alias("c"))
    assert cur.where("c <> 1").count() == 0


def test_dimension_and_marts(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        con = duck(d)
        assert_same_rows(warehouse.object_dimension(spark, d), con, marts.dimension_sql(ES))
        assert_same_rows(warehouse.reentries(spark, d), con, marts.reentries_sql(ES))
        assert_same_rows(warehouse.reentry_watch(spark, d), con, marts.reentry_watch_sql(ES))
        assert_same_rows(warehouse.orbit_population(spark, d), con, marts.population_sql())
        assert_same_rows(warehouse.launches_by_year(spark, d), con, marts.launches_sql(ES))
        assert_same_rows(warehouse.owners_in_orbit(spark, d), con, marts.owners_sql(ES))
        assert_same_rows(warehouse.population_change(spark, d), con, marts.population_change_sql())


def _cat(norad, day, status, decay=None, name="SAT", hour=1):
    snap = dt.datetime(2026, 10, day, hour, 40, tzinfo=dt.timezone.utc)
    return (
        norad, name, "2020-001A", "PAY", status, "US", dt.date(2020, 1, 1), "AFETR", decay,
        95.0, 51.6, 420.0, 410.0, 1.5, None, "EA", "ORB", snap, snap.date(),
    )


def test_a_b_a_gives_three_versions_and_vanishing_is_no_change(spark):
    rows = [
        _cat(1, 7, "+"),
        _cat(1, 8, "-"),
        _cat(1, 9, "+"),
        _cat(1, 9, "-", hour=0),
        _cat(2, 7, "+"),
        _cat(2, 9, "+"),
        _cat(3, 7, "+", decay=None),
        _cat(3, 8, "+", decay=dt.date(2026, 10, 8)),
    ]
    df = spark.createDataFrame(rows, SATCAT_SNAPSHOTS)
    hist = catalogue.build_object_history(catalogue.build_catalogue_changes(df))
    by = {}
    for r in hist.collect():
        by.setdefault(r["norad_cat_id"], []).append(r)
    assert [v["ops_status_code"] for v in sorted(by[1], key=lambda r: r["version"])] == ["+", "-", "+"]
    assert len(by[2]) == 1 and by[2][0]["is_current"]
    assert len(by[3]) == 2
    pop = marts.build_orbit_population(df).where("snapshot_date = '2026-10-08'").collect()
    assert sum(r["objects"] for r in pop) == 1


def test_docked_complexes(spark):
    rows = [
        _cat(10, 7, "+"),
        _cat(11, 7, "+"),
        _cat(12, 7, "+"),
        _cat(13, 7, "+"),
    ]
    df = spark.createDataFrame(rows, SATCAT_SNAPSHOTS)
    # 11 docks to 10, 12 docks to 11 (a chain); 13 docks to an uncatalogued host 99.
    df = df.withColumn(
        "orbit_center",
        F.when(F.col("norad_cat_id") == 11, " 10 ")
        .when(F.col("norad_cat_id") == 12, "11")
        .when(F.col("norad_cat_id") == 13, "99\t")
        .otherwise("EA"),
    )
    from kessler.operators import graph

    comps = graph.connected_components(catalogue.docking_links(catalogue.build_catalogue_latest(df)))
    got = {r["node"]: (r["component"], r["component_size"]) for r in comps.collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 13: (13, 2), 99: (13, 2)}


def _union_find_complexes(latest_rows):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in latest_rows:
        centre = (r["orbit_center"] or "").strip()
        if centre.isdigit() and centre.isascii():
            a, b = find(r["norad_cat_id"]), find(int(centre))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_docked_complexes_match_union_find(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        latest = warehouse.catalogue_latest(spark, d).collect()
        want = _union_find_complexes(latest)
        got = {r["norad_cat_id"]: (r["complex_id"], r["complex_size"]) for r in warehouse.docked_complexes(spark, d).collect()}
        assert got == want
