import json
import os

from pyspark.sql import functions as F

from kessler.operators import elements
from kessler.plans import feeds, warehouse
from tests.oracle import duck


def test_omm_projection(spark, sf_mid):
    omm = feeds.omm_projection(spark, sf_mid)
    assert omm.columns[:4] == ["NORAD_CAT_ID", "OBJECT_NAME", "OBJECT_ID", "EPOCH"]
    rows = omm.collect()
    con = duck(sf_mid)
    want = dict(
        con.execute(
            "SELECT norad_cat_id, strftime(max(epoch) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') "
            "FROM gp_snapshots GROUP BY 1"
        ).fetchall()
    )
    assert {r["NORAD_CAT_ID"]: r["EPOCH"] for r in rows} == want


def test_orbit_feed(spark, sf_mid, scratch_dir):
    rows = feeds.export_orbit_feed(spark, sf_mid)
    latest = elements.latest_element_sets(warehouse.element_sets(spark, sf_mid))
    assert rows.count() == latest.where(F.col("mean_motion") > 0).count()
    r = rows.where(F.col("bstar") != 0).first()
    assert len(("%.4e" % r["bstar"]).split("e")[0].replace("-", "").replace(".", "")) == 5
    feeds.publish_orbit_feed(spark, sf_mid, scratch_dir)
    lines = []
    for root, _, files in os.walk(os.path.join(scratch_dir, "objects")):
        for f in files:
            if f.startswith("part-"):
                lines += [json.loads(x) for x in open(os.path.join(root, f)) if x.strip()]
    assert len(lines) == rows.count() and all(len(x) == 12 for x in lines)
    header_dir = os.path.join(scratch_dir, "header")
    (part,) = [f for f in os.listdir(header_dir) if f.startswith("part-")]
    doc = json.loads(open(os.path.join(header_dir, part)).read())
    assert doc["fields"][0] == "norad" and len(doc["closest_pairs"]) <= 12
    assert set(doc["counts"]) == {"in_orbit", "payloads", "debris", "rocket_bodies", "pairs_5km"}


def test_statistics_feed(spark, sf_mid):
    (row,) = feeds.export_statistics_feed(spark, sf_mid).collect()
    doc = json.loads(row["document"])
    for section in ["close_approaches", "reentries", "reentry_watch", "orbit_change_counts",
                    "largest_orbit_changes", "launches_by_year", "owners"]:
        assert section in doc
    years = [x["year"] for x in doc["launches_by_year"]]
    assert years == sorted(years)
    ranks = [x["rank"] for x in doc["close_approaches"]]
    assert ranks == sorted(ranks)
