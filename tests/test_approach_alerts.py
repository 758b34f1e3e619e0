"""Approach alerts from a stream: the same in any order, and every change told once."""

import datetime as dt

from kessler.schemas import SCREENING_HISTORY
from kessler.sources.versions import TableStore
from kessler.streaming import approaches
from tests.oracle import assert_same_rows, duck
from tests.test_streaming import _land, _split


def test_whole_table_matches_statement(spark, sf_mid):
    assert assert_same_rows(approaches.stream_approach_alerts(spark, sf_mid), duck(sf_mid), approaches.APPROACH_ALERTS_SQL) > 0


def test_any_order_and_restart(spark, odd_dir, scratch_dir):
    files = _split(odd_dir, "screening_history", scratch_dir + "/in", 4, "tca", shuffle=True)
    for part in (files[:2], files[2:]):
        _land(part)
        approaches.run_approach_alert_stream(spark, scratch_dir + "/in", scratch_dir, scratch_dir + "/ck", max_files=1)
    assert_same_rows(approaches.read_alerts(spark, scratch_dir), duck(odd_dir), approaches.APPROACH_ALERTS_SQL)


def test_events(spark, scratch_dir):
    # Made-up predictions: (object, run hour, minutes of closest approach after 20:00, miss in km).
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

    def events(*predictions):
        rows = [
            (1, other, start + dt.timedelta(hours=run), start + dt.timedelta(hours=20, minutes=minutes), miss, 9.0)
            for other, run, minutes, miss in predictions
        ]
        spark.createDataFrame(rows, SCREENING_HISTORY).coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
        approaches.run_approach_alert_stream(spark, scratch_dir + "/in", scratch_dir, scratch_dir + "/ck")
        log = TableStore(spark, scratch_dir).read("events")
        return sorted((r.batch_id, r.norad_b, r.alerted_at.hour, r.event) for r in log.collect())

    told = [(0, 2, 0, "raised"), (0, 3, 0, "raised and cleared"), (0, 3, 6, "raised")]
    assert events((2, 0, 0, 0.5), (3, 0, 0, 0.4), (3, 6, 15, 0.3), (2, 6, 0, 0.6)) == told
    # A run that no longer predicts object 2, and a late row between the encounters with object 3.
    told += [(1, 2, 0, "cleared"), (1, 3, 0, "reopened"), (1, 3, 6, "merged")]
    assert events((3, 12, 15, 0.2), (3, 6, 7, 2.0)) == told
    # The same rows again tell nothing; a closer look at object 2 opens its alert again.
    assert events((3, 12, 15, 0.2)) == told
    assert events((2, 18, 0, 0.1), (3, 18, 15, 0.2)) == told + [(3, 2, 0, "reopened")]
