import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kessler.functions.time import utc_date
from kessler.operators.sequence import with_previous
from kessler.plans import warehouse


def test_previous_row_equals_plain_lag_with_a_hot_key(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Object 1 holds most rows, spread over 40 days with gaps; others are sparse.
    for i in range(3000):
        rows.append((1, t0 + dt.timedelta(minutes=rng.randrange(0, 40 * 1440) * 1.0, seconds=i % 60), float(i)))
    for k in range(2, 40):
        for i in range(rng.randrange(1, 6)):
            rows.append((k, t0 + dt.timedelta(days=rng.randrange(0, 60), seconds=i), float(k * 100 + i)))
    uniq = {}
    for r in rows:
        uniq[(r[0], r[1])] = r
    df = spark.createDataFrame(list(uniq.values()), "id long, ts timestamp, v double")
    got = with_previous(df, key="id", order="ts", carry=["v"], bucket=utc_date("ts"))
    w = Window.partitionBy("id").orderBy("ts")
    want = df.select("id", "ts", "v", F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"))
    a = sorted(map(tuple, got.select("id", "ts", "v", "prev_ts", "prev_v").collect()), key=repr)
    b = sorted(map(tuple, want.collect()), key=repr)
    assert a == b


def test_consecutive_sets_come_from_one_scan(spark, sf_small):
    found = warehouse.manoeuvres(spark, sf_small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
