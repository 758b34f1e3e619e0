"""How far predicted close approaches can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, days_between, utc_date
from kessler.operators.trends import encounters
from kessler.session import stored

PREDICTION = ["norad_a", "norad_b", "screened_at", "tca", "miss_km"]
LEAD_STEP_HOURS = 6
PERCENTS = (50, 95)


def approach_forecast_accuracy(history: DataFrame, lead_step_hours: int = LEAD_STEP_HOURS) -> DataFrame:
    """Withdrawn predictions and errors by hours of warning, in steps of ``lead_step_hours``.

    A prediction's error is its difference from the last one of the same encounter.
    Encounters that a later run, made before they took place, no longer predicts are
    withdrawn and give no errors. Encounters after the newest run are left out, as
    their last prediction may still come.
    """
    predictions = history.select(*PREDICTION).distinct()
    # One row per run, four a day: small enough to order in one task.
    runs = history.select(F.col("screened_at").alias("last_run")).distinct()
    runs = runs.withColumn("next_run", F.lead("last_run").over(Window.orderBy("last_run")))
    last = F.max(F.struct("screened_at", "tca", "miss_km")).over(Window.partitionBy("norad_a", "norad_b", "encounter"))
    newest_run = history.agg(F.max("screened_at")).scalar()
    judged = (
        encounters(predictions)
        .withColumn("last", last)
        .where(F.col("last.tca") <= newest_run)
        .join(runs, F.col("last.screened_at") == F.col("last_run"))
    )
    lead = F.floor((F.unix_micros("tca") - F.unix_micros("screened_at")) / (lead_step_hours * MICROS_PER_HOUR))
    withdrawn = F.coalesce(F.col("next_run") < F.col("last.tca"), F.lit(False))
    judged = stored(
        judged.select(
            (lead * lead_step_hours).cast("long").alias("lead_hours"),
            withdrawn.alias("withdrawn"),
            (withdrawn | (F.col("screened_at") == F.col("last.screened_at"))).alias("no_error"),
            F.abs(F.col("miss_km") - F.col("last.miss_km")).alias("miss"),
            (F.abs(F.unix_micros("tca") - F.unix_micros("last.tca")) / float(MICROS_PER_SECOND)).alias("time"),
        ),
        "judged-predictions",
    )
    counts = judged.groupBy("lead_hours").agg(F.count("*").alias("predictions"), F.count_if("withdrawn").alias("withdrawn"))
    errors = judged.where(~F.col("no_error")).unpivot("lead_hours", ["miss", "time"], "measure", "value")
    found = values_at_percents(errors, ["lead_hours", "measure"], PERCENTS)

    def error(measure: str, percent: int):
        wanted = (F.col("measure") == measure) & (F.col("percent") == percent)
        unit = {"miss": "km", "time": "s"}[measure]
        return F.max(F.when(wanted, F.col("value"))).alias(f"{measure}_error_p{percent}_{unit}")

    table = found.groupBy("lead_hours").agg(*[error(m, p) for m in ("miss", "time") for p in PERCENTS])
    return counts.join(table, "lead_hours", "left")


def values_at_percents(rows: DataFrame, keys: list[str], percents: tuple[int, ...]) -> DataFrame:
    """``(*keys, percent, value)``: the least value that at least so many percent don't exceed.

    Exact for groups of any size. Values (not negative, NaN the greatest) are counted in
    ranges about 1 % wide; only the range in which a percentage falls is put in order.
    """
    value = F.col("value")
    beyond = F.isnan(value) | (value == float("inf"))
    exponent = F.floor(F.log2(F.when(~beyond & (value > 0), value)) * 64)
    counted = stored(
        rows.groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
        .withColumn("range", F.when(beyond, 1 << 20).when(value == 0, -(1 << 20)).otherwise(exponent).cast("int")),
        "counted-values",
    )
    group = Window.partitionBy(*keys)
    ranges = (
        counted.groupBy(*keys, "range")
        .agg(F.sum("n").alias("held"))
        .withColumn("up_to", F.sum("held").over(group.orderBy("range")))
        .withColumn("total", F.sum("held").over(group))
        .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("rank", F.ceil(F.col("total") * F.col("percent") / 100) - (F.col("up_to") - F.col("held")))
        .where("rank between 1 and held")
        .select(*keys, "range", "percent", "rank")
    )
    in_range = Window.partitionBy(*keys, "range").orderBy("value")
    placed = counted.withColumn("place", F.sum("n").over(in_range))
    return placed.join(ranges, [*keys, "range"]).where("place >= rank").groupBy(*keys, "percent").agg(F.min("value").alias("value"))


def elements_behind_approaches(history: DataFrame, gp_snapshots: DataFrame) -> DataFrame:
    """Age of the element sets known when each approach was predicted, and how many newer ones came before it.

    The newest set known on earlier days is carried along per object and day. Sets first
    seen on the days from the run to the approach are met on object and day, so an
    object with many predictions is spread over its days.
    """
    sets = gp_snapshots.groupBy("norad_cat_id", "epoch").agg(F.min("snapshot_at").alias("seen"))
    by_day = sets.groupBy(F.col("norad_cat_id").alias("id"), utc_date("seen").alias("day")).agg(
        F.max("epoch").alias("newest"), F.collect_list(F.struct("seen", "epoch")).alias("sets")
    )
    predictions = history.select(*PREDICTION).distinct()
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"norad_{s}").alias("id")) for s in "ab"])
    run_day = utc_date("screened_at")
    sides = predictions.select("*", F.inline(sides)).withColumn("day", F.explode(F.sequence(run_day, utc_date("tca"))))
    asked = sides.where(F.col("day") == run_day).select("id", "day").distinct()
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.join(asked, ["id", "day"], "full").withColumn("before", F.max("newest").over(earlier))

    def epochs(kept):
        return F.transform(F.filter("sets", kept), lambda s: s["epoch"])

    known = F.greatest(
        F.when(F.col("day") == run_day, F.col("before")), F.array_max(epochs(lambda s: s["seen"] <= F.col("screened_at")))
    )
    later = epochs(lambda s: (s["seen"] > F.col("screened_at")) & (s["seen"] < F.col("tca")))
    met = sides.join(days, ["id", "day"], "left").select(*PREDICTION, "side", known.alias("known"), later.alias("later"))
    judged = met.groupBy(*PREDICTION).agg(
        *[F.max(F.when(F.col("side") == s, F.col("known"))).alias(f"epoch_{s}") for s in "ab"],
        *[F.flatten(F.collect_list(F.when(F.col("side") == s, F.col("later")))).alias(f"later_{s}") for s in "ab"],
    )

    def newer(s: str):
        epoch = F.col(f"epoch_{s}")
        return F.size(F.filter(f"later_{s}", lambda e: epoch.isNull() | (e > epoch))).cast("long").alias(f"newer_{s}")

    columns = [
        c for s in "ab" for c in (F.col(f"epoch_{s}"), days_between("screened_at", f"epoch_{s}").alias(f"age_{s}_days"), newer(s))
    ]
    return judged.select(*PREDICTION, *columns).withColumn("outdated", F.col("newer_a") + F.col("newer_b") > 0)


FORECAST_ACCURACY_SQL = """
WITH predictions AS (SELECT DISTINCT norad_a, norad_b, screened_at, tca, miss_km FROM screening_history),
gaps AS (
  SELECT *, coalesce(epoch_us(tca) - lag(epoch_us(tca)) OVER w > 600000000, true) AS starts
  FROM predictions WINDOW w AS (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at)
),
encounters AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at) AS encounter FROM gaps
),
lasts AS (
  SELECT norad_a, norad_b, encounter, max(screened_at) AS last_run, arg_max(tca, screened_at) AS last_tca,
    arg_max(miss_km, screened_at) AS last_miss
  FROM encounters GROUP BY ALL HAVING last_tca <= (SELECT max(screened_at) FROM screening_history)
),
judged AS (
  SELECT *, CAST(floor((epoch_us(tca) - epoch_us(screened_at)) / 21600e6) * 6 AS BIGINT) AS lead_hours,
    EXISTS (SELECT 1 FROM screening_history h WHERE h.screened_at > last_run AND h.screened_at < last_tca) AS withdrawn,
    abs(miss_km - last_miss) AS miss_error, abs(epoch_us(tca) - epoch_us(last_tca)) / 1e6 AS time_error
  FROM encounters JOIN lasts USING (norad_a, norad_b, encounter)
)
SELECT lead_hours, count(*) AS predictions, count(*) FILTER (withdrawn) AS withdrawn,
  quantile_disc(miss_error, 0.5) FILTER (NOT withdrawn AND screened_at < last_run) AS miss_error_p50_km,
  quantile_disc(miss_error, 0.95) FILTER (NOT withdrawn AND screened_at < last_run) AS miss_error_p95_km,
  quantile_disc(time_error, 0.5) FILTER (NOT withdrawn AND screened_at < last_run) AS time_error_p50_s,
  quantile_disc(time_error, 0.95) FILTER (NOT withdrawn AND screened_at < last_run) AS time_error_p95_s
FROM judged GROUP BY lead_hours
"""

ELEMENTS_BEHIND_SQL = """
WITH predictions AS (SELECT DISTINCT norad_a, norad_b, screened_at, tca, miss_km FROM screening_history),
sets AS (SELECT norad_cat_id AS id, epoch, min(snapshot_at) AS seen FROM gp_snapshots GROUP BY ALL),
known AS (
  SELECT *, (SELECT max(epoch) FROM sets WHERE id = norad_a AND seen <= screened_at) AS epoch_a,
    (SELECT max(epoch) FROM sets WHERE id = norad_b AND seen <= screened_at) AS epoch_b
  FROM predictions
),
counted AS (
  SELECT *,
    (SELECT count(*) FROM sets WHERE id = norad_a AND seen > screened_at AND seen < tca AND (epoch_a IS NULL OR epoch > epoch_a)) AS newer_a,
    (SELECT count(*) FROM sets WHERE id = norad_b AND seen > screened_at AND seen < tca AND (epoch_b IS NULL OR epoch > epoch_b)) AS newer_b
  FROM known
)
SELECT norad_a, norad_b, screened_at, tca, miss_km,
  epoch_a, (epoch_us(screened_at) - epoch_us(epoch_a)) / 86400e6 AS age_a_days, newer_a,
  epoch_b, (epoch_us(screened_at) - epoch_us(epoch_b)) / 86400e6 AS age_b_days, newer_b, newer_a + newer_b > 0 AS outdated
FROM counted
"""
