"""Debris that the catalogue lists long after a launch: a sign of a break-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessler.operators import catalogue, marts
from kessler.session import stored


def new_debris_by_launch(dimension: DataFrame, history: DataFrame) -> DataFrame:
    """Launches with debris first listed after tracking began: how much, when and over which heights.

    Only an object's first version counts, so later changes of its entry don't make it new.
    """
    first_listed = stored(
        history.where("version = 1").select("norad_cat_id", F.col("valid_from").alias("reported")), "first-listed"
    )
    launch = F.substring("object_id", 1, marts.LAUNCH_KEY_CHARS)
    debris = (
        dimension.where((F.col("object_type") == "DEB") & F.col("object_id").isNotNull())
        .join(first_listed, "norad_cat_id")
        .withColumn("new", F.col("reported") > first_listed.agg(F.min("reported")).scalar())
    )

    def of_new(column: str):
        return F.when(F.col("new"), F.col(column))

    return (
        debris.groupBy(launch.alias("launch"))
        .agg(
            F.count_if("new").alias("new_debris"),
            F.count_if(~F.col("new")).alias("debris_before"),
            F.count_if(F.col("new") & F.col("is_in_orbit")).alias("in_orbit"),
            F.min(of_new("reported")).alias("first_reported"),
            F.max(of_new("reported")).alias("last_reported"),
            F.date_diff(F.min(of_new("reported")), F.min(of_new("launch_date"))).alias("days_since_launch"),
            F.min(of_new("perigee_km")).alias("lowest_perigee_km"),
            F.max(of_new("apogee_km")).alias("highest_apogee_km"),
        )
        .where("new_debris > 0")
    )


NEW_DEBRIS_SQL = f"""
WITH history AS ({catalogue.HISTORY_SQL}), dimension AS ({marts.DIMENSION_SQL}),
debris AS (
  SELECT substr(d.object_id, 1, 8) AS launch, d.*, h.valid_from, h.valid_from > (SELECT min(valid_from) FROM history) AS is_new
  FROM dimension d JOIN history h ON h.norad_cat_id = d.norad_cat_id AND h.version = 1
  WHERE d.object_type = 'DEB' AND d.object_id IS NOT NULL
)
SELECT launch, count(*) FILTER (is_new) AS new_debris, count(*) FILTER (NOT is_new) AS debris_before,
  count(*) FILTER (is_new AND is_in_orbit) AS in_orbit,
  min(valid_from) FILTER (is_new) AS first_reported, max(valid_from) FILTER (is_new) AS last_reported,
  CAST(min(valid_from) FILTER (is_new) - min(launch_date) FILTER (is_new) AS INT) AS days_since_launch,
  min(perigee_km) FILTER (is_new) AS lowest_perigee_km, max(apogee_km) FILTER (is_new) AS highest_apogee_km
FROM debris GROUP BY launch HAVING count(*) FILTER (is_new) > 0
"""
