"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred: columns bind by
name, so files that carry extra columns still read, and a missing column reads
as null rather than shifting the others.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of an element set (OMM record), in the order of the record.
ELEMENT_FIELDS = [
    ("norad_cat_id", T.LongType()),
    ("object_name", T.StringType()),
    ("object_id", T.StringType()),
    ("epoch", T.TimestampType()),
    ("mean_motion", T.DoubleType()),
    ("eccentricity", T.DoubleType()),
    ("inclination", T.DoubleType()),
    ("ra_of_asc_node", T.DoubleType()),
    ("arg_of_pericenter", T.DoubleType()),
    ("mean_anomaly", T.DoubleType()),
    ("ephemeris_type", T.LongType()),
    ("classification_type", T.StringType()),
    ("element_set_no", T.LongType()),
    ("rev_at_epoch", T.LongType()),
    ("bstar", T.DoubleType()),
    ("mean_motion_dot", T.DoubleType()),
    ("mean_motion_ddot", T.DoubleType()),
]

GP_SNAPSHOTS = T.StructType(
    [T.StructField(n, t) for n, t in ELEMENT_FIELDS]
    + [
        T.StructField("source_group", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

# Catalogue fields in table order (the CSV header order differs; see ingest).
CATALOGUE_FIELDS = [
    ("norad_cat_id", T.LongType()),
    ("object_name", T.StringType()),
    ("object_id", T.StringType()),
    ("object_type", T.StringType()),
    ("ops_status_code", T.StringType()),
    ("owner", T.StringType()),
    ("launch_date", T.DateType()),
    ("launch_site", T.StringType()),
    ("decay_date", T.DateType()),
    ("period_min", T.DoubleType()),
    ("inclination", T.DoubleType()),
    ("apogee_km", T.DoubleType()),
    ("perigee_km", T.DoubleType()),
    ("rcs_m2", T.DoubleType()),
    ("data_status_code", T.StringType()),
    ("orbit_center", T.StringType()),
    ("orbit_type", T.StringType()),
]

SATCAT_SNAPSHOTS = T.StructType(
    [T.StructField(n, t) for n, t in CATALOGUE_FIELDS]
    + [
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

STATE_VECTORS = T.StructType(
    [
        T.StructField("norad_cat_id", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("t", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("vx", T.DoubleType()),
        T.StructField("vy", T.DoubleType()),
        T.StructField("vz", T.DoubleType()),
        T.StructField("error", T.IntegerType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCREENING_HISTORY = T.StructType(
    [
        T.StructField("norad_a", T.LongType()),
        T.StructField("norad_b", T.LongType()),
        T.StructField("screened_at", T.TimestampType()),
        T.StructField("tca", T.TimestampType()),
        T.StructField("miss_km", T.DoubleType()),
        T.StructField("relative_speed_kms", T.DoubleType()),
    ]
)

TABLES = {
    "gp_snapshots": GP_SNAPSHOTS,
    "satcat_snapshots": SATCAT_SNAPSHOTS,
    "state_vectors": STATE_VECTORS,
    "payloads": PAYLOADS,
    "screening_history": SCREENING_HISTORY,
}

# Catalogue attributes whose changes make a new history version.
TRACKED_FIELDS = [
    "object_name",
    "object_type",
    "ops_status_code",
    "owner",
    "decay_date",
    "orbit_type",
    "data_status_code",
]
