"""Orbit size, regime and classification expressions (native Column maths)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kessler.functions.time import col

# Earth's gravitational parameter (km^3/s^2) and equatorial radius (km), WGS-84.
MU_EARTH_KM3_S2 = 398600.4418
EARTH_RADIUS_KM = 6378.137

# Orbit regime thresholds.
HEO_MIN_ECCENTRICITY = 0.25
LEO_MAX_APOGEE_KM = 2000.0
GEO_PERIOD_MIN = (1400.0, 1480.0)
GEO_MAX_ECCENTRICITY = 0.01
MEO_MIN_PERIGEE_KM = 2000.0
MEO_MAX_APOGEE_KM = 35586.0

REGIMES = ["LEO", "MEO", "GEO", "HEO", "OTHER"]
OBJECT_TYPES = ["PAY", "R/B", "DEB", "UNK"]


def semi_major_axis_km(mean_motion: Column | str) -> Column:
    """Semi-major axis from mean motion in rev/day; null when the motion is 0."""
    n = col(mean_motion)
    w = n * F.lit(2.0) * F.lit(math.pi) / F.lit(86400.0)
    return F.when(n != 0, F.pow(F.lit(MU_EARTH_KM3_S2) / (w * w), F.lit(1.0 / 3.0)))


def period_min(mean_motion: Column | str) -> Column:
    """Orbital period in minutes; null when the motion is 0."""
    n = col(mean_motion)
    return F.when(n != 0, F.lit(1440.0) / n)


def perigee_km(a: Column | str, e: Column | str) -> Column:
    return col(a) * (F.lit(1.0) - col(e)) - F.lit(EARTH_RADIUS_KM)


def apogee_km(a: Column | str, e: Column | str) -> Column:
    return col(a) * (F.lit(1.0) + col(e)) - F.lit(EARTH_RADIUS_KM)


def orbit_regime(
    perigee: Column | str, apogee: Column | str, ecc: Column | str, period: Column | str
) -> Column:
    """First matching regime; comparisons with null fail, so nulls give OTHER."""
    e, p, a, t = col(ecc), col(perigee), col(apogee), col(period)
    return (
        F.when(e >= HEO_MIN_ECCENTRICITY, "HEO")
        .when(a < LEO_MAX_APOGEE_KM, "LEO")
        .when(t.between(*GEO_PERIOD_MIN) & (e < GEO_MAX_ECCENTRICITY), "GEO")
        .when((p >= MEO_MIN_PERIGEE_KM) & (a < MEO_MAX_APOGEE_KM), "MEO")
        .otherwise("OTHER")
    )


def catalogue_regime(perigee: Column | str, apogee: Column | str, period: Column | str) -> Column:
    """Regime from catalogue values, which carry no eccentricity (taken as 0)."""
    return orbit_regime(perigee, apogee, F.lit(0.0), period)


def size_class(rcs_m2: Column | str) -> Column:
    """Radar cross-section class."""
    r = col(rcs_m2)
    return (
        F.when(r.isNull(), "unknown")
        .when(r < 0.1, "small")
        .when(r < 1.0, "medium")
        .otherwise("large")
    )


def type_code(object_type: Column | str) -> Column:
    """Compact object type code used by the orbit feed."""
    t = col(object_type)
    return (
        F.when(t == "PAY", 0).when(t == "DEB", 1).when(t == "R/B", 2).otherwise(3).cast("int")
    )


def round_half_up(x: Column | str, places: int) -> Column:
    """``floor(x * 10^p + 0.5) / 10^p``: the rounding the published figures use."""
    scale = float(10**places)
    return F.floor(col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_away(x: Column | str, places: int = 0) -> Column:
    """Round half away from zero on doubles."""
    return F.round(col(x), places)
