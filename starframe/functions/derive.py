"""Derived fields: map coordinates, motion, classes, bins, targets and digests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movement classes by total proper motion (mas/yr): upper bounds, closed, and labels.
MOVEMENT_CLASSES = [(10.0, "Muy Lento"), (20.0, "Lento"), (30.0, "Medio"), (40.0, "Rápido")]
MOVEMENT_ELSE = "Muy Rápido"

# Spectral classes by temperature (K): upper bounds, open, and labels; there is no class O.
SPECTRAL_CLASSES = [(3500.0, "M"), (5000.0, "K"), (6000.0, "G"), (7500.0, "F"), (10000.0, "A")]
SPECTRAL_ELSE = "B"

# The dashboard's fixed bin widths, anchored at 0.
COLOUR_BIN = 0.059
DEC_BIN = 1.7
LONGITUDE_BIN = 2.7


def ra_to_longitude(ra: Column) -> Column:
    """Map longitude: ra - 360 when ra > 180, else ra (180 stays 180, 360 becomes 0)."""
    return F.when(ra > F.lit(180.0), ra - F.lit(360.0)).otherwise(ra)


def geojson_point(ra: Column, dec: Column) -> Column:
    """A GeoJSON-style point ``{type: 'Point', coordinates: [longitude, dec]}``."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(ra_to_longitude(ra), dec).alias("coordinates"))


def point_coordinate(location: Column, i: int) -> Column:
    """Coordinate ``i`` of a point; NULL when the point or that coordinate is NULL."""
    return F.get(location.getField("coordinates"), i)


def total_proper_motion(pmra: Column, pmdec: Column) -> Column:
    """velocity = sqrt(pmra^2 + pmdec^2); NULL if either is NULL."""
    return F.sqrt(pmra * pmra + pmdec * pmdec)


def movement_pattern(velocity: Column, keep_null: bool = False) -> Column:
    """The dashboard's movement class. A NULL velocity falls in the last class unless keep_null."""
    out = None
    for bound, label in MOVEMENT_CLASSES:
        out = (F.when(velocity <= F.lit(bound), F.lit(label)) if out is None
               else out.when(velocity <= F.lit(bound), F.lit(label)))
    out = out.otherwise(F.lit(MOVEMENT_ELSE))
    return F.when(velocity.isNotNull(), out) if keep_null else out


def spectral_type(teff: Column, keep_null: bool = False) -> Column:
    """The dashboard's spectral class ladder. A NULL temperature is 'B' unless keep_null."""
    out = None
    for bound, label in SPECTRAL_CLASSES:
        out = (F.when(teff < F.lit(bound), F.lit(label)) if out is None
               else out.when(teff < F.lit(bound), F.lit(label)))
    out = out.otherwise(F.lit(SPECTRAL_ELSE))
    return F.when(teff.isNotNull(), out) if keep_null else out


def fixed_width_bin(c: Column, size: float, origin: float = 0.0) -> Column:
    """Bin index floor((c - origin) / size), divided in doubles."""
    return F.floor((c - F.lit(float(origin))) / F.lit(float(size)))


def future_position(ra: Column, dec: Column, pmra: Column, pmdec: Column,
                    scale: float = 1.0) -> tuple[Column, Column]:
    """(ra + scale*pmra, dec + scale*pmdec), with no unit conversion and no wrap by default."""
    if scale == 1.0:
        return ra + pmra, dec + pmdec
    return ra + F.lit(scale) * pmra, dec + F.lit(scale) * pmdec


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds, rounded down, as a 64-bit integer."""
    return F.unix_seconds(ts.cast("timestamp"))


def key_digest(key: Column, seed: int = 42) -> Column:
    """Lower-case hex MD5 of the text ``seed:key``; the basis of repeatable samples and splits."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def angular_separation(ra: Column, dec: Column, ra0: float, dec0: float) -> Column:
    """Great-circle angle in degrees between (ra, dec) and (ra0, dec0), by the haversine form."""
    d_dec = F.radians(dec - F.lit(float(dec0)))
    d_ra = F.radians(ra - F.lit(float(ra0)))
    a = (F.pow(F.sin(d_dec / 2), 2)
         + F.cos(F.radians(dec)) * F.lit(math.cos(math.radians(dec0)))
         * F.pow(F.sin(d_ra / 2), 2))
    return F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def angular_separation_cols(ra: Column, dec: Column, ra0: Column, dec0: Column) -> Column:
    """Great-circle angle in degrees where the centre is itself a column pair."""
    d_dec = F.radians(dec - dec0)
    d_ra = F.radians(ra - ra0)
    a = (F.pow(F.sin(d_dec / 2), 2)
         + F.cos(F.radians(dec)) * F.cos(F.radians(dec0)) * F.pow(F.sin(d_ra / 2), 2))
    return F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))
