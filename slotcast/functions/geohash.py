"""Geohash cell-centre decoding as a native Spark expression.

Each character of the lower-cased key is a base-32 digit of the alphabet
(5 bits, most significant first); bits alternate longitude, latitude,
starting with longitude, and each bit halves the current interval.  The
centre of the final interval is returned.

A character's five bits fall at fixed places of the two axes: an even
(0-based) character gives longitude its bits 1, 3, 5 and latitude its bits
2, 4; an odd one the other way round.  So each axis is a sum of independent
per-character dyadic fractions, lo + span * sum + span / 2^(axis bits + 1),
exact in double precision for any key of up to 21 characters.  Every character
is read, and no row reaches Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.text import col_of
from slotcast.schema import GEOHASH_ALPHABET

_VALID = "^[" + GEOHASH_ALPHABET + "]+\\z"


def _bit(d: Column, k: int) -> Column:
    return F.shiftright(d, k).bitwiseAND(F.lit(1))


def _decode(key: Column) -> tuple[Column, Column]:
    def add(sums, i):
        d = F.instr(F.lit(GEOHASH_ALPHABET), F.substring(key, i + 1, F.lit(1))) - 1
        three = _bit(d, 4) * 4 + _bit(d, 2) * 2 + _bit(d, 0)   # bits at even offsets
        two = _bit(d, 3) * 2 + _bit(d, 1)                     # bits at odd offsets
        even, before = i % 2 == 0, F.floor(i / 2) * 5
        part = lambda bits, width: bits * F.pow(F.lit(2.0), -(before + width))
        return F.struct((sums["lat"] + F.when(even, part(two, 2)).otherwise(part(three, 5))).alias("lat"),
                        (sums["lon"] + F.when(even, part(three, 3)).otherwise(part(two, 5))).alias("lon"))

    places = F.sequence(F.lit(0), F.greatest(F.length(key) - 1, F.lit(0)))
    sums = F.aggregate(places, F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon")), add)
    nbits = F.length(key) * 5
    lat = F.lit(-90.0) + F.lit(180.0) * sums["lat"] + F.lit(90.0) / F.pow(F.lit(2.0), F.floor(nbits / 2))
    lon = F.lit(-180.0) + F.lit(360.0) * sums["lon"] + F.lit(180.0) / F.pow(F.lit(2.0), F.ceil(nbits / 2))
    return lat, lon


def decode_columns(geohash_key) -> tuple[Column, Column]:
    """(geo_lat, geo_lon) of a geohash key; NULL when any character of the
    lower-cased key is outside the alphabet."""
    key = F.lower(col_of(geohash_key))
    valid = key.rlike(_VALID)
    lat, lon = _decode(key)
    return F.when(valid, lat), F.when(valid, lon)
