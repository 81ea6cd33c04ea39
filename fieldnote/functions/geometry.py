"""The embedded GeoJSON point of an observation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldnote.functions import jsonv
from fieldnote.functions.jsonv import BLANK, PLAIN_NUMBER


_TYPE = rf'"type"{BLANK}:{BLANK}"[A-Za-z]*"'
_COORDINATES = (rf'"coordinates"{BLANK}:{BLANK}\[{BLANK}{PLAIN_NUMBER}{BLANK}(?:,{BLANK}{PLAIN_NUMBER}{BLANK})++\]')
#: A point with these two fields only, as nearly all are. It is valid without a closer look.
_PLAIN_POINT = (rf"^{BLANK}\{{{BLANK}(?:{_TYPE}{BLANK},{BLANK}{_COORDINATES}|{_COORDINATES}{BLANK},{BLANK}{_TYPE})"
                rf"{BLANK}\}}{BLANK}\z")


def _geometry(text: Column):
    g = jsonv.parse(text)
    kind = jsonv.member(g, "type")
    coords = jsonv.as_array(jsonv.member(g, "coordinates"))
    valid = (text.isNotNull() & g.isNotNull() & jsonv.is_object_text(text)
             & kind.isNotNull() & (F.schema_of_variant(kind) == "STRING")
             & coords.isNotNull() & (F.size(coords) >= 2)
             & F.forall(coords, jsonv.is_number))
    return valid, kind, coords


def spatial_extent_valid(text: Column) -> Column:
    """True when the text is a JSON object whose ``type`` is a string and whose
    ``coordinates`` is an array of at least two numbers. Neither the geometry
    type nor the ranges are checked."""
    valid, _, _ = _geometry(text)
    return F.when(text.rlike(_PLAIN_POINT), F.lit(True)).otherwise(F.coalesce(valid, F.lit(False)))


def parse_spatial_extent(text: Column, axis_order: str = "lat_lon") -> Column:
    """``struct<type, latCoordinates, lonCoordinates>`` from embedded GeoJSON.

    With ``axis_order="lat_lon"`` (the default, kept for compatibility with
    existing document readers) coordinate 0 is labelled latCoordinates and
    coordinate 1 lonCoordinates; ``"lon_lat"`` follows GeoJSON, where
    coordinate 0 is the longitude. Further coordinates are dropped. Null when
    the text is null or not a valid point.
    """
    def point(kind: Column, c0: Column, c1: Column) -> Column:
        lat, lon = (c0, c1) if axis_order == "lat_lon" else (c1, c0)
        return F.struct(kind.alias("type"), lat.alias("latCoordinates"), lon.alias("lonCoordinates"))

    valid, kind, coords = _geometry(text)
    general = point(F.try_variant_get(kind, "$", "string"), *[
        F.try_variant_get(F.get(coords, i), "$", "double") for i in (0, 1)])
    read = F.array(F.from_json(text, "type string, coordinates array<double>"))
    plain = F.transform(read, lambda p: point(p["type"], F.get(p["coordinates"], 0), F.get(p["coordinates"], 1)))
    return (F.when(text.rlike(_PLAIN_POINT), F.get(plain, 0))
            .when(F.coalesce(valid, F.lit(False)), general))
