"""Map projections as native column expressions over the geometry struct."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Conic(NamedTuple):
    """A Lambert conformal conic plane with two standard parallels; angles in degrees, lengths of the plane in ``unit`` metres."""

    srid: int
    parallels: tuple[float, float]
    origin: tuple[float, float]  # longitude, latitude
    false_origin: tuple[float, float]
    unit: float
    radius: float = 6378137.0
    flattening: float = 1 / 298.257222101


#: The plane of the city's zone maps, in US survey feet.
CITY_PLANE = Conic(2263, (40 + 40 / 60, 41 + 2 / 60), (-74.0, 40 + 10 / 60), (984250.0, 0.0), 0.3048006096012192)
GEOGRAPHIC = 4326


def project(geometry: Column, plane: Conic = CITY_PLANE) -> Column:
    """A geometry in longitude and latitude brought into ``plane``, vertex by vertex, and marked with its ``srid``.

    Geometries in any other system than plain degrees fail the query.
    """
    e = math.sqrt(plane.flattening * (2 - plane.flattening))

    def m(lat):
        return math.cos(lat) / math.sqrt(1 - (e * math.sin(lat)) ** 2)

    def t(lat):
        return math.tan(math.pi / 4 - lat / 2) * ((1 + e * math.sin(lat)) / (1 - e * math.sin(lat))) ** (e / 2)

    one, two = map(math.radians, plane.parallels)
    n = math.log(m(one) / m(two)) / math.log(t(one) / t(two))
    scale = plane.radius * m(one) / (n * t(one) ** n) / plane.unit
    top = scale * t(math.radians(plane.origin[1])) ** n

    def vertex(p: Column) -> Column:
        s = e * F.sin(F.radians(p[1]))
        far = scale * F.pow(F.tan(math.pi / 4 - F.radians(p[1]) / 2) * F.pow((1 + s) / (1 - s), F.lit(e / 2)), F.lit(n))
        turn = n * F.radians(p[0] - plane.origin[0])
        return F.array(plane.false_origin[0] + far * F.sin(turn), plane.false_origin[1] + top - far * F.cos(turn))

    parts = F.transform(geometry["parts"], lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    wrong = F.raise_error(F.concat(F.lit("not in longitude and latitude: srid "), geometry["srid"].cast("string")))
    srid = F.when(geometry["srid"] == GEOGRAPHIC, plane.srid).otherwise(wrong.cast("int"))
    return F.struct(geometry["type"].alias("type"), srid.alias("srid"), parts.alias("parts"))
