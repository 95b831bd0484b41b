"""Cubic grid cells over points on the unit sphere.

A cell is the integer triple floor(v / side) of the point's unit vector v.
Two points within chord distance ``side`` of each other are at most one cell
apart on every axis, so a range join becomes an equi-join on cell ids after
one side is copied into its 27 neighbouring cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.geo import unit_vector


def cell_of(lat, lon, side: float) -> Column:
    """Struct (cx, cy, cz) of the cell holding (lat, lon)."""
    x, y, z = unit_vector(lat, lon)
    return F.struct(F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))


def neighbour_cells(cell: Column, reach: int = 1) -> Column:
    """Array of every cell within ``reach`` cells of ``cell`` on each axis (itself included)."""
    offsets = [(i, j, k) for i in range(-reach, reach + 1)
               for j in range(-reach, reach + 1) for k in range(-reach, reach + 1)]
    return F.array(*[F.struct((cell["cx"] + i).alias("cx"), (cell["cy"] + j).alias("cy"),
                              (cell["cz"] + k).alias("cz")) for i, j, k in offsets])
