"""How many points lie within a distance of each one, without listing the pairs.

Counting pair by pair grows with the square of a dense place.  Here whole cells of a
grid are compared: if two cells lie wholly within the distance, one adds its number of
points to all points of the other at once; if they lie wholly apart, nothing is done.
Cells between the two cases are divided while they hold many places, and then meet in one
task: a cell with all others at the edge of its reach.  There, blocks of places are compared
once more, and of those at the edge only places within metres of it are tested by distance.

Points at one position are one place with a weight, so a position reported a million
times costs one row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM
from roadpulse.functions.geo import chord_for_km, unit_vector
from roadpulse.functions.grid import neighbour_cells
from roadpulse.operators.lookup import join_small
from roadpulse.sources.storage import cut_lineage

# Cells with at most so many places are not divided further but meet in one task.
PLACES_PER_CELL = 400_000
# In a task, the blocks are so many times smaller than the distance.
_BLOCKS = 24
# So many tests of distance are made at once.
_TESTS = 1_000_000
# Cells of the last level are far smaller than any position's precision.
LAST_LEVEL = 30
_MARGIN = 1.000001
_SLACK = 1e-9


def nested_cell(side: float, level: int) -> Column:
    """The cell of a place; each level halves the side, so cells nest exactly."""
    return F.struct(*[F.floor(F.col(a) / (side / 2**level)).cast("long").alias(f"c{a}") for a in "xyz"])


def cells_at(places: DataFrame, side: float, level: int) -> DataFrame:
    box = [f(a).alias(f"{name}_{a}") for a in "xyz" for name, f in (("lo", F.min), ("hi", F.max))]
    up = F.struct(*[F.floor(F.col(f"cell.c{a}") / 2).cast("long").alias(f"c{a}") for a in "xyz"])
    return (places.groupBy(nested_cell(side, level).alias("cell"))
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("places"), F.struct(*box).alias("box"))
            .withColumn("parent", up))


def box_distances(a: Column, b: Column) -> tuple[Column, Column]:
    """Bounds of the squared straight-line distance between points of two boxes."""
    least, most = [], []
    for x in "xyz":
        gap = F.greatest(F.lit(0.0), b[f"lo_{x}"] - a[f"hi_{x}"], a[f"lo_{x}"] - b[f"hi_{x}"])
        span = F.greatest(b[f"hi_{x}"] - a[f"lo_{x}"], a[f"hi_{x}"] - b[f"lo_{x}"])
        least.append(gap * gap)
        most.append(span * span)
    return least[0] + least[1] + least[2], most[0] + most[1] + most[2]


def one_side(cells: DataFrame, name: str) -> DataFrame:
    return cells.select(*[F.col(c).alias(f"{name}_{c}") for c in ("cell", "rows", "places", "box", "parent")])


class _Blocks:
    """Places in order of small cubic blocks, with the box around each block."""

    def __init__(self, table: pa.Table, side: float):
        lat, lon, n = np.radians(table["lat"].to_numpy()), np.radians(table["lon"].to_numpy()), table["n"].to_numpy()
        xyz = np.column_stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))
        cell = np.floor(xyz / side).astype(np.int64)
        self.order = np.lexsort(cell.T)
        cell, self.xyz = cell[self.order], xyz[self.order]
        self.lat, self.lon, self.n = lat[self.order], lon[self.order], n[self.order]
        self.starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(1)])
        self.ends = np.r_[self.starts[1:], len(cell)]
        self.lo, self.hi = (f.reduceat(self.xyz, self.starts) for f in (np.minimum, np.maximum))
        self.total = np.add.reduceat(self.n, self.starts)
        self.centre, self.radius = (self.lo + self.hi) / 2, np.linalg.norm(self.hi - self.lo, axis=1) / 2


def _ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges of the given sizes, and the range that each is from."""
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + np.repeat(first - (np.cumsum(size) - size), size), of


def _at_edge(a: _Blocks, block: int, b: _Blocks, edge: np.ndarray, eps_km: float, chord: float) -> np.ndarray:
    """For each place of a block, the points within eps_km in those blocks that the distance cuts through."""
    mine = slice(a.starts[block], a.ends[block])
    centre, lat, lon = a.centre[block], a.lat[mine], a.lon[mine]
    rows, of = _ranges(b.starts[edge], b.ends[edge] - b.starts[edge])

    # Along the line between two blocks, places differ in distance; across it, by no more than both radii.
    along = b.centre[edge] - centre
    along /= np.maximum(np.linalg.norm(along, axis=1), 1e-300)[:, None]
    across = a.radius[block] + b.radius[edge]
    surely = np.sqrt(np.maximum((chord * (1 - _SLACK)) ** 2 - across**2, 0.0))
    v, u = ((b.xyz[rows] - centre) * along[of]).sum(1), (a.xyz[mine] - centre) @ along.T
    # Blocks follow each other on one axis, so that one search serves all of them.
    apart = 8 * chord * np.arange(len(edge))
    order = np.argsort(v + apart[of])
    v, rows = (v + apart[of])[order], rows[order]
    start = np.searchsorted(of, np.arange(len(edge)))
    first = np.searchsorted(v, u + (surely + apart), "right")
    first = np.where(v[start] < u - surely + apart, start, first)
    last = np.searchsorted(v, u + (chord * (1 + _SLACK) + apart), "right")
    before = np.r_[0, np.cumsum(b.n[rows])]
    counts = (before[first] - before[start]).sum(1)

    # The places in between are tested one by one, a bounded number at once.
    first, size = first.ravel(), (last - first).ravel()
    whose, ends = np.repeat(np.arange(len(u)), len(edge)), np.cumsum(size)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(_TESTS, ends[-1], _TESTS)), len(size)])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        j, i = _ranges(first[begin:end], size[begin:end])
        i, j = whose[begin:end][i], rows[j]
        apart2 = ((a.xyz[mine][i] - b.xyz[j]) ** 2).sum(1) / chord**2
        near, close = apart2 < 1, np.flatnonzero(np.abs(apart2 - 1) < 4 * _SLACK)
        p, q = i[close], j[close]
        h = np.sin((b.lat[q] - lat[p]) / 2) ** 2 + np.cos(lat[p]) * np.cos(b.lat[q]) * np.sin((b.lon[q] - lon[p]) / 2) ** 2
        near[close] = 2.0 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0))) <= eps_km
        counts += np.bincount(i[near], b.n[j[near]], len(u)).astype(np.int64)
    return counts


def _count_near(rows: pa.Table, eps_km: float) -> pa.Table:
    """For every place of the group's own cell, how many points of the other cells lie within eps_km."""
    places, others = rows.filter(rows["own"]), rows.filter(pc.invert(rows["own"]))
    chord = chord_for_km(eps_km)
    counts = np.zeros(len(places), np.int64)
    if len(places) and len(others):
        a, b = _Blocks(places, chord / _BLOCKS), _Blocks(others, chord / _BLOCKS)
        for k, (lo, hi) in enumerate(zip(a.lo, a.hi)):
            least = (np.maximum(np.maximum(b.lo - hi, lo - b.hi), 0) ** 2).sum(1)
            inside = (np.maximum(b.hi - lo, hi - b.lo) ** 2).sum(1) <= (chord * (1 - _SLACK)) ** 2
            edge = np.flatnonzero(~inside & (least <= (chord * (1 + _SLACK)) ** 2))
            found = b.total[inside].sum()
            counts[a.order[a.starts[k]:a.ends[k]]] = found + (_at_edge(a, k, b, edge, eps_km, chord) if len(edge) else 0)
    return pa.table({"lat": places["lat"], "lon": places["lon"], "listed": counts})


def neighbour_counts(points: DataFrame, eps_km: float = 5.0, id_col: str = "incident_id") -> DataFrame:
    """(id, neighbours): how many other points lie within eps_km of each, the boundary included."""
    chord = chord_for_km(eps_km)
    side = chord * _MARGIN
    near, surely = (chord * (1 + _SLACK)) ** 2, (chord * (1 - _SLACK)) ** 2
    x, y, z = unit_vector("lat", "lon")
    places = cut_lineage(points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
                         .withColumns({"x": x, "y": y, "z": z}))

    level = 0
    cells = cut_lineage(cells_at(places, side, level))
    around = one_side(cells, "a").withColumn("b_cell", F.explode(neighbour_cells(F.col("a_cell"))))
    pairs = around.join(one_side(cells, "b"), "b_cell")
    sums, met = None, []
    while True:
        least, most = box_distances(F.col("a_box"), F.col("b_box"))
        few = F.lit(level == LAST_LEVEL) | (F.greatest("a_places", "b_places") <= PLACES_PER_CELL)
        judged = cut_lineage(pairs.where(least <= near).select(
            "a_cell", "b_cell", "b_rows",
            F.when(most <= surely, "inside").when(few, "leaf").otherwise("divide").alias("case")))
        # What the cells of this level and of those above them have added so far.
        added = judged.where("case = 'inside'").groupBy(F.col("a_cell").alias("cell")).agg(F.sum("b_rows").alias("_own"))
        found = cells.select("cell", "parent").join(added, "cell", "left")
        if sums is not None:
            found = found.join(sums.withColumnRenamed("cell", "parent"), "parent")
        sums = cut_lineage(found.select("cell", (F.coalesce("_own", F.lit(0)) + (
            F.lit(0) if level == 0 else F.col("known"))).cast("long").alias("known")))
        leaves = judged.where("case = 'leaf'").select("a_cell", "b_cell")
        groups = cut_lineage(leaves.select("a_cell").distinct().withColumn(
            "group", F.monotonically_increasing_id() * (LAST_LEVEL + 1) + level))
        of = places.select("lat", "lon", "n", nested_cell(side, level).alias("cell"))
        asked = leaves.join(groups, "a_cell").drop("a_cell")
        met += [join_small(of.withColumnRenamed("cell", "a_cell"), groups, "a_cell", "inner")
                .select("group", F.lit(True).alias("own"), "lat", "lon", "n"),
                join_small(of.withColumnRenamed("cell", "b_cell"), asked, "b_cell", "inner")
                .select("group", F.lit(False).alias("own"), "lat", "lon", "n")]
        divided = judged.where("case = 'divide'").select(F.col("a_cell").alias("a_parent"),
                                                         F.col("b_cell").alias("b_parent"))
        if divided.isEmpty():
            break
        level += 1
        cells = cut_lineage(cells_at(places, side, level))
        pairs = divided.join(one_side(cells, "a"), "a_parent").join(one_side(cells, "b"), "b_parent")

    listed = (reduce(DataFrame.unionByName, met).groupBy("group")
              .applyInArrow(lambda rows: _count_near(rows, eps_km), "lat double, lon double, listed long")
              .groupBy("lat", "lon").agg(F.sum("listed").alias("_listed")))
    total = (places.withColumn("cell", nested_cell(side, level)).join(sums, "cell").join(listed, ["lat", "lon"], "left")
             .select("lat", "lon", (F.col("known") + F.coalesce("_listed", F.lit(0))).alias("_all")))
    # Every point has counted itself.
    return points.select(id_col, "lat", "lon").join(total, ["lat", "lon"]).select(
        id_col, (F.col("_all") - 1).cast("long").alias("neighbours"))
