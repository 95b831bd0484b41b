"""Exact density clustering (DBSCAN) of points by great-circle distance.

Rules: a point is core when at least ``min_samples`` points, itself
included, lie within ``eps_km``; clusters are the connected components of
core points linked within ``eps_km``; a non-core point within ``eps_km`` of a
core joins the lowest-numbered such cluster; all else is noise (-1).
Clusters are numbered 0, 1, ... by their first core point in a given order.

The plan never lists all pairs of neighbours (dense places have hundreds of
millions), and it never copies points to the cells around them.  Points are
placed on a cubic grid over the unit sphere whose cells are small enough that
all points of a cell are neighbours (cell side = chord(eps) / 1.75, so any
neighbour lies within two cells on each axis):

* a cell with at least ``min_samples`` points is dense: all core, without any test;
* the few points of sparser cells are held against the boxes of the cells around
  them, and against single points only where a box is partly within reach;
* clusters are connected components over *cells*: two cells are linked when
  some pair of their core points is within eps (Gan and Tao, SIGMOD 2015);
* a non-core point takes the lowest cluster among core cells it reaches.

Whether two dense cells are linked is settled by ever smaller boxes: one pair of
boxes wholly within eps links them, and boxes farther apart drop out.

The points are written once.  All that moves between tasks after that is one row for
each cell, and the points of sparse cells.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import ClusterParams
from roadpulse.functions.geo import chord_for_km, haversine_km, unit_vector
from roadpulse.operators.components import connected_components
from roadpulse.operators.lookup import is_small
from roadpulse.operators.range_count import LAST_LEVEL, box_distances, nested_cell
from roadpulse.operators.sequence import with_sequence
from roadpulse.sources.storage import cut_lineage

_OFF = 1 << 20
_BITS = 21
_SLACK = 1e-9
# Neighbouring cells find each other in blocks of so many cells on each axis.
_BLOCK = 8
# Each round of division halves the boxes so many times.
_STEP = 2


def _pack(cx: Column, cy: Column, cz: Column) -> Column:
    return (F.shiftleft(cx + _OFF, 2 * _BITS) + F.shiftleft(cy + _OFF, _BITS) + (cz + _OFF)).cast("long")


def _axes(cell: str) -> list[Column]:
    mask = F.lit((1 << _BITS) - 1)
    return [F.shiftright(cell, 2 * _BITS), F.shiftright(cell, _BITS).bitwiseAND(mask), F.col(cell).bitwiseAND(mask)]


def _lookup(df: DataFrame) -> DataFrame:
    """The table, sent whole to every task where it is small."""
    return F.broadcast(df) if is_small(df) else df


def _box() -> Column:
    return F.struct(*[f(a).alias(f"{name}_{a}") for a in "xyz" for name, f in (("lo", F.min), ("hi", F.max))])


def _nearby(cells: DataFrame, others: DataFrame, part: list[str]) -> DataFrame:
    """(cell, other) for different cells at most two apart on every axis."""
    def block(shifts) -> Column:
        return F.struct(*[F.floor((c + s) / _BLOCK).alias(f"b{i}") for i, (c, s) in enumerate(zip(_axes("cell"), shifts))])

    a = cells.select(*part, "cell", block((0, 0, 0)).alias("_block"))
    b = others.select(*part, F.col("cell").alias("other"), F.explode(F.array_distinct(
        F.array(*[block(s) for s in product((-2, 2), repeat=3)]))).alias("_block"))
    pairs = a.join(b, [*part, "_block"]).where(F.col("cell") != F.col("other"))
    for i, j in zip(_axes("cell"), _axes("other")):
        pairs = pairs.where(F.abs(i - j) <= 2)
    return pairs.drop("_block")


def _links(placed: DataFrame, dense: DataFrame, part: list[str], side: float, eps: float, few: int) -> DataFrame:
    """(cell, other) for dense cells that have a pair of points within eps."""
    chord = chord_for_km(eps)
    near, surely = (chord * (1 + _SLACK)) ** 2, (chord * (1 - _SLACK)) ** 2
    both = [*part, "cell", "other"]

    def sides(boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
        a = boxes.select(*part, "cell", *[F.col(c).alias(f"a_{c}") for c in ("sub", "parent", "n", "box")])
        b = boxes.select(*part, F.col("cell").alias("other"),
                         *[F.col(c).alias(f"b_{c}") for c in ("sub", "parent", "n", "box")])
        return a, b

    level = 0
    a, b = sides(dense.select(*part, "cell", F.lit(0).alias("sub"), F.lit(0).alias("parent"), "n", "box"))
    pairs = (_nearby(dense, dense, part).where(F.col("cell") < F.col("other"))
             .join(_lookup(a), [*part, "cell"]).join(_lookup(b), [*part, "other"]))
    found = []
    while True:
        least, most = box_distances(F.col("a_box"), F.col("b_box"))
        judged = cut_lineage(pairs.where(least <= near).select(
            *both, "a_sub", "b_sub", (F.col("a_n") * F.col("b_n")).alias("tests"), (most <= surely).alias("linked")))
        linked = judged.where("linked").select(*both).distinct()
        found.append(linked)
        open_pairs = cut_lineage(judged.join(linked, both, "left_anti"))
        tests = open_pairs.agg(F.sum(F.col("tests").cast("double"))).first()[0]
        if tests is None:
            break
        # Only cells with an open question are read again.
        asked = open_pairs.select(*part, "cell").unionByName(
            open_pairs.select(*part, F.col("other").alias("cell"))).distinct()
        rows = placed.join(_lookup(asked), [*part, "cell"], "left_semi")
        sub = nested_cell(side, level) if level else F.lit(0)
        if tests <= few or level >= LAST_LEVEL:
            rows = rows.select(*part, "cell", sub.alias("sub"), "lat", "lon").distinct()
            p = rows.withColumnsRenamed({"sub": "a_sub"})
            q = rows.withColumnsRenamed({"cell": "other", "sub": "b_sub", "lat": "_lat", "lon": "_lon"})
            found.append(open_pairs.join(p, [*part, "cell", "a_sub"]).join(q, [*part, "other", "b_sub"])
                         .where(haversine_km("lat", "lon", "_lat", "_lon") <= eps).select(*both).distinct())
            break
        level += _STEP
        boxes = rows.groupBy(*part, "cell", nested_cell(side, level).alias("sub")).agg(
            F.count(F.lit(1)).alias("n"), _box().alias("box"))
        up = F.struct(*[F.floor(F.col(f"sub.c{x}") / 2**_STEP).cast("long").alias(f"c{x}") for x in "xyz"])
        a, b = sides(cut_lineage(boxes.withColumn("parent", up if level > _STEP else F.lit(0))))
        pairs = (open_pairs.select(*both, F.col("a_sub").alias("a_parent"), F.col("b_sub").alias("b_parent"))
                 .join(a, [*part, "cell", "a_parent"]).join(b, [*part, "other", "b_parent"]))
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    return edges


def spatial_dbscan(points: DataFrame, params: ClusterParams = ClusterParams(),
                   id_col: str = "incident_id", order_cols=("timestamp", "incident_id"),
                   within: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label every point with its cluster number or -1; returns (id_col, cluster_id) and the columns ``keep``.

    ``points`` needs ``id_col`` (unique), lat, lon (degrees, not null) and the
    columns of ``order_cols``, which must give a total order.

    With ``within``, the points of each value of that column are clustered on their
    own, all in one job.  An id may then recur under other values, clusters are numbered
    by value first, and the column is returned too.
    """
    part = [within] if within else []
    keys, point = [*part, "cell"], [*part, id_col]

    def node(cell: str) -> Column:
        return F.struct(F.col(within).alias("part"), F.col(cell).alias("cell")) if within else F.col(cell)

    eps, min_pts = float(params.eps_km), int(params.min_samples)
    chord = chord_for_km(eps)
    side = chord / 1.75
    if 1.0 / side >= _OFF - 4:
        raise ValueError("eps_km is too small for the grid (must be at least about 11 m)")
    near, surely = (chord * (1 + _SLACK)) ** 2, (chord * (1 - _SLACK)) ** 2
    xyz = dict(zip("xyz", unit_vector("lat", "lon")))
    names = list(dict.fromkeys([*point, *order_cols, "lat", "lon", *keep]))
    base = cut_lineage(points.select(*names, _pack(*[F.floor(v / side) for v in xyz.values()]).alias("cell")))
    placed = base.withColumns(xyz)
    cells = cut_lineage(placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(order_cols[0]).alias("earliest"), _box().alias("box")))
    dense, thin = cells.where(F.col("n") >= min_pts), cells.where(F.col("n") < min_pts)

    # Points of sparse cells against the dense cells around them: how many points of each they reach.
    sparse = cut_lineage(placed.join(_lookup(thin.select(*keys, "n")), keys))
    around = _nearby(thin, dense, part).join(
        dense.select(*part, F.col("cell").alias("other"), F.col("n").alias("rows"), "box"), [*part, "other"])
    own = F.struct(*[F.col(a).alias(f"{end}_{a}") for a in "xyz" for end in ("lo", "hi")])
    least, most = box_distances(own, F.col("box"))
    held = cut_lineage(sparse.join(around, keys).where(least <= near).select(
        *point, "cell", "other", "lat", "lon", "rows", (most <= surely).alias("whole")))
    partly = held.where(~F.col("whole")).select(*point, F.col("cell").alias("own"), F.col("other").alias("cell"),
                                               F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    counted = (base.select(*keys, "lat", "lon").join(_lookup(partly), keys)
               .where(haversine_km("_lat", "_lon", "lat", "lon") <= eps)
               .groupBy(*point, F.col("own").alias("cell"), F.col("cell").alias("other"))
               .agg(F.count(F.lit(1)).alias("rows")))
    reached = cut_lineage(held.where("whole").select(*point, "cell", "other", "rows").unionByName(counted))

    # Points of sparse cells against each other: pairs within reach in different cells.
    q = sparse.select(*part, F.col(id_col).alias("_id"), F.col("cell").alias("other"),
                      F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    met = cut_lineage(sparse.select(*point, "cell", "lat", "lon").join(_nearby(thin, thin, part), keys)
                      .join(q, [*part, "other"]).where(haversine_km("lat", "lon", "_lat", "_lon") <= eps)
                      .select(*point, "cell", "_id", "other"))
    seen = (reached.select(*point, "rows").unionByName(met.select(*point, F.lit(1).cast("long").alias("rows")))
            .groupBy(*point).agg(F.sum("rows").alias("around")))
    core = cut_lineage(sparse.join(seen, point, "left")
                       .where(F.col("n") + F.coalesce("around", F.lit(0)) >= min_pts)
                       .select(*dict.fromkeys([*point, "cell", *order_cols])))

    # Links between cells with core points, and their components.
    met_core = cut_lineage(met.join(core.select(*part, F.col(id_col).alias("_id")), [*part, "_id"], "left_semi"))
    edges = _links(placed, dense, part, side, eps, params.chunk_size ** 2)
    for some in (reached, met_core):
        edges = edges.unionByName(some.join(core.select(*point), point, "left_semi").select(*part, "cell", "other"))
    nodes = dense.select(*keys).unionByName(core.select(*keys)).distinct()
    comps = cut_lineage(connected_components(edges.select(node("cell").alias("src"), node("other").alias("dst")),
                                             nodes.select(node("cell").alias("node"))))
    of_cell = nodes.withColumn("node", node("cell")).join(comps, "node").drop("node")

    # Number clusters by their first core point in the given order: only points of a component's
    # earliest value of the first column are compared whole.
    first = order_cols[0]
    begun = (dense.select(*keys, F.col("earliest").alias("_first"))
             .unionByName(core.select(*keys, F.col(first).alias("_first"))).join(of_cell, keys)
             .groupBy("component").agg(F.min("_first").alias("_first")))
    starts = cut_lineage(of_cell.join(begun, "component"))
    all_core = [base.join(_lookup(starts.join(dense.select(*keys), keys, "left_semi")), keys),
                core.join(starts, keys)]
    earliest = [c.where(F.col(first) == F.col("_first")).select("component", F.struct(*order_cols).alias("first"))
                for c in all_core]
    firsts = earliest[0].unionByName(earliest[1]).groupBy("component").agg(F.min("first").alias("first"))
    order = ["component.part", "first"] if within else ["first"]
    numbered = with_sequence(firsts, order, "cluster_id", 0).select("component", "cluster_id")
    cluster = cut_lineage(of_cell.join(numbered, "component").select(*keys, "cluster_id"))

    # A point of a sparse cell takes the lowest cluster it reaches; for a core point there is only one.
    touched = (sparse.select(*point, F.col("cell").alias("other")).unionByName(reached.select(*point, "other"))
               .unionByName(met_core.select(*point, "other")))
    lowest = (touched.join(cluster.withColumnRenamed("cell", "other"), [*part, "other"])
              .groupBy(*point).agg(F.min("cluster_id").alias("cluster_id")))
    out = list(dict.fromkeys([*point, *keep, "cluster_id"]))
    noise = F.coalesce("cluster_id", F.lit(-1).cast("long"))
    return (base.join(_lookup(cluster.join(dense.select(*keys), keys, "left_semi")), keys).select(*out)
            .unionByName(sparse.join(lowest, point, "left").withColumn("cluster_id", noise).select(*out)))
