"""Distributed DBSCAN on the (ra, dec) plane.

Stars collapse into weighted distinct positions on a fine grid whose cells
have side ``eps / sqrt(2)``, so that all stars of a cell are within ``eps`` of
each other:

1. In a cell of ``min_samples`` stars or more every position is core. Only
   positions of sparser cells count their neighbours one by one, so a dense
   field costs about as many comparisons as it has stars.
2. The core positions of a cell are one node, named by the smallest core key.
   Two cells are linked when a core position of one is within ``eps`` of one of
   the other. The outermost positions of each cell settle most pairs; the rest
   compare the positions that lie close enough to the other cell.
3. Clusters are the connected components of these links, numbered 0, 1, ... by
   their smallest key. A non-core position within ``eps`` of a core one takes the
   lowest cluster number among those; everything else is noise, -1.

Tables of positions and cells grow with the catalog and pack well on disk, so
their size there says little about the memory they take. They are joined by
merging, never broadcast.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.operators.components import connected_components
from starframe.operators.ranking import global_row_number
from starframe.operators.spatial import distinct_positions, grid_cell
from starframe.session import stored

#: Cells that can hold a position within eps of one in the middle cell.
AROUND = [(dx, dy) for dx, dy in product(range(-2, 3), repeat=2)]


def _side(eps: float) -> float:
    """Side of the cells in which any two positions are within ``eps`` of each other."""
    return float(eps) / math.sqrt(2.0) * (1.0 - 1e-12)


def _within(a: tuple[Column, Column], b: tuple[Column, Column], eps: float) -> Column:
    dra, ddec = a[0] - b[0], a[1] - b[1]
    return dra * dra + ddec * ddec <= F.lit(float(eps) * float(eps))


def _near(few: DataFrame, many: DataFrame, eps: float) -> DataFrame:
    """Rows of ``few`` with every row of ``many`` within ``eps``, the latter's columns starting with ``n_``.

    A row only looks into the cells that its own circle of radius ``eps`` meets, about half of those around it.
    """
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in AROUND])
    probes = few.withColumn("o", F.explode(around))
    probes = probes.withColumn("px", F.col("fx") + F.col("o.dx")).withColumn("py", F.col("fy") + F.col("o.dy"))
    side = _side(eps)
    corner = [F.greatest(F.col(p) * side, F.least((F.col(p) + 1) * side, F.col(c))) for p, c in (("px", "ra"), ("py", "dec"))]
    # A little more than eps: cell bounds are rounded.
    probes = probes.where(_within((F.col("ra"), F.col("dec")), tuple(corner), eps * (1.0 + 1e-6)))
    targets = many.select(*(F.col(c).alias(f"n_{c}") for c in many.columns))
    return probes.join(targets.hint("merge"), (F.col("px") == F.col("n_fx")) & (F.col("py") == F.col("n_fy"))
                       & _within((F.col("ra"), F.col("dec")), (F.col("n_ra"), F.col("n_dec")), eps))


def _cell_links(core: DataFrame, eps: float) -> DataFrame:
    """Pairs (a, b) of nodes of which some core positions are within ``eps``."""
    at = F.struct("ra", "dec")
    outermost = {"west": F.min_by(at, "ra"), "east": F.max_by(at, "ra"),
                 "south": F.min_by(at, "dec"), "north": F.max_by(at, "dec")}
    cells = stored(core.groupBy("fx", "fy").agg(F.min("node").alias("node"),
                                                *(e.alias(side) for side, e in outermost.items())), "cells")
    onward = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in AROUND if (dx, dy) > (0, 0)])
    a = cells.select(*(F.col(c).alias(f"a_{c}") for c in cells.columns), F.explode(onward).alias("o"))
    b = cells.select(*(F.col(c).alias(f"b_{c}") for c in cells.columns))
    pairs = a.join(b.hint("merge"), (F.col("a_fx") + F.col("o.dx") == F.col("b_fx")) & (F.col("a_fy") + F.col("o.dy") == F.col("b_fy")))
    touching = reduce(or_, (_within((F.col(f"a_{p}.ra"), F.col(f"a_{p}.dec")), (F.col(f"b_{q}.ra"), F.col(f"b_{q}.dec")), eps)
                            for p, q in product(outermost, repeat=2)))
    pairs = stored(pairs.withColumn("touching", touching), "cell-pairs")

    def close_to(side: str, other: str) -> DataFrame:
        """Core positions of one cell of each open pair that are within reach of the other cell's extent."""
        points = core.select("fx", "fy", F.col("ra").alias(f"{side}_ra"), F.col("dec").alias(f"{side}_dec"))
        rows = pairs.where(~F.col("touching")).join(
            points.hint("merge"), (F.col(f"{side}_fx") == F.col("fx")) & (F.col(f"{side}_fy") == F.col("fy")))
        nearest = (F.greatest(F.col(f"{other}_west.ra"), F.least(F.col(f"{other}_east.ra"), F.col(f"{side}_ra"))),
                   F.greatest(F.col(f"{other}_south.dec"), F.least(F.col(f"{other}_north.dec"), F.col(f"{side}_dec"))))
        return rows.where(_within((F.col(f"{side}_ra"), F.col(f"{side}_dec")), nearest, eps)).select(
            "a_node", "b_node", f"{side}_ra", f"{side}_dec")

    open_pairs = close_to("a", "b").join(close_to("b", "a").hint("merge"), ["a_node", "b_node"]).where(
        _within((F.col("a_ra"), F.col("a_dec")), (F.col("b_ra"), F.col("b_dec")), eps))
    links = pairs.where("touching").select("a_node", "b_node").union(open_pairs.select("a_node", "b_node"))
    return links.toDF("a", "b").distinct()


def position_labels(cleaned: DataFrame, eps: float = 0.1, min_samples: int = 5,
                    key: str = "source_id") -> DataFrame:
    """(ra, dec, cluster, role) for every distinct position holding a core or border star.

    Every row of ``cleaned`` counts as a star of its own, so rows repeated at
    one position all count as neighbours. Positions absent here are noise.
    """
    side = _side(eps)
    positions = distinct_positions(cleaned.select(key, "ra", "dec"), key)
    positions = stored(positions.withColumn("fx", grid_cell(F.col("ra"), side))
                       .withColumn("fy", grid_cell(F.col("dec"), side)), "positions")
    stars = positions.groupBy("fx", "fy").agg(F.sum("w").alias("stars"))
    positions = stored(positions.join(stars.hint("merge"), ["fx", "fy"]), "positions")
    dense = F.col("stars") >= F.lit(int(min_samples))
    sparse = stored(_near(positions.where(~dense), positions, eps)
                    .groupBy("pid", "ra", "dec", "fx", "fy", "w").agg(F.sum("n_w").alias("neighbours")), "sparse")
    enough = F.col("neighbours") >= F.lit(int(min_samples))
    columns = ["pid", "ra", "dec", "fx", "fy"]
    core = positions.where(dense).select(*columns).union(sparse.where(enough).select(*columns))
    nodes = core.groupBy("fx", "fy").agg(F.min("pid").alias("node"))
    core = stored(core.join(nodes.hint("merge"), ["fx", "fy"]), "core")

    components = connected_components(_cell_links(core, eps), "a", "b").withColumnRenamed("node", "linked")
    labels = (core.select("node").distinct().join(components.hint("merge"), F.col("node") == F.col("linked"), "left")
              .select("node", F.coalesce("component", "node").alias("root")))
    labels = stored(labels, "components")
    numbered = global_row_number(labels.select("root").distinct(), "root", "cluster")
    clusters = labels.join(numbered.hint("merge"), "root").select("node", "cluster")
    core = core.join(clusters.hint("merge"), "node")
    # A position with no other one within reach can't be border.
    beside = sparse.where(~enough & (F.col("neighbours") > F.col("w"))).select(*columns)
    border = (_near(beside, core.select("ra", "dec", "fx", "fy", "cluster"), eps)
              .groupBy("ra", "dec").agg(F.min("n_cluster").alias("cluster")))
    return (core.select("ra", "dec", "cluster", F.lit("core").alias("role"))
            .union(border.select("ra", "dec", "cluster", F.lit("border"))))


def lowest_cluster_within(points: DataFrame, core: DataFrame, eps: float = 0.1) -> DataFrame:
    """(ra, dec, cluster) of the points within ``eps`` of a core star: the lowest cluster among those core stars.

    ``points`` holds distinct positions, ``core`` core stars with their cluster.
    All core stars of a cell are of one cluster and within reach of any point
    in it, so a point is only compared with those of nearby cells whose cluster
    is lower than that of its own cell.
    """
    side = _side(eps)
    points, core = (df.withColumns({"fx": grid_cell(F.col("ra"), side), "fy": grid_cell(F.col("dec"), side)}) for df in (points, core))
    cells = core.groupBy("fx", "fy").agg(F.min("cluster").alias("cluster"), F.min("ra").alias("west"), F.max("ra").alias("east"),
                                         F.min("dec").alias("south"), F.max("dec").alias("north"))
    cells = stored(cells, "core-cells")
    own = cells.select("fx", "fy", F.col("cluster").alias("own"))
    around = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in AROUND if (dx, dy) != (0, 0)]))
    # Each cell of core stars with the cells from which it can be reached.
    reach = cells.withColumn("o", around).select(
        (F.col("fx") + F.col("o.dx")).alias("px"), (F.col("fy") + F.col("o.dy")).alias("py"), *cells.columns)
    lower = points.join(own.hint("merge"), ["fx", "fy"], "left").withColumnsRenamed({"fx": "px", "fy": "py", "ra": "p_ra", "dec": "p_dec"})
    nearest = (F.greatest("west", F.least("east", "p_ra")), F.greatest("south", F.least("north", "p_dec")))
    point = (F.col("p_ra"), F.col("p_dec"))
    lower = lower.join(reach.hint("merge"), ["px", "py"]).where(
        (F.col("own").isNull() | (F.col("cluster") < F.col("own"))) & _within(point, nearest, eps))
    lower = (lower.select("p_ra", "p_dec", "fx", "fy", "cluster").join(core.select("fx", "fy", "ra", "dec").hint("merge"), ["fx", "fy"])
             .where(_within(point, (F.col("ra"), F.col("dec")), eps)).select(*point, "cluster"))
    found = points.join(own.hint("merge"), ["fx", "fy"]).select("ra", "dec", "own").union(lower)
    return found.groupBy("ra", "dec").agg(F.min("own").alias("cluster"))


def with_position_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``role`` to rows by their position; unlabelled rows are noise, -1."""
    return (rows.join(labels.hint("merge"), ["ra", "dec"], "left")
            .withColumn("cluster", F.coalesce(F.col("cluster"), F.lit(-1)).cast("long"))
            .withColumn("role", F.coalesce(F.col("role"), F.lit("noise"))))


def dbscan(cleaned: DataFrame, eps: float = 0.1, min_samples: int = 5,
           key: str = "source_id") -> DataFrame:
    """Label every star: (source_id, cluster, role) with role core, border or noise."""
    labels = position_labels(cleaned, eps, min_samples, key)
    return with_position_labels(cleaned.select(key, "ra", "dec"), labels).select(key, "cluster", "role")
