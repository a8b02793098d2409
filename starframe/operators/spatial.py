"""Spatial access: neighbour pairs on a grid, neighbour counts, cone search, sky layout.

Neighbour pairs are found without a Cartesian product: every position gets a
grid cell of side ``eps``; one side of the join is exploded to the 3x3 block
of cells around it, the join is an equi-join on the cell, and the exact
planar distance filters the candidates. Stars at an identical position are
first collapsed into one weighted position, so a dense field of repeated
positions costs its distinct positions, not its rows. Counting neighbours needs
no pairs: nested cells add up what lies within reach as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.functions.derive import angular_separation, angular_separation_cols
from starframe.operators.ranking import global_row_number
from starframe.session import stored

# Cells of the neighbour counts are halved at most so often: then about a million positions share one cell of side eps.
MOST_HALVINGS = 8


def distinct_positions(stars: DataFrame, key: str = "source_id") -> DataFrame:
    """One row per distinct (ra, dec): a unique pid and the weight w (stars there).

    pid ranks the positions by their smallest key (then ra, dec), so it is
    unique even where one key occurs at several positions, and ordering by
    pid orders by smallest key.
    """
    grouped = (stars.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
               .groupBy("ra", "dec")
               .agg(F.min(key).alias("_kmin"), F.count(F.lit(1)).alias("w")))
    return global_row_number(grouped, ["_kmin", "ra", "dec"], "pid").drop("_kmin")


def grid_cell(c, size: float):
    return F.floor(c / F.lit(float(size))).cast("long")


def neighbour_pairs(positions: DataFrame, eps: float = 0.1) -> DataFrame:
    """Ordered pairs (pid_a, pid_b, w_b) of positions within planar distance ``eps``.

    Each unordered pair appears in both directions and every position is
    paired with itself. Distance is sqrt(dra^2 + ddec^2) on degrees, with no
    wrap at ra 0/360.
    """
    cells = positions.select("pid", "ra", "dec", "w",
                             grid_cell(F.col("ra"), eps).alias("cx"),
                             grid_cell(F.col("dec"), eps).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = (cells.select(F.col("pid").alias("pid_a"), F.col("ra").alias("ra_a"),
                           F.col("dec").alias("dec_a"), "cx", "cy", F.explode(offsets).alias("o"))
              .select("pid_a", "ra_a", "dec_a", (F.col("cx") + F.col("o.dx")).alias("cx"),
                      (F.col("cy") + F.col("o.dy")).alias("cy")))
    targets = cells.select(F.col("pid").alias("pid_b"), F.col("ra").alias("ra_b"),
                           F.col("dec").alias("dec_b"), F.col("w").alias("w_b"), "cx", "cy")
    dra = F.col("ra_a") - F.col("ra_b")
    ddec = F.col("dec_a") - F.col("dec_b")
    return (probes.join(targets, ["cx", "cy"])
            .where(dra * dra + ddec * ddec <= F.lit(float(eps) * float(eps)))
            .select("pid_a", "pid_b", "w_b"))


def cell_offsets(spark: SparkSession, deepest: int) -> tuple[DataFrame, DataFrame]:
    """How cells lie to each other by their distance in cells, for cells of side eps, eps/2, ... eps/2^deepest.

    The first table lists the offsets at which two cells of a level lie wholly
    within eps of each other while the cells of the level above that hold them
    don't; ``px, py`` tell which half of its holder a cell is. The second lists
    the offsets at which some stars of two cells can be within eps and some not;
    of an offset and its opposite, ``way`` is 1 for one and -1 for the other.
    """
    def inside(level: int, dx: int, dy: int) -> bool:
        return (abs(dx) + 1) ** 2 + (abs(dy) + 1) ** 2 <= 4 ** level

    whole, partly = [], []
    for level in range(deepest + 1):
        reach = range(-(2 ** level) - 1, 2 ** level + 2)
        for dx, dy in ((dx, dy) for dx in reach for dy in reach):
            if inside(level, dx, dy):
                whole += [(level, px, py, dx, dy) for px in (0, 1) for py in (0, 1)
                          if not inside(level - 1, (px + dx) // 2, (py + dy) // 2)]
            elif max(abs(dx) - 1, 0) ** 2 + max(abs(dy) - 1, 0) ** 2 < 4 ** level:
                partly.append((level, dx, dy, ((dx, dy) > (0, 0)) - ((dx, dy) < (0, 0))))
    return (spark.createDataFrame(whole, "level int, px long, py long, dx long, dy long"),
            spark.createDataFrame(partly, "own int, dx long, dy long, way int"))


def neighbour_counts(cleaned: DataFrame, eps: float = 0.1, min_samples: int = 5,
                     key: str = "source_id", cell_stars: int = 16) -> DataFrame:
    """Per star with a position: neighbours within eps (itself included) and the core flag.

    Where a field is dense, its cells of side ``eps`` are halved until they
    hold about ``cell_stars`` positions. Cells that lie wholly within eps of
    each other add their counts; only stars of cells that eps cuts through are
    compared one by one. For a star in a field with n stars within eps that
    makes about sqrt(n * cell_stars) comparisons instead of n. Two stars whose
    cells are of the same size are compared once, and count for each other.
    """
    spark = cleaned.sparkSession
    stars = cleaned.select(key, "ra", "dec").where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    positions = stars.groupBy("ra", "dec").agg(F.count("*").alias("w")).withColumns(
        {"cx": grid_cell(F.col("ra"), eps), "cy": grid_cell(F.col("dec"), eps)})

    # Cells to halve, and for each cell how often it and those around it are halved, by their place around it; others aren't.
    halvings = F.least(F.ceil(F.log2(F.col("n") / cell_stars) / 2), F.lit(MOST_HALVINGS)).cast("int")
    dense = positions.groupBy("cx", "cy").agg(F.count("*").alias("n")).where(F.col("n") > cell_stars)
    sides = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1))))
    reach = (dense.select("cx", "cy", halvings.alias("level"), sides.alias("o"))
             .groupBy((F.col("cx") + F.col("o.x")).alias("cx"), (F.col("cy") + F.col("o.y")).alias("cy"))
             .agg(F.map_from_entries(F.collect_list(F.struct(_place(-F.col("o.x"), -F.col("o.y")), "level"))).alias("around")))
    around = F.coalesce("around", F.create_map().cast("map<int,int>"))
    placed = stored(positions.join(reach, ["cx", "cy"], "left").select(
        "ra", "dec", "w", "cx", "cy", around.alias("around"), F.coalesce(around[0], F.lit(0)).alias("own"),
        F.array_distinct(F.map_values(around)).alias("levels")), "positions")
    deepest = placed.agg(F.max("own")).first()[0] or 0
    whole, partly = cell_offsets(spark, deepest)
    per_eps = F.pow(F.lit(2.0), F.col("own"))

    def at(level: Column) -> list[Column]:
        # Powers of two are exact, so the cells of all levels nest.
        return [F.floor(F.col(c) / F.lit(float(eps)) * F.pow(F.lit(2.0), level)).alias(n) for c, n in (("ra", "x"), ("dec", "y"))]

    def gap(c: str, cell: str, step: str) -> Column:
        """From a star to the nearest edge of the cell that lies ``step`` cells off, in cells."""
        inner = F.col(c) / F.lit(float(eps)) * per_eps - F.col(cell)
        return F.greatest(F.col(step) - inner, inner - F.col(step) - 1, F.lit(0.0))

    # A star asks the cells that its circle touches, a little enlarged as cell bounds are rounded. Of two cells halved
    # alike, only the stars of one ask the other.
    touched = F.pow(gap("ra", "x", "dx"), 2) + F.pow(gap("dec", "y", "dy"), 2) <= per_eps * per_eps * (1 + 1e-6)
    x, y = F.col("x") + F.col("dx"), F.col("y") + F.col("dy")
    there = F.coalesce(F.col("around")[_place(F.floor(x / per_eps) - F.col("cx"), F.floor(y / per_eps) - F.col("cy"))], F.lit(0))
    asked = placed.select("ra", "dec", "w", "own", "cx", "cy", "around", *at(F.col("own"))).join(F.broadcast(partly), "own").where(
        touched & ((F.col("way") >= 0) | (there != F.col("own")))).select(
        F.col("ra").alias("ra_a"), F.col("dec").alias("dec_a"), F.col("w").alias("w_a"), "way", F.col("own").alias("level"),
        x.alias("x"), y.alias("y"))
    offered = placed.select("ra", "dec", "w", "own", F.explode(F.array_union(F.array(F.lit(0)), "levels")).alias("level"))
    same = F.col("own") == F.col("level")
    near = asked.join(offered.select("ra", "dec", "w", "own", "level", *at(F.col("level"))), ["level", "x", "y"]).where(
        (~same | (F.col("way") >= 0))
        & (F.pow(F.col("ra_a") - F.col("ra"), 2) + F.pow(F.col("dec_a") - F.col("dec"), 2) <= F.lit(float(eps) * float(eps))))
    one = F.struct(F.col("ra_a").alias("ra"), F.col("dec_a").alias("dec"), "w")
    other = F.struct("ra", "dec", F.col("w_a").alias("w"))
    counts = near.select(F.inline(F.when(same & (F.col("way") == 1), F.array(one, other)).otherwise(F.array(one))))
    if deepest:
        counts = counts.union(_whole_cells(placed, whole, at))
    counts = counts.groupBy("ra", "dec").agg(F.sum("w").alias("neighbours"))
    return (stars.join(counts, ["ra", "dec"])
            .select(key, F.col("neighbours").cast("long").alias("neighbours"),
                    (F.col("neighbours") >= F.lit(int(min_samples))).alias("core")))


def _place(x: Column, y: Column) -> Column:
    """Number of a cell among the nine around and including another; that one is 0."""
    return (3 * x + y).cast("int")


def _whole_cells(placed: DataFrame, whole: DataFrame, at) -> DataFrame:
    """For positions in halved cells, the stars of all cells that lie wholly within reach: (ra, dec, w)."""
    steps = F.explode(F.sequence(F.lit(1), F.array_max("levels")))
    cells = stored(placed.where(F.size("levels") > 0).select("ra", "dec", "w", "own", steps.alias("level"))
                   .groupBy("level", *at(F.col("level"))).agg(F.sum("w").alias("w"), F.max("own").alias("own")), "cells")
    wanted = (cells.where("own >= level").withColumns({"px": F.pmod("x", F.lit(2)), "py": F.pmod("y", F.lit(2))})
              .join(F.broadcast(whole), ["level", "px", "py"])
              .select("level", F.col("x").alias("ax"), F.col("y").alias("ay"), (F.col("x") + F.col("dx")).alias("x"),
                      (F.col("y") + F.col("dy")).alias("y")))
    added = (wanted.join(cells.select("level", "x", "y", "w"), ["level", "x", "y"])
             .groupBy("level", F.col("ax").alias("x"), F.col("ay").alias("y")).agg(F.sum("w").alias("w")))
    inner = placed.where("own > 0").select("ra", "dec", F.explode(F.sequence(F.lit(1), "own")).alias("level"))
    return inner.select("ra", "dec", "level", *at(F.col("level"))).join(added, ["level", "x", "y"]).select("ra", "dec", "w")


def dec_window_filter(dec0: float, radius_deg: float, dec_col: str = "dec"):
    """A declination bound implied by a cone: a prefilter that Parquet can push down.

    Any star within ``radius_deg`` of the centre has dec in
    [dec0 - radius, dec0 + radius]; bounds at or beyond a pole are dropped.
    """
    c = F.col(dec_col)
    cond = F.lit(True)
    lo, hi = dec0 - radius_deg, dec0 + radius_deg
    if lo > -90.0:
        cond = cond & (c >= F.lit(lo))
    if hi < 90.0:
        cond = cond & (c <= F.lit(hi))
    return cond


def in_dec_range(df: DataFrame, lo: float, hi: float, cell_deg: float = 1.0) -> DataFrame:
    """Rows with ``lo <= dec <= hi``; of a table stored by ``sky_cell_layout`` only the bands it overlaps are read."""
    rows = df.where((F.col("dec") >= F.lit(float(lo))) & (F.col("dec") <= F.lit(float(hi))))
    if "dec_band" not in df.columns:
        return rows
    return rows.where(F.col("dec_band").between(math.floor(lo / cell_deg), math.floor(hi / cell_deg)))


def cone_search(df: DataFrame, ra0: float, dec0: float, radius_deg: float,
                key: str = "source_id") -> DataFrame:
    """Every star within ``radius_deg`` great-circle degrees of (ra0, dec0), with its separation.

    The declination window is applied first; on a table stored by
    ``sky_cell_layout`` it prunes whole declination bands.
    """
    sep = angular_separation(F.col("ra"), F.col("dec"), ra0, dec0)
    rows = df.where(dec_window_filter(dec0, radius_deg))
    if "dec_band" in df.columns:
        rows = in_dec_range(rows, max(-90.0, dec0 - radius_deg), min(90.0, dec0 + radius_deg))
    return (rows.select(key, "ra", "dec", sep.alias("separation_deg"))
            .where(F.col("separation_deg") <= F.lit(float(radius_deg))))


#: Search cells have sides of 45 degrees, a quarter of that, and so on, this many times.
FINEST_CELLS = 9


def search_cell(ra: Column, dec: Column, level: Column) -> list[Column]:
    """(row, column) of a position in the search cells of a level, which are about as wide as high at every declination."""
    row = F.floor((dec + 90) / _side(level))
    return [row.alias("row"), F.floor(F.pmod(ra, F.lit(360.0)) / 360 * _columns(row, level)).alias("column")]


def _side(level: Column) -> Column:
    return 45 / F.pow(F.lit(4.0), level)


def _columns(row: Column, level: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians((row + 0.5) * _side(level) - 90)) / _side(level)))


def cone_cells(cones: DataFrame) -> DataFrame:
    """The search cells each cone touches, beside its own columns: ``level, row, column``.

    ``cones`` has ``ra0, dec0, radius``. Cells are one to four times as wide as
    the cone's radius, so a cone touches a handful of them, however small or
    wide it is. Cones without a centre, or with a missing or negative radius,
    touch none.
    """
    slack = 1e-7
    usable = F.lit(True)
    for c in ("ra0", "dec0", "radius"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    low = F.greatest(F.lit(-90.0), F.col("dec0") - F.col("radius") - slack)
    high = F.least(F.lit(90.0), F.col("dec0") + F.col("radius") + slack)
    level = F.least(F.greatest(F.floor(F.log2(45 / F.greatest("radius", F.lit(1e-9))) / 2), F.lit(0)), F.lit(FINEST_CELLS)).cast("int")
    # Half the width in ra; a cone over a pole reaches all of it.
    reach = F.sin(F.radians(F.least("radius", F.lit(90.0)))) / F.cos(F.radians("dec0"))
    polar = (F.abs("dec0") + F.col("radius") >= 90.0) | (reach >= 1)
    width = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.when(~polar, reach))) + slack)
    rows = (cones.where(usable & (F.col("radius") >= 0) & (low <= high)).withColumn("level", level)
            .withColumn("row", F.explode(F.sequence(F.floor((low + 90) / _side(F.col("level"))), F.floor((high + 90) / _side(F.col("level")))))))
    columns, centre = _columns(F.col("row"), F.col("level")), F.pmod("ra0", F.lit(360.0))
    across = F.when(width >= 180.0, F.sequence(F.lit(0).cast("long"), columns - 1)).otherwise(F.array_distinct(F.transform(
        F.sequence(F.floor((centre - width) / 360 * columns), F.floor((centre + width) / 360 * columns)),
        lambda x: F.pmod(x, columns))))
    return rows.withColumn("column", F.explode(across))


def cone_search_batch(layout: DataFrame, cones: DataFrame, key: str = "source_id") -> DataFrame:
    """All stars within each cone of ``cones`` (request_id, ra, dec, radius_deg).

    ``layout`` is a table stored by ``sky_cell_layout``; only the bands that
    some cone overlaps are read. Cones and stars meet in cells sized to the
    cone, so a small cone in a dense field meets the stars around it only.
    """
    wanted = stored(cone_cells(cones.select("request_id", F.col("ra").alias("ra0"), F.col("dec").alias("dec0"),
                                            F.col("radius_deg").alias("radius"))), "cones")
    levels = [r.level for r in wanted.select("level").distinct().collect()]  # ten at most
    stars = layout.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    if "dec_band" in layout.columns:
        low, high = (F.greatest(F.least(F.col("dec0") + side * (F.col("radius") + 1e-7), F.lit(90.0)), F.lit(-90.0)) for side in (-1, 1))
        bands = wanted.select(F.explode(F.sequence(dec_band(low), dec_band(high))).alias("b")).distinct()
        stars = stars.where(F.col("dec_band").isin([r.b for r in bands.collect()]))  # 181 bands at most
    stars = stars.select(key, "ra", "dec", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
    separation = angular_separation_cols(F.col("ra"), F.col("dec"), F.col("ra0"), F.col("dec0"))
    return (stars.select(key, "ra", "dec", "level", *search_cell(F.col("ra"), F.col("dec"), F.col("level")))
            .join(wanted, ["level", "row", "column"]).where(separation <= F.col("radius"))
            .select("request_id", key, separation.alias("separation_deg")))


def crossmatch(stars: DataFrame, catalog: DataFrame, radius_deg: float = 1 / 3600, key: str = "source_id") -> DataFrame:
    """The nearest catalog star of each star within ``radius_deg``, by position alone.

    Returns the star's key, ``neighbours`` (catalog stars within the radius),
    ``match_id`` and ``separation_deg`` of the nearest (the smallest key of
    equally near ones), and ``mates``: how many other stars have the same match.
    """
    around = stars.select(F.col(key).alias("request_id"), "ra", "dec", F.lit(float(radius_deg)).alias("radius_deg"))
    near = cone_search_batch(catalog, around, key).groupBy("request_id").agg(
        F.count("*").alias("neighbours"), F.min(F.struct("separation_deg", key)).alias("nearest"))
    near = stored(near.select(F.col("request_id").alias("of"), "neighbours", F.col(f"nearest.{key}").alias("match_id"), "nearest.separation_deg"),
                  "matches")
    mates = near.groupBy(F.col("match_id").alias("shared")).agg((F.count("*") - 1).alias("mates"))
    matched = near.join(mates, F.col("match_id") == F.col("shared"))
    return stars.select(key).join(matched, F.col(key) == F.col("of"), "left").select(
        key, F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), "match_id", "separation_deg",
        F.coalesce("mates", F.lit(0)).cast("long").alias("mates"))


def dec_band(dec, cell_deg: float = 1.0):
    """floor(dec / cell_deg) in doubles; NULL for a NULL dec."""
    return F.floor(dec / F.lit(float(cell_deg))).cast("int")


def sky_cell_layout(df: DataFrame, target: str, cell_deg: float = 1.0,
                    max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write the catalog partitioned by declination band, rows sorted by ra within a band.

    Range partitioning on (dec_band, ra) splits a crowded band over several
    tasks, each writing an ra-contiguous file into the band's folder, so a
    band that holds a large share of the stars is not written by one task.
    Returns the table read back from ``target``.
    """
    banded = df.withColumn("dec_band", dec_band(F.col("dec"), cell_deg))
    (banded.repartitionByRange("dec_band", "ra")
     .sortWithinPartitions("dec_band", "ra")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("dec_band").parquet(target))
    return read_sky_cells(df.sparkSession, target)


def read_sky_cells(spark, target: str) -> DataFrame:
    """The table ``sky_cell_layout`` wrote; a filter on dec_band prunes its folders."""
    back = spark.read.parquet(target)
    return back.withColumn("dec_band", F.col("dec_band").cast("int"))
