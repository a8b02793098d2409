"""Catalog lookup jobs: range lookups, key pages, cone searches, density counts and clusters.

``lookup_batch`` answers requests of all kinds together: every star offers the
measure that each kind of lookup compares, and meets the broadcast requests
whose range touches its bin of that measure (cones: its search cell) in a hash
join. Each task keeps only the smallest keys of a request before anything is
shuffled, and a large catalog is searched in slices of ascending keys, so a
request that matches most of it is done after the first.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starframe.functions.cleaning import raw_range_prefilter
from starframe.functions.derive import angular_separation_cols
from starframe.operators import lookups
from starframe.operators.dbscan import dbscan
from starframe.operators.spatial import cone_cells, cone_search as cone, neighbour_counts as counts, search_cell
from starframe.plans.catalog import cleaned_archive
from starframe.plans.sql_common import with_cleaned
from starframe.schema import ARCHIVE_COLUMNS
from starframe.session import stored
from starframe.sources.tables import archive_sources, lookup_requests

# The two cone searches the catalog's examples run: (ra0, dec0, radius_deg).
CONE_EXAMPLES = [(131.52, 17.46, 0.25), (10.0, -30.0, 2.0)]

# About so many requests are broadcast and answered in one scan of the catalog.
REQUESTS_PER_SCAN = 10_000

# Requests for more rows than this are ranked apart: Spark drops surplus matches early up to this limit only.
MANY_ROWS = 1_000

# Bins by which stars and range lookups meet, over the cleaned range of the measure that each kind compares.
BINS = 32
BINNED_RANGES = {
    "magnitude": (3.0, 21.0),
    "temperature": (0.0, 15_000.0),
    "distance": (0.0, 50_000.0),
    "high_motion": (-200.0, 200.0),
    "bright_nearby": (3.0, 21.0),
}

# Default bounds of each lookup kind: (lo, hi).
LOOKUP_DEFAULTS = {
    "magnitude": (5.0, 15.0),
    "temperature": (5000.0, 7000.0),
    "distance": (0.0, 1000.0),
    "high_motion": (100.0, None),
    "bright_nearby": (10.0, 100.0),
}


def stars_by_magnitude(spark: SparkSession, tables_dir: str, lo: float = 5.0, hi: float = 15.0) -> DataFrame:
    rows = cleaned_archive(spark, tables_dir, prefilter=raw_range_prefilter("phot_g_mean_mag", lo, hi))
    return lookups.stars_by_magnitude(rows, lo, hi)


def stars_by_temperature(spark: SparkSession, tables_dir: str, lo: float = 5000.0,
                         hi: float = 7000.0) -> DataFrame:
    rows = cleaned_archive(spark, tables_dir, prefilter=raw_range_prefilter("teff_gspphot", lo, hi))
    return lookups.stars_by_temperature(rows, lo, hi)


def stars_by_distance(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 1000.0) -> DataFrame:
    rows = cleaned_archive(spark, tables_dir, prefilter=raw_range_prefilter("distance_gspphot", lo, hi))
    return lookups.stars_by_distance(rows, lo, hi)


def stars_high_proper_motion(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    either = raw_range_prefilter("pmra", threshold, None) | raw_range_prefilter("pmdec", threshold, None)
    return lookups.stars_high_proper_motion(cleaned_archive(spark, tables_dir, prefilter=either), threshold)


def stars_bright_nearby(spark: SparkSession, tables_dir: str, max_mag: float = 10.0,
                        max_dist: float = 100.0) -> DataFrame:
    both = raw_range_prefilter("phot_g_mean_mag", None, max_mag) & raw_range_prefilter(
        "distance_gspphot", None, max_dist)
    return lookups.stars_bright_nearby(cleaned_archive(spark, tables_dir, prefilter=both), max_mag, max_dist)


def keyset_page(spark: SparkSession, tables_dir: str, after: int = 0, n: int = 10_000) -> DataFrame:
    """The next ``n`` complete archive rows after the key ``after``, stored values unchanged."""
    return lookups.keyset_page(archive_sources(spark, tables_dir).select(*ARCHIVE_COLUMNS), after, n)


def cone_search(spark: SparkSession, tables_dir: str,
                cones: list[tuple[float, float, float]] | None = None) -> DataFrame:
    """Every star within each cone; the examples' two cones by default (their union)."""
    out = None
    for ra0, dec0, radius in cones or CONE_EXAMPLES:
        window = raw_range_prefilter("dec", dec0 - radius, dec0 + radius)
        hits = cone(cleaned_archive(spark, tables_dir, prefilter=window), ra0, dec0, radius)
        out = hits if out is None else out.unionByName(hits)
    return out.dropDuplicates(["source_id"])


def neighbour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts(cleaned_archive(spark, tables_dir))


def dbscan_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dbscan(cleaned_archive(spark, tables_dir))


# --- a batch of lookups ----------------------------------------------------------

def normalised_kind(c: Column) -> Column:
    """Trimmed, lower-cased, inner spaces turned into underscores."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", "_")


def _default(which: int) -> Column:
    """The default bound of the request's kind; NULL where it has none."""
    bounds = [F.when(F.col("kind") == kind, F.lit(default[which]).cast("double"))
              for kind, default in LOOKUP_DEFAULTS.items()]
    return F.coalesce(*bounds)


def _bin(kind: str, value: Column) -> Column:
    """Number of the bin a compared value lies in; outer bins are open. Distances are binned by their logarithm."""
    low, high = BINNED_RANGES[kind]
    if kind == "distance":
        value, high = F.log1p(F.greatest(value, F.lit(0.0))), math.log1p(high)
    return F.greatest(F.least(F.floor((value - low) / ((high - low) / BINS)), F.lit(BINS - 1)), F.lit(0)).cast("int")


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with their defaults filled in, once per bin or search cell in which they can find stars."""
    asked = requests.select(
        "request_id", "limit", "kind", F.coalesce("lo", _default(0)).alias("lo"), F.coalesce("hi", _default(1)).alias("hi"),
        F.col("ra").alias("ra0"), F.col("dec").alias("dec0"), F.col("radius_deg").alias("radius"))
    cones = cone_cells(asked.where("kind = 'cone'"))
    ranged = asked.where(F.col("kind").isin(*BINNED_RANGES))
    bins = F.coalesce(*(F.when(F.col("kind") == kind, F.struct(
        (F.lit(0) if kind == "bright_nearby" else _bin(kind, F.col("lo"))).alias("first"),
        (F.lit(BINS - 1) if kind == "high_motion" else _bin(kind, F.col("lo" if kind == "bright_nearby" else "hi"))).alias("last")))
        for kind in BINNED_RANGES))
    inside = F.explode(F.when(bins["first"] <= bins["last"], F.sequence(bins["first"].cast("long"), bins["last"].cast("long"))))
    ranged = ranged.select("*", F.lit(-1).alias("level"), inside.alias("row"), F.lit(0).cast("long").alias("column"))
    return ranged.unionByName(cones).withColumnRenamed("kind", "asked")


def _offered(stars: DataFrame, levels: list[int]) -> DataFrame:
    """One row per star and kind of lookup, with the one or two measures that the kind compares and their bin or cell."""
    measures = {
        "magnitude": ("phot_g_mean_mag", None), "temperature": ("teff_gspphot", None),
        "distance": ("distance_gspphot", None), "high_motion": (F.greatest("pmra", "pmdec"), None),
        "bright_nearby": ("phot_g_mean_mag", "distance_gspphot"),
    }

    def offer(kind, v, w, level, row, column):
        return F.struct(F.lit(kind).alias("asked"), v.alias("v"), w.alias("w"), F.lit(level).alias("level"),
                        row.cast("long").alias("row"), column.cast("long").alias("column"))

    offers = []
    for kind, (v, w) in measures.items():
        v = F.col(v) if isinstance(v, str) else v
        offers.append(offer(kind, v, F.col(w) if w else F.lit(None).cast("double"), -1, _bin(kind, v), F.lit(0)))
    for level in levels:
        offers.append(offer("cone", F.col("ra"), F.col("dec"), level, *search_cell(F.col("ra"), F.col("dec"), F.lit(level))))
    return stars.select("source_id", F.inline(F.array(*offers))).where(F.col("v").isNotNull())


def _matches(offered: DataFrame, asked: DataFrame) -> DataFrame:
    v, w, kind = F.col("v"), F.col("w"), F.col("asked")
    within = (F.when(kind == "cone", angular_separation_cols(v, w, F.col("ra0"), F.col("dec0")) <= F.col("radius"))
              .when(kind == "bright_nearby", (v < F.col("lo")) & (w < F.col("hi")))
              .when(kind == "high_motion", v >= F.col("lo"))
              .otherwise(v.between(F.col("lo"), F.col("hi"))))
    return (offered.join(F.broadcast(asked), ["asked", "level", "row", "column"]).where(within)
            .select("request_id", "limit", "source_id"))


def first_per_request(matches: DataFrame, most: int, salts: int) -> DataFrame:
    """Each request's first ``limit`` matches by key, ranked 1, 2, ...; no limit exceeds ``most``.

    The constant bound lets every task drop later matches before the shuffle
    (Spark does so for up to 1,000 rows a request). Matches are first ranked
    in ``salts`` groups by a hash of the key, so that a larger limit doesn't
    bring all matches of a request into one task either.
    """
    salted = matches.withColumn("_salt", F.pmod(F.xxhash64("source_id"), F.lit(int(salts))))
    local = Window.partitionBy("request_id", "_salt").orderBy("source_id")
    kept = (salted.withColumn("_r", F.row_number().over(local))
            .where((F.col("_r") <= F.lit(int(most))) & (F.col("_r") <= F.col("limit"))).drop("_r", "_salt"))
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy("source_id")))
    return (ranked.where(F.col("rank") <= F.col("limit"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "source_id"))


def answered_in_slice(requests: DataFrame, stars: DataFrame) -> DataFrame:
    """The first matches of each request among ``stars``: (request_id, rank, source_id).

    Requests are answered in blocks of about ``REQUESTS_PER_SCAN``, each in one
    scan. Those that want many rows are kept apart, so that the others still
    drop their surplus matches before the shuffle.
    """
    salts = int(stars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = F.col("limit") > MANY_ROWS
    answers = []
    for size in requests.groupBy(many.alias("many")).agg(F.count("*").alias("n"), F.max("limit").alias("most")).collect():
        group, blocks = requests.where(many == size.many), size.n // REQUESTS_PER_SCAN + 1
        for i in range(blocks):
            asked = _asked(group.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == i))
            levels = sorted(r.level for r in asked.where("level >= 0").select("level").distinct().collect())  # ten at most
            answers.append(first_per_request(_matches(_offered(stars, levels), asked), size.most, salts))
    return reduce(DataFrame.union, answers)


def key_slices(stars: DataFrame, first_slice: int) -> list[tuple[int | None, int | None]]:
    """Bounds (above, up to) of key slices that cover all stars; the first has about ``first_slice``, each later one 16 times more."""
    share, shares = first_slice / max(stars.count(), 1), []
    while share < 0.5:
        shares.append(share)
        share *= 17
    bounds = stars.agg(F.percentile_approx("source_id", shares, 10_000).alias("b")).first().b if shares else []
    bounds = sorted(set(bounds or []))
    return list(zip([None, *bounds], [*bounds, None]))


def lookup_batch_from(requests: DataFrame, cleaned: DataFrame, first_slice: int = 2_000_000) -> DataFrame:
    """Answer a batch of (request_id, lookup, lo, hi, ra, dec, radius_deg, max_rows) requests.

    Stars are searched in ascending slices of their keys. A request that has
    its rows is dropped, so one that matches most of the catalog reads only the
    first slices; what is left for the large slices are requests that match little.
    """
    limit = F.coalesce("max_rows", F.lit(10))
    waiting = stored(requests.select("request_id", normalised_kind(F.col("lookup")).alias("kind"), "lo", "hi", "ra", "dec", "radius_deg",
                                     limit.alias("limit"), F.lit(0).alias("had")).where("limit > 0"), "requests")
    answers = []
    for above, up_to in key_slices(cleaned, first_slice):
        if waiting.isEmpty():
            break
        key = F.col("source_id")
        part = cleaned if above is None else cleaned.where(key > above)
        part = part if up_to is None else part.where(key <= up_to)
        found = answered_in_slice(waiting, part).join(F.broadcast(waiting.select("request_id", "had")), "request_id").select(
            "request_id", (F.col("rank") + F.col("had")).alias("rank"), "source_id")
        if up_to is None:
            answers.append(found)
            break
        answers.append(stored(found, "answers"))
        got = answers[-1].groupBy("request_id").agg(F.count("*").cast("int").alias("got"))
        got = F.broadcast(got.withColumnRenamed("request_id", "of"))
        now = F.coalesce("got", F.lit(0))
        waiting = stored(waiting.join(got, F.col("request_id") == F.col("of"), "left").select(
            *(c for c in waiting.columns if c not in ("limit", "had")), (F.col("limit") - now).alias("limit"),
            (F.col("had") + now).alias("had")).where("limit > 0"), "requests")
    return reduce(DataFrame.union, answers) if answers else cleaned.sparkSession.createDataFrame([], "request_id long, rank int, source_id long")


def lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_batch_from(lookup_requests(spark, tables_dir), cleaned_archive(spark, tables_dir))


def range_lookup_sql(where: str) -> str:
    return with_cleaned(f"""
SELECT source_id, ra, dec, parallax, pmra, pmdec, phot_g_mean_mag, bp_rp, teff_gspphot, distance_gspphot
FROM cleaned WHERE {where} ORDER BY source_id LIMIT 10""")


STARS_BY_MAGNITUDE_SQL = range_lookup_sql("phot_g_mean_mag BETWEEN 5 AND 15")

STARS_BY_TEMPERATURE_SQL = range_lookup_sql("teff_gspphot BETWEEN 5000 AND 7000")

STARS_BY_DISTANCE_SQL = range_lookup_sql("distance_gspphot BETWEEN 0 AND 1000")

STARS_HIGH_PROPER_MOTION_SQL = range_lookup_sql("pmra >= 100 OR pmdec >= 100")

STARS_BRIGHT_NEARBY_SQL = range_lookup_sql("phot_g_mean_mag < 10 AND distance_gspphot < 100")

KEYSET_PAGE_SQL = """
SELECT * FROM archive_sources
WHERE source_id > 0
  AND phot_g_mean_mag IS NOT NULL AND NOT isnan(phot_g_mean_mag)
  AND parallax IS NOT NULL AND NOT isnan(parallax)
  AND teff_gspphot IS NOT NULL AND NOT isnan(teff_gspphot)
ORDER BY source_id LIMIT 10000"""


def _separation_sql(ra0: str, dec0: str) -> str:
    return (f"degrees(2 * asin(sqrt(least(1.0, pow(sin(radians(dec - {dec0}) / 2), 2)"
            f" + cos(radians(dec)) * cos(radians({dec0})) * pow(sin(radians(ra - {ra0}) / 2), 2)))))")


CONE_SEARCH_SQL = with_cleaned(f"""
, cones AS (SELECT * FROM (VALUES (131.52, 17.46, 0.25), (10.0, -30.0, 2.0)) AS t(ra0, dec0, r)),
hits AS (
  SELECT source_id, ra, dec, {_separation_sql('ra0', 'dec0')} AS separation_deg, r
  FROM cleaned, cones WHERE ra IS NOT NULL AND dec IS NOT NULL
)
SELECT DISTINCT ON (source_id) source_id, ra, dec, separation_deg FROM hits WHERE separation_deg <= r""")

NEIGHBOUR_COUNTS_SQL = with_cleaned("""
, s AS (SELECT source_id, ra, dec, CAST(floor(ra / 0.1) AS BIGINT) AS cx, CAST(floor(dec / 0.1) AS BIGINT) AS cy
        FROM cleaned WHERE ra IS NOT NULL AND dec IS NOT NULL)
SELECT a.source_id, count(*) AS neighbours, count(*) >= 5 AS core
FROM s a JOIN s b ON b.cx BETWEEN a.cx - 1 AND a.cx + 1 AND b.cy BETWEEN a.cy - 1 AND a.cy + 1
WHERE (a.ra - b.ra) * (a.ra - b.ra) + (a.dec - b.dec) * (a.dec - b.dec) <= 0.1 * 0.1
GROUP BY a.source_id""")

LOOKUP_BATCH_SQL = with_cleaned(f"""
, r AS (
  SELECT request_id, regexp_replace(lower(trim(lookup)), '\\s+', '_', 'g') AS kind, lo, hi,
         ra AS ra0, dec AS dec0, radius_deg, coalesce(max_rows, 10) AS lim
  FROM lookup_requests
), m AS (
  SELECT r.request_id, r.lim, c.source_id FROM r JOIN cleaned c ON
    (r.kind = 'magnitude' AND c.phot_g_mean_mag BETWEEN coalesce(r.lo, 5) AND coalesce(r.hi, 15))
    OR (r.kind = 'temperature' AND c.teff_gspphot BETWEEN coalesce(r.lo, 5000) AND coalesce(r.hi, 7000))
    OR (r.kind = 'distance' AND c.distance_gspphot BETWEEN coalesce(r.lo, 0) AND coalesce(r.hi, 1000))
    OR (r.kind = 'high_motion' AND (c.pmra >= coalesce(r.lo, 100) OR c.pmdec >= coalesce(r.lo, 100)))
    OR (r.kind = 'bright_nearby' AND c.phot_g_mean_mag < coalesce(r.lo, 10)
        AND c.distance_gspphot < coalesce(r.hi, 100))
    OR (r.kind = 'cone' AND r.ra0 IS NOT NULL AND r.dec0 IS NOT NULL AND r.radius_deg IS NOT NULL
        AND c.ra IS NOT NULL AND c.dec IS NOT NULL
        AND degrees(2 * asin(sqrt(least(1.0, pow(sin(radians(c.dec - r.dec0) / 2), 2)
            + cos(radians(c.dec)) * cos(radians(r.dec0)) * pow(sin(radians(c.ra - r.ra0) / 2), 2)))))
            <= r.radius_deg)
), ranked AS (
  SELECT request_id, lim, source_id, row_number() OVER (PARTITION BY request_id ORDER BY source_id) AS rank
  FROM m
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, source_id FROM ranked WHERE rank <= lim""")
