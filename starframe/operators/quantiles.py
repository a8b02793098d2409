"""Exact and approximate quantiles of many columns at once.

Exact quantiles use the linear interpolation of pandas and NumPy: the value
at position ``(n - 1) * p`` of the ``n`` sorted present values, counted from 0.
Spark's ``percentile`` aggregate gives the same numbers but buffers every
value of a group in one task, which a global statistic over a large table
cannot afford. ``exact_quantiles`` brackets each wanted position with a
sketch and ranks only the values inside the bracket; the full ranking below
(``sorted_exact_quantiles``) is its fallback:

1. The columns are unpivoted to ``(column_name, value)`` rows and range
   partitioned on that pair, so every partition holds a contiguous run of
   sorted values and no task sees more than one partition's share.
2. Row counts per (column, partition) are tiny; their running sums give each
   partition's first global rank.
3. A rank inside the partition plus that offset is the global rank; only the
   rows at the two ranks around each wanted position are kept and interpolated.

The ranked table is checkpointed so that the range boundaries, which Spark
samples, are fixed once for both passes. Approximate quantiles use
``percentile_approx`` (a mergeable Greenwald-Khanna sketch per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import checkpoint_root


def unpivot_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` rows for the present (non-NULL, non-NaN) values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.column_name", "_kv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def ranked_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Present values with their 0-based global rank within their column and the column's count.

    Columns: column_name, value, rank, n. Distributed: one range-partitioned
    sort, one small aggregate of per-partition counts, one per-partition window.
    """
    checkpoint_root(df.sparkSession)
    long = unpivot_present(df, cols)
    parted = (long.repartitionByRange("column_name", "value")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = parted.groupBy("column_name", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    by_part = Window.partitionBy("column_name").orderBy("_part")
    offsets = counts.select(
        "column_name", "_part",
        F.coalesce(F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy("column_name")).alias("n"))
    local = Window.partitionBy("column_name", "_part").orderBy("value")
    ranked = parted.withColumn("_local", F.row_number().over(local) - 1)
    return (ranked.join(F.broadcast(offsets), ["column_name", "_part"])
            .select("column_name", "value", (F.col("_offset") + F.col("_local")).alias("rank"), "n"))


def sorted_exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Interpolated quantiles from a full distributed ranking of every value.

    One row per (column_name, prob); value NULL for an empty column.
    """
    spark = df.sparkSession
    ranked = ranked_values(df, cols)
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    sizes = ranked.select("column_name", "n").distinct()
    targets = (sizes.select("column_name", "n", F.explode(prob_array).alias("prob"))
               .withColumn("_pos", (F.col("n") - 1).cast("double") * F.col("prob"))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    wanted_ranks = (targets.select("column_name", F.explode(F.array("_lo", "_hi")).alias("rank"))
                    .distinct())
    picked = ranked.join(F.broadcast(wanted_ranks), ["column_name", "rank"]).select("column_name", "rank", "value")
    lo = picked.select("column_name", F.col("rank").alias("_lo"), F.col("value").alias("_vlo"))
    hi = picked.select("column_name", F.col("rank").alias("_hi"), F.col("value").alias("_vhi"))
    found = (targets.join(lo, ["column_name", "_lo"]).join(hi, ["column_name", "_hi"])
             .select("column_name", "prob",
                     (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value")))
    grid = spark.createDataFrame([(c, float(p)) for c in cols for p in probs],
                                 "column_name string, prob double")
    return grid.join(found, ["column_name", "prob"], "left")


# Sketch accuracy of the brackets: a bracket holds about 8 / BRACKET_ACCURACY of a column's values.
BRACKET_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Interpolated quantiles without sorting whole columns.

    1. One aggregate gives each column's count and sketch values a few rank
       errors below and above every wanted position: a bracket [vlo, vhi].
    2. One more aggregate counts, per bracket, the values below vlo and
       inside it; a bracket is accepted only if the exact ranks it must hold
       (floor and ceil of (n - 1) * p) provably lie inside it.
    3. Only the values inside accepted brackets are ranked (a window per
       bracket, a small share of the column), offset by the count below.
    Columns whose bracket fails the check (not expected; the sketch's rank
    error is bounded) fall back to ``sorted_exact_quantiles``.
    """
    spark = df.sparkSession
    probs = [float(p) for p in probs]
    # Re-scanning the source for each of the three passes costs less than storing the unpivoted values.
    long = unpivot_present(df, cols)
    margin = 4.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", edges, accuracy).alias("v")).collect()
    found = {r["column_name"]: (r["n"], dict(zip(edges, r["v"]))) for r in stats}
    brackets = []
    for c in cols:
        if c not in found:
            continue
        n, at = found[c]
        for p in probs:
            lo = at[min(1.0, max(0.0, p - margin))] if p - margin > 0 else float("-inf")
            hi = at[min(1.0, max(0.0, p + margin))] if p + margin < 1 else float("inf")
            pos = (n - 1) * p
            brackets.append((c, p, float(lo), float(hi), int(pos // 1), int(-(-pos // 1)), pos - pos // 1))
    schema = "column_name string, prob double, vlo double, vhi double, r_lo long, r_hi long, frac double"
    bdf = F.broadcast(spark.createDataFrame(brackets, schema))
    v = F.col("value")
    checks = (long.join(bdf, "column_name").groupBy("column_name", "prob")
              .agg(F.count_if(v < F.col("vlo")).alias("below"),
                   F.count_if((v >= F.col("vlo")) & (v <= F.col("vhi"))).alias("inside")).collect())
    counts = {(r["column_name"], r["prob"]): (r["below"], r["inside"]) for r in checks}
    good, bad_cols = [], set()
    for b in brackets:
        below, inside = counts.get((b[0], b[1]), (0, 0))
        if below <= b[4] and b[5] <= below + inside - 1:
            good.append(b + (below,))
        else:
            bad_cols.add(b[0])
    good = [b for b in good if b[0] not in bad_cols]
    grid = spark.createDataFrame([(c, p) for c in cols for p in probs], "column_name string, prob double")
    parts = []
    if good:
        gdf = F.broadcast(spark.createDataFrame(good, schema + ", below long"))
        inside = long.join(gdf, "column_name").where((v >= F.col("vlo")) & (v <= F.col("vhi")))
        # Repeated values are counted first, so that a frequent one is a single row to rank.
        counted = inside.groupBy("column_name", "prob", "frac", "r_lo", "r_hi", "below", "value").agg(
            F.count(F.lit(1)).alias("copies"))
        w = Window.partitionBy("column_name", "prob").orderBy("value")
        ranked = counted.withColumn("past", F.col("below") + F.sum("copies").over(w))

        def holds(rank):
            return (F.col(rank) < F.col("past")) & (F.col(rank) >= F.col("past") - F.col("copies"))

        picked = (ranked.where(holds("r_lo") | holds("r_hi"))
                  .groupBy("column_name", "prob", "frac")
                  .agg(F.max(F.when(holds("r_lo"), v)).alias("_vlo"), F.max(F.when(holds("r_hi"), v)).alias("_vhi")))
        parts.append(picked.select("column_name", "prob",
                                   (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("frac")).alias("value")))
    if bad_cols:
        parts.append(sorted_exact_quantiles(df, sorted(bad_cols), probs)
                     .where(F.col("value").isNotNull()))
    if not parts:
        return grid.withColumn("value", F.lit(None).cast("double"))
    values = parts[0]
    for extra in parts[1:]:
        values = values.unionByName(extra)
    return grid.join(values, ["column_name", "prob"], "left")


def quantile_row(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of one column as driver-side numbers (a handful of statistics)."""
    rows = exact_quantiles(df, [col], probs).collect()
    by_prob = {r["prob"]: r["value"] for r in rows}
    return [by_prob.get(float(p)) for p in probs]


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles in one pass; rank error at most ``1/accuracy`` of the count.

    ``percentile_approx`` returns one of the column's own values. NaN is
    skipped, as it is in the exact form.
    """
    aggs = [F.percentile_approx(F.when(~F.isnan(c), F.col(c).cast("double")),
                                [float(p) for p in probs], accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values")) for c in cols])
    long = wide.select(F.explode(rows).alias("_r")).select("_r.column_name", "_r.values")
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    return (long.select("column_name", "values", F.posexplode(prob_array).alias("_i", "prob"))
            .select("column_name", "prob", F.get(F.col("values"), F.col("_i")).alias("value")))
