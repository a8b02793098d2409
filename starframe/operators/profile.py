"""Profiling of the catalog: missing values, ranges, summaries, quantiles, box plots, correlation.

Every statistic is one global aggregate (a partial aggregate per scan task and
a final aggregate over one row per task), or, for exact quantiles, the
distributed ranking of ``quantiles.ranked_values``. Missing means NULL or,
for floating columns, NaN, since a pandas reading of the same data treats both as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.operators.quantiles import approx_quantiles, exact_quantiles, unpivot_present

QUARTILE_PROBS = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer, floating-point and decimal columns, in the table's order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL or, for a floating column, NaN."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value, or NULL when it is missing."""
    return F.when(~missing(df, name), F.col(name))


def _long_rows(names: list[str], fields) -> Column:
    """An array of one struct per column name, for ``inline`` after a wide aggregate."""
    return F.array(*[F.struct(F.lit(n).alias("column_name"), *fields(n)) for n in names])


def null_percent(df: DataFrame) -> DataFrame:
    """Percentage of missing values per column, highest first."""
    names = df.columns
    wide = df.agg(*[F.avg(missing(df, n).cast("double")).alias(n) for n in names])
    rows = _long_rows(names, lambda n: [(F.coalesce(F.col(n), F.lit(0.0)) * 100.0).alias("null_percent")])
    return wide.select(F.inline(rows)).orderBy(F.desc("null_percent"), "column_name")


def null_counts(df: DataFrame, names: list[str], stage: str | None = None) -> DataFrame:
    """Number of missing values per column: (stage, column_name, nulls) or (column_name, nulls)."""
    wide = df.agg(*[F.count_if(missing(df, n)).alias(n) for n in names])
    rows = _long_rows(names, lambda n: [F.col(n).alias("nulls")])
    out = wide.select(F.inline(rows))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "column_name", "nulls")
    return out


def null_mask(df: DataFrame, names: list[str], key: str = "source_id") -> DataFrame:
    """One never-NULL flag per row and column: is the stored value missing."""
    return df.select(key, *[missing(df, n).alias(f"{n}_missing") for n in names])


def column_ranges(df: DataFrame, names: list[str]) -> DataFrame:
    """Minimum and maximum of the present values of each column."""
    aggs = []
    for n in names:
        v = present_value(df, n).cast("double")
        aggs += [F.min(v).alias(f"{n}__min"), F.max(v).alias(f"{n}__max")]
    rows = _long_rows(names, lambda n: [F.col(f"{n}__min").alias("min_value"),
                                        F.col(f"{n}__max").alias("max_value")])
    return df.agg(*aggs).select(F.inline(rows))


def _moments(df: DataFrame, names: list[str]) -> DataFrame:
    """count, mean, sample std, min, max of each column's present values, long form."""
    aggs = []
    for n in names:
        v = present_value(df, n).cast("double")
        aggs += [F.count(v).alias(f"{n}__count"), F.avg(v).alias(f"{n}__mean"),
                 F.stddev_samp(v).alias(f"{n}__std"), F.min(v).alias(f"{n}__min"),
                 F.max(v).alias(f"{n}__max")]
    rows = _long_rows(names, lambda n: [F.col(f"{n}__{k}").alias(k)
                                        for k in ("count", "mean", "std", "min", "max")])
    out = df.agg(*aggs).select(F.inline(rows))
    # A single value has no sample deviation.
    return out.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))


def _describe(df: DataFrame, names: list[str], quantiles: DataFrame) -> DataFrame:
    wide_q = (quantiles.groupBy("column_name")
              .agg(*[F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(a)
                     for p, a in zip(QUARTILE_PROBS, ("p25", "p50", "p75"))]))
    return (_moments(df, names).join(F.broadcast(wide_q), "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    cleaned = df.select(*[present_value(df, n).cast("double").alias(n) for n in names])
    return _describe(cleaned, names, exact_quantiles(cleaned, names, QUARTILE_PROBS))


def approx_describe_columns(df: DataFrame, names: list[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe_columns`` with sketch quartiles: one bounded-memory pass for the quartiles."""
    cleaned = df.select(*[present_value(df, n).cast("double").alias(n) for n in names])
    return _describe(cleaned, names, approx_quantiles(cleaned, names, QUARTILE_PROBS, accuracy))


def quartiles(df: DataFrame, names: list[str], probs: list[float] | None = None) -> DataFrame:
    """Exact interpolated quantiles (default 0.25, 0.5, 0.75 and 1) of each column."""
    cleaned = df.select(*[present_value(df, n).cast("double").alias(n) for n in names])
    return exact_quantiles(cleaned, names, probs or [0.25, 0.5, 0.75, 1.0])


def box_stats(df: DataFrame, names: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and the count of values beyond them, per column.

    The quartiles are a tiny table broadcast back onto the unpivoted values,
    so the whiskers and outlier counts cost one more scan and aggregate.
    """
    cleaned = df.select(*[present_value(df, n).cast("double").alias(n) for n in names])
    q = (exact_quantiles(cleaned, names, QUARTILE_PROBS).groupBy("column_name")
         .agg(*[F.max(F.when(F.col("prob") == F.lit(p), F.col("value"))).alias(a)
                for p, a in zip(QUARTILE_PROBS, ("q1", "median", "q3"))]))
    q = (q.withColumn("_lo_fence", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")))
         .withColumn("_hi_fence", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))))
    values = unpivot_present(cleaned, names)
    # The lower whisker is the smallest value at or above the lower fence, so a
    # value lies below the whisker exactly when it lies below the fence; one
    # aggregate gives whiskers and outlier counts together.
    v, lo, hi = F.col("value"), F.col("_lo_fence"), F.col("_hi_fence")
    whiskers = (values.join(F.broadcast(q.select("column_name", "_lo_fence", "_hi_fence")), "column_name")
                .groupBy("column_name")
                .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                     F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                     F.count_if((v < lo) | (v > hi)).alias("outliers")))
    return (q.join(whiskers, "column_name", "left")
            .select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers")))


def correlation_matrix(df: DataFrame, names: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns over the rows where both are present.

    Each row becomes one (pair, x, y) row per unordered pair, and four
    ``regr_*`` aggregates run grouped by the pair: the aggregate is partial in
    every task, so only one small row per pair and task is shuffled, and a
    grouped aggregate of four buffers stays in generated code where one
    aggregate of four buffers per pair would not. ``regr_*`` skip a row when
    either value is NULL; a constant column or fewer than two rows give NULL.
    """
    cleaned = df.select(*[present_value(df, n).cast("double").alias(n) for n in names])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    long = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs])))
    sums = long.groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(ok, r)
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    both_ways = F.when(F.col("col_a") == F.col("col_b"),
                       F.array(F.struct(F.col("col_a"), F.col("col_b"), r.alias("r")))).otherwise(
        F.array(F.struct(F.col("col_a"), F.col("col_b"), r.alias("r")),
                F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r"))))
    return sums.select(F.inline(both_ways))


def mean_distance_by_parallax_quartile(df: DataFrame, include_first: bool = False) -> DataFrame:
    """Mean distance in the parallax bins (Q1, Q2], (Q2, Q3], (Q3, max].

    The edges are the interpolated quantiles 0.25, 0.5, 0.75 and 1 of present
    parallax; ``include_first`` adds bin 0, [min, Q1].
    """
    spark = df.sparkSession
    cleaned = df.select(present_value(df, "parallax").alias("parallax"),
                        present_value(df, "distance_gspphot").alias("distance_gspphot"))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    qs = {r["prob"]: r["value"] for r in exact_quantiles(cleaned, ["parallax"], probs).collect()}
    edges = [qs.get(p) for p in probs]
    bins = [(i, edges[i], edges[i + 1]) for i in range(0 if include_first else 1, 4)]
    p = F.col("parallax")
    label = None
    for i, lo, hi in bins:
        if lo is None or hi is None:
            continue
        cond = ((p >= F.lit(lo)) if i == 0 else (p > F.lit(lo))) & (p <= F.lit(hi))
        label = F.when(cond, F.lit(i)) if label is None else label.when(cond, F.lit(i))
    schema = "bin int, lower double, upper double"
    grid = spark.createDataFrame([(i, lo, hi) for i, lo, hi in bins], schema)
    if label is None:
        return grid.withColumn("mean_distance", F.lit(None).cast("double"))
    means = (cleaned.select(label.alias("bin"), "distance_gspphot").where(F.col("bin").isNotNull())
             .groupBy("bin").agg(F.avg("distance_gspphot").alias("mean_distance")))
    return grid.join(means, "bin", "left").select("bin", "lower", "upper", "mean_distance")
