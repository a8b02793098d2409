"""Catalog cleaning and its audit.

``clean_catalog`` applies all nine rules in one projection, so Catalyst fuses
them into the scan's codegen stage; ``cleaning_audit`` counts what each rule
changed in one global aggregate (a partial aggregate per task, one tiny final).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.functions.cleaning import CLAMP_RANGES, REFLECT_CAPS, cleaning_columns
from starframe.schema import MEASURES


def clean_catalog(df: DataFrame, strict: bool = False, nan_as_null: bool = True) -> DataFrame:
    """Repair out-of-range measurements, keeping every row, column and NULL.

    NaN is read as NULL first (``nan_as_null``). ``strict`` then clamps the
    reflected measures to their documented ranges, which makes the result
    idempotent under a second cleaning.
    """
    return df.withColumns(cleaning_columns(df, strict=strict, nan_as_null=nan_as_null))


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Per measure: values missing, NaN, raised, lowered, reflected and unchanged by cleaning."""
    aggs = []
    for name in MEASURES:
        x = F.col(name)
        present = x.isNotNull() & ~F.isnan(x)
        if name in CLAMP_RANGES:
            lo, hi = CLAMP_RANGES[name]
            raised, lowered, reflected = present & (x < lo), present & (x > hi), F.lit(False)
        elif name == "parallax":
            raised, lowered, reflected = F.lit(False), F.lit(False), present & (x < 0)
        else:
            cap = REFLECT_CAPS[name]
            raised, lowered, reflected = F.lit(False), present & (x > cap), present & (x < 0)
        aggs += [
            F.count_if(~present).alias(f"{name}__missing"),
            F.count_if(F.isnan(x)).alias(f"{name}__nan"),
            F.count_if(raised).alias(f"{name}__raised"),
            F.count_if(lowered).alias(f"{name}__lowered"),
            F.count_if(reflected).alias(f"{name}__reflected"),
            F.count_if(present & ~raised & ~lowered & ~reflected).alias(f"{name}__unchanged"),
        ]
    kinds = ["missing", "nan", "raised", "lowered", "reflected", "unchanged"]
    rows = F.array(*[F.struct(F.lit(name).alias("measure"),
                              *[F.col(f"{name}__{k}").alias(k) for k in kinds]) for name in MEASURES])
    return df.agg(*aggs).select(F.inline(rows))
