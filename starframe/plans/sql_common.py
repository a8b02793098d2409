"""SQL fragments shared by the DuckDB statements that state what jobs return."""

from __future__ import annotations

from starframe.functions.cleaning import CLAMP_RANGES, REFLECT_CAPS, STRICT_RANGES
from starframe.schema import MEASURES


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _clean_sql(c: str, strict: bool) -> str:
    x = f"({_nan_null(c)})"
    if c in CLAMP_RANGES:
        lo, hi = CLAMP_RANGES[c]
        return f"CASE WHEN {x} < {lo}e0 THEN {lo}e0 WHEN {x} > {hi}e0 THEN {hi}e0 ELSE {x} END"
    if c == "parallax":
        return f"abs({x})"
    cap = REFLECT_CAPS[c]
    out = f"CASE WHEN {x} < 0 THEN abs({x}) WHEN {x} > {cap}e0 THEN {cap}e0 ELSE {x} END"
    if strict:
        lo, hi = STRICT_RANGES[c]
        out = f"CASE WHEN ({out}) < {lo}e0 THEN {lo}e0 WHEN ({out}) > {hi}e0 THEN {hi}e0 ELSE ({out}) END"
    return out


def cleaned_archive_sql(strict: bool = False) -> str:
    cols = ",\n  ".join(f"{_clean_sql(c, strict)} AS {c}" for c in MEASURES)
    return f"SELECT source_id,\n  {cols},\n  ruwe, phot_variable_flag\nFROM archive_sources"


# The archive cleaned by the nine rules, NaN read as NULL.
CLEANED_ARCHIVE_SQL = cleaned_archive_sql(False)

# The archive cleaned strictly into the documented ranges.
CLEANED_ARCHIVE_STRICT_SQL = cleaned_archive_sql(True)


def with_cleaned(body: str, strict: bool = False) -> str:
    """Prefix a statement with a ``cleaned`` CTE over the archive."""
    return f"WITH cleaned AS (\n{cleaned_archive_sql(strict)}\n)\n{body}"
