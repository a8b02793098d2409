"""Topic messages decoded and cleaned with Python's own JSON reader, to compare jobs with."""

from __future__ import annotations

import json
import math
from decimal import Decimal

from starframe.schema import MEASURES, MESSAGE_NUMBER_FIELDS
from starframe.sources.tables import topic_messages

RANGES = {"ra": (0, 360), "dec": (-90, 90), "pmra": (-200, 200), "pmdec": (-200, 200), "phot_g_mean_mag": (3, 21)}
CAPS = {"bp_rp": 5, "teff_gspphot": 15_000, "distance_gspphot": 50_000}


def cleaned(name: str, value: float | None) -> float | None:
    if value is None or math.isnan(value):
        return None
    if name in RANGES:
        low, high = RANGES[name]
        return min(max(value, low), high)
    return abs(value) if value < 0 or name == "parallax" else min(value, CAPS[name])


def decoded(value: bytes | None) -> tuple[str, int | None, dict]:
    """Status, key and fields of a payload."""
    if value is None:
        return "null_value", None, {}
    try:
        text = bytes(value).decode()
        if not text.strip():
            return "empty", None, {}
        fields = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "bad_json", None, {}
    if not isinstance(fields, dict):
        return "bad_json", None, {}
    key = fields.get("source_id")
    whole = isinstance(key, (int, Decimal)) and not isinstance(key, bool) and key == key.to_integral_value() if isinstance(key, Decimal) \
        else isinstance(key, int) and not isinstance(key, bool)
    numbers = {c: fields.get(c) for c in MESSAGE_NUMBER_FIELDS}
    fits = all(v is None or isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) for v in numbers.values())
    kept = {c: None if not isinstance(v, (int, float, Decimal)) or isinstance(v, bool) or math.isnan(v) else float(v) for c, v in numbers.items()}
    flag = fields.get("phot_variable_flag")
    kept["phot_variable_flag"] = flag if isinstance(flag, str) else None
    return ("no_source_id" if not whole else "ok" if fits else "bad_field"), int(key) if whole else None, kept


def records(spark, tables_dir) -> list[dict]:
    """All records with place, status, key, and fields, the nine measures raw and cleaned."""
    rows = []
    for r in topic_messages(spark, tables_dir).collect():
        status, key, fields = decoded(r.value)
        rows.append({"partition": r.partition, "offset": r.offset, "timestamp": r.timestamp, "status": status, "source_id": key, **fields,
                     "raw": fields, **{c: cleaned(c, fields.get(c)) for c in MEASURES}})
    return rows
