"""Jobs over the whole topic against plain Python over the same records."""

from __future__ import annotations

from collections import Counter

import pytest
from starframe.plans import serving
from starframe.schema import MEASURES
from topic_by_hand import records


@pytest.fixture(scope="module")
def by_hand(spark, tables_dir):
    return records(spark, tables_dir)


@pytest.fixture(scope="module")
def usable(by_hand):
    """Records of stars, the oldest first."""
    usable = [r for r in by_hand if r["status"] == "ok" and r["source_id"] is not None]
    return sorted(usable, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def test_analytics_frame_holds_every_record(spark, tables_dir, by_hand):
    got = serving.analytics_frame(spark, tables_dir).collect()
    want = Counter((r["source_id"], *(r[c] for c in MEASURES), None if r["ra"] is None else r["ra"] - 360 * (r["ra"] > 180), r["dec"])
                   for r in by_hand)
    assert Counter(tuple(r)[:-1] for r in got) == want
    assert all(isinstance(r.processed_at, int) and r.processed_at > 1_700_000_000 for r in got)
