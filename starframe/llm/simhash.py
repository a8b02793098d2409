"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles. To find fingerprints that differ in few bits, each one gets a table
of Hamming distances to fixed reference fingerprints (pivots), kept for each
16-bit segment. Two fingerprints within ``max_bits`` agree in all but
``max_bits`` segments, so they have equal distance rows in some choice of the
others: that choice is the join key. The triangle inequality discards
candidates whose whole distance to any pivot differs by more than
``max_bits``; the survivors are verified on the fingerprints themselves.
Copies share one fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import and_, or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.operators.components import connected_components
from starframe.session import stored

SEED = 42
SEGMENT_BITS = 16
SEGMENTS = 64 // SEGMENT_BITS
#: Reference fingerprints, spread by a hash so that their distances are nearly independent.
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)]
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for null or a text without words.

    A-Z are lower-cased, words are split at ASCII white space, repeated
    shingles count each time, and a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        pieces = map(joined.__getitem__, map(slice, starts[part].tolist(), ends[part].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > n, bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return of(text)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    if not 0 < max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 1 and {SEGMENTS - 1}")
    fp = F.col("fingerprint")
    near = [[F.bit_count(fp.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(_signed(_mask(s)))))
             for p in PIVOTS] for s in range(SEGMENTS)]
    whole = [reduce(lambda x, y: x + y, (near[s][p] for s in range(SEGMENTS))) for p in range(8)]
    choices = list(combinations(range(SEGMENTS), SEGMENTS - max_bits))
    keys = [F.xxhash64(F.lit(i), *(near[s][p] for s in choice for p in range(len(PIVOTS))))
            for i, choice in enumerate(choices)]
    table = fingerprints.select(
        "fingerprint", *(w.cast("byte").alias(f"d{p}") for p, w in enumerate(whole)),
        F.posexplode(F.array(*keys)).alias("choice", "cell"))
    a, b = table.alias("a"), table.alias("b")
    in_reach = reduce(and_, (F.abs(F.col(f"a.d{p}") - F.col(f"b.d{p}")) <= max_bits for p in range(8)))
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    changed = [(differ.bitwiseAND(F.lit(_signed(_mask(s)))) != 0) for s in range(SEGMENTS)]
    # A pair can share several choices of segments; it is kept at the first one only.
    first = reduce(lambda rest, i: F.when(~reduce(or_, (changed[s] for s in choices[i])), i).otherwise(rest),
                   reversed(range(len(choices))), F.lit(-1))
    return (a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.choice") == F.col("b.choice"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & in_reach
                   & (F.bit_count(differ) <= max_bits) & (F.col("a.choice") == first))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id_col, text_key, fingerprint, component_id, component_key``, one
    row per input row. ``component_id`` is the smallest id reachable over
    fingerprints that differ in at most ``max_bits`` bits, and
    ``component_key`` the smallest ``text_key`` (hash of the text) under that
    id, which tells apart different texts that share an id. Null ids are
    grouped like others but never name a group unless all its ids are null.
    Other input columns are ignored, whatever their names. An empty table gives
    an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")), "fingerprints")
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    classes = (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("first").alias("least"))
    named = stored(classes.join(smallest, "root").select(
        F.col("fingerprint").alias("of"), F.col("least.id").alias("component_id"),
        F.col("least.text_key").alias("component_key")), "groups")
    return (prints.join(named, prints["fingerprint"] == named["of"])
            .select(F.col("id").alias(id_col), "text_key", "fingerprint", "component_id", "component_key"))


def _mask(segment: int) -> int:
    return ((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * segment)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps the document that names it, once."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key")))
    kept = first.select(F.col(id_col).alias("kept id"), F.col("text_key").alias("kept key")).distinct()
    here = docs.join(kept, F.col(id_col).eqNullSafe(F.col("kept id")) & (F.xxhash64(text_col) == F.col("kept key")), "left_semi")
    return here.dropDuplicates([id_col, text_col])
