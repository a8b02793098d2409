"""Packing of tokenised documents into training sequences by cutting-stock patterns.

Every document is cut into full sequences and one rest. A linear program over
the histogram of rest lengths finds how often to use each pattern, a
combination of lengths that fits one sequence; its columns are generated by a
knapsack that prices lengths with the program's dual values. Patterns are
rounded down, the few rests left over are packed best-fit, and documents,
ranked within their length, take the patterns' places. The histogram has a
fixed number of lengths, so the program's size doesn't depend on the corpus.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import stored

#: How a byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
#: Short pieces are planned by their exact length, longer ones in steps of this many tokens.
EXACT_UP_TO, STEP = 64, 4
#: Pieces of one length are ranked in so many groups; full sequences, the most frequent length, in more.
RANK_GROUPS, FULL_RANK_GROUPS = 128, 4096


@cache
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: base64 token and rank per line. The end-of-text mark takes the next id."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """Ids of a text (null: empty) and the closing id."""
    ids = tokenizer(ranks_path).encode(text or "", allowed_special="all")
    return np.array([*ids, END_ID], dtype="<u4")


def pieces_column(text: Column, ranks_path: str, capacity: int) -> Column:
    """Cuts of each text: an array of (start, length, ids_crc32), all but the last of full length."""

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": at, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())}
                              for at in range(0, len(ids), capacity) for part in (ids[at:at + capacity],)]
                             for ids in (token_ids(text, ranks_path) for text in texts)])

    return of(text)


def packed(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Null and empty texts are one closing id; repeated
    rows are packed each; null ids are kept. Other columns are ignored.
    """
    cut = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                      pieces_column(F.col(text_col), ranks_path, capacity).alias("pieces"))
    length = F.col("length")
    planned = F.when(length <= EXACT_UP_TO, length).otherwise(F.least(F.ceil(length / STEP) * STEP, F.lit(capacity)))
    groups = F.when(length == capacity, FULL_RANK_GROUPS).otherwise(RANK_GROUPS)
    pieces = stored(cut.select("row", "id", F.aggregate("pieces.length", F.lit(0).cast("long"), lambda a, b: a + b)
                               .alias("doc_tokens"), F.inline("pieces"))
                    .withColumn("size", planned.cast("int"))
                    .withColumn("group", F.pmod(F.xxhash64("row", "start"), groups).cast("int")), "pieces")
    # Ranks within a size are counted in groups, so that a frequent size isn't ranked in one task.
    counts = pieces.groupBy("size", "group").agg(F.count("*").alias("n")).toPandas().sort_values(["size", "group"])
    counts["before"] = counts.groupby("size").n.cumsum() - counts.n
    spark = docs.sparkSession
    before = spark.createDataFrame(counts[["size", "group", "before"]], "size int, group int, before long")
    places = spark.createDataFrame(_places(counts.groupby("size").n.sum().to_dict(), capacity),
                                   "size int, first long, past long, sequence long")
    in_group = F.row_number().over(Window.partitionBy("size", "group").orderBy("row", "start"))
    ranked = (pieces.withColumn("in_group", in_group).join(F.broadcast(before), ["size", "group"])
              .withColumn("rank", F.col("before") + F.col("in_group") - 1))
    # Both tables are bounded by the number of sizes, not by the corpus.
    seated = ranked.join(F.broadcast(places.withColumnRenamed("size", "s")), (F.col("size") == F.col("s"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
    seated = seated.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "start")
    return seated.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         (F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
                         .alias("offset"))


def _places(demand: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each size go: ranks [first, past) to the sequences from ``sequence`` on, one each.

    Short and long pieces are planned apart, each in units that their lengths are whole numbers of.
    """
    places, used, sequence, plan = [], dict.fromkeys(demand, 0), 0, []
    for unit in (1, STEP):
        part = {int(size): int(n) for size, n in demand.items() if (size > EXACT_UP_TO) == (unit > 1) and size < capacity}
        patterns = cutting_patterns({size // unit: n for size, n in part.items()}, capacity // unit)
        plan += [({size * unit: copies for size, copies in pattern.items()}, times) for pattern, times in patterns]
    plan += [({capacity: 1}, int(demand[capacity]))] if capacity in demand else []
    for pattern, times in plan:
        for size, copies in pattern.items():
            for _ in range(copies):
                places.append((size, used[size], used[size] + times, sequence))
                used[size] += times
        sequence += times
    return places


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (copies by size) and how often to use each, so that every piece gets a place."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    wanted = np.array([demand[s] for s in sizes])
    left, plan = wanted.copy(), []
    columns, uses = _relaxed(sizes, wanted.astype(float), capacity)
    for column, times in zip(columns, np.floor(uses + 1e-9).astype(int)):
        taken = column > 0
        times = min(times, (left[taken] // column[taken]).min()) if taken.any() else 0
        if times > 0:
            left -= times * column
            plan.append(({int(s): int(c) for s, c in zip(sizes, column) if c}, int(times)))
    # What rounding leaves: fewer sequences than there are sizes, packed best-fit, longest first.
    rooms: dict[int, list[dict[int, int]]] = {}
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            room = min((r for r in rooms if r >= size and rooms[r]), default=capacity)
            content = rooms[room].pop() if rooms.get(room) else {}
            content[size] = content.get(size, 0) + 1
            rooms.setdefault(room - size, []).append(content)
    return plan + [(content, 1) for contents in rooms.values() for content in contents]


def _relaxed(sizes: np.ndarray, wanted: np.ndarray, capacity: int, gap: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """The linear program: patterns in use and their (fractional) uses, within ``gap`` of the fewest sequences."""
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    costs, uses = np.ones(len(sizes)), inverse @ wanted
    for _ in range(100 * len(sizes)):  # any basis serves: what its patterns don't cover is packed best-fit
        prices = costs @ inverse
        if prices.min() < -1e-9:  # a size that is worth less than nothing may be oversupplied
            column, cost = np.zeros(len(sizes)), 0.0
            column[prices.argmin()] = -1
        else:
            column, cost = _best_pattern(sizes, prices, capacity), 1.0
            if prices @ column <= 1 + gap:
                break
        change = inverse @ column
        falls = change > 1e-9
        ratios = np.full(len(uses), np.inf)
        ratios[falls] = uses[falls] / change[falls]
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        columns[:, out], costs[out] = column, cost
    return np.maximum(columns.T, 0).astype(int), uses


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: the sizes of highest total price that fit together."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            totals = best[room - sizes[:k]] + prices[:k]
            top = totals.argmax()
            if totals[top] > best[room] + 1e-12:
                best[room], choice[room] = totals[top], top
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
    return column
