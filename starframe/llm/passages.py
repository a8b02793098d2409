"""Passages that documents share, by a sparse suffix array.

Of all suffixes of the texts only those that start at a content-selected
position are kept: the minimiser of 20 neighbouring word positions. Two texts
that share 50 words select the same position in them, with at least 31 shared
words after it. The suffixes are sorted over the whole corpus by those words,
then by the words around them; neighbours with equal words around match. Where
the same 31 words stand between different words, as a common line does, the
50-word windows around them are sorted too, so that a window always has a text
beside it that shares all of it. A sequence that a text repeats is sorted once,
and what it matches holds for all its places. Matches in line are joined and
extended word by word to the left and right, and count if they reach the wanted
length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import stored

#: Neighbouring positions of which one is kept. A shared passage of n words holds n - SPARSITY + 1 sorted ones.
SPARSITY = 20
GRAM_WORDS = 3
#: Suffixes in order: by the words that must be equal, then by all words that a shared passage can hold around them.
ORDER = ["suffix", "around", "doc", "at"]
ROWS = "suffix long, around long, doc long, at long"
#: In ``first``: this is the first place of its sequence in the text.
SORTED = -1
#: Words by which matches grow at either end in a round, or by a stretch of them that is doubled up to so often.
REACH, STRETCHES = 40, 12
BACK, ONWARD = 0, 1


@cache
def _byte_codes() -> tuple[np.ndarray, np.uint64, np.uint64]:
    """Random codes of the 256 bytes, an odd base and its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    return (np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64), np.uint64(base),
            np.uint64(pow(base, -1, 2**64)))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _hashing(words: list[bytes]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from ``first`` to before ``past``, as far as there are any."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    codes, base, inverse = _byte_codes()
    powers = np.full(len(data), base).cumprod()
    sums = np.concatenate((np.zeros(1, np.uint64), (codes[data] * powers).cumsum(dtype=np.uint64)))
    at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    back = np.full(len(data) + 1, inverse).cumprod()

    def hashed(first: np.ndarray, past: np.ndarray) -> np.ndarray:
        start, end = at[np.maximum(first, 0)], at[np.minimum(past, len(words))]
        value = (sums[end] - sums[start]) * back[start]
        value = (value ^ (value >> np.uint64(32))) * base
        return value ^ (value >> np.uint64(29))

    return hashed


def _selected(hashed: Callable, n_words: int, least_words: int) -> np.ndarray:
    """The position kept in each window of ``least_words`` words, by the window's start."""
    places = np.arange(n_words - least_words + SPARSITY)
    grams = np.lib.stride_tricks.sliding_window_view(hashed(places, places + GRAM_WORDS), SPARSITY)
    return grams.argmin(axis=1) + np.arange(len(grams))


def kept_suffixes(text: str | None, least_words: int = 50) -> np.ndarray:
    """Kept suffixes: hashes of the shared words and of all that a window with them can hold, and their places."""
    words = _words(text)
    if len(words) < least_words:
        return _rows(*(np.empty(0, np.int64),) * 3)
    hashed = _hashing(words)
    kept = np.unique(_selected(hashed, len(words), least_words))
    around = hashed(kept - SPARSITY + 1, kept) * _byte_codes()[1] + hashed(kept, kept + least_words)
    return _rows(kept, hashed(kept, kept + least_words - SPARSITY + 1), around)


def windows_around(text: str, places: np.ndarray, least_words: int = 50) -> np.ndarray:
    """All windows of ``least_words`` words whose kept suffix begins like one of those at ``places``."""
    words, shared = _words(text), least_words - SPARSITY + 1
    hashed = _hashing(words)
    selected = _selected(hashed, len(words), least_words)
    at = np.flatnonzero(np.isin(hashed(selected, selected + shared), hashed(places, places + shared)))
    return _rows(at, hashed(at, at + least_words), np.zeros(len(at), np.int64))


def _rows(at: np.ndarray, suffix: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The columns ``suffix, around, at, first``: places that repeat an earlier one of the text name it and need no hashes."""
    _, places, same = np.unique(around if around.any() else suffix, return_index=True, return_inverse=True)
    first = at[places[same]]
    again = first != at
    return np.stack((np.where(again, 0, suffix.view(np.int64)), np.where(again, 0, around.view(np.int64)), at,
                     np.where(again, first, SORTED)))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` words or more that stand in different documents.

    Words are split at ASCII white space, A-Z lower-cased. Returns ``id_col,
    other_id, start, other_start, n_words`` (positions count words), once for
    either side of a match. Each document is matched with its neighbours among
    those that share a passage, not with all of them, so the result grows with
    the corpus and not with the square of a passage's copies. Places of a passage
    that both texts repeat are matched in order, not each with each. Rows that
    agree in id and text are one document; shorter and null texts have no passage.
    """
    if least_words < SPARSITY + GRAM_WORDS:
        raise ValueError(f"least_words must be at least {SPARSITY + GRAM_WORDS}")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _of_texts(batch, [lambda t=t: kept_suffixes(t, least_words) for t in batch["text"]])

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _of_texts(batch, [lambda t=t, p=p: windows_around(t, p, least_words)
                                         for t, p in zip(batch["text"], batch["places"])])

    kept = stored(texts.select("doc", "text").mapInPandas(suffixes, f"{ROWS}, first long"), "suffixes")
    matches, apart = _neighbours(kept)
    apart = apart.groupBy(F.col("doc").alias("d")).agg(F.collect_set("at").alias("places"))
    around = texts.join(apart, F.col("doc") == F.col("d")).select("doc", "text", "places")
    told_apart = stored(around.mapInPandas(windows, f"{ROWS}, first long"), "windows")
    more, _ = _neighbours(told_apart)
    matches = _at_all_places(matches, kept).union(_at_all_places(more, told_apart))
    # One way round for each pair of texts, so that all its matches are in line.
    swapped = F.when(F.col("doc") > F.col("other"), F.struct(F.col("other").alias("doc"), F.col("other_at").alias("at"), F.col("doc").alias("other"),
                                                             F.col("at").alias("other_at"))).otherwise(F.struct("doc", "at", "other", "other_at"))
    matches = matches.select(swapped.alias("m")).select("m.*").withColumn("shift", F.col("other_at") - F.col("at"))
    length = least_words - SPARSITY + 1
    line = Window.partitionBy("doc", "other", "shift").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(line) > length, F.lit(True)).cast("int")
    joined = (matches.withColumn("apart", apart).withColumn("run", F.sum("apart").over(line))
              .groupBy("doc", "other", "shift", "run").agg(F.min("at").alias("start"), (F.max("at") + length).alias("end")))
    joined = stored(joined, "matches")
    return _extended(joined, texts, least_words).withColumnRenamed("id", id_col)


def _of_texts(batch: pd.DataFrame, found: list[Callable[[], np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The rows found in each text of a batch, with its ``doc``, some hundred texts at a time."""
    for at in range(0, len(batch), 500):
        parts = [find() for find in found[at:at + 500]]
        suffix, around, place, first = np.concatenate(parts, axis=1)
        doc = np.repeat(batch["doc"].to_numpy()[at:at + 500], [part.shape[1] for part in parts])
        yield pd.DataFrame({"suffix": suffix, "around": around, "doc": doc, "at": place, "first": first})


def _neighbours(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matches of sorted neighbours (``doc, at, other, other_at``), and suffixes (``doc, at``) to be told apart by windows."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, 0
        for batch in batches:
            rows = _without_repeats(batch if last is None else pd.concat([last, batch], ignore_index=True))
            if seen < 2:
                yield _found("edge", rows.iloc[seen:2])
                seen = min(len(rows), 2)
            yield from _compared(rows)
            last = rows.iloc[-2:]
        if last is not None:
            yield _found("edge", last)

    ordered = kept.where(F.col("first") == SORTED).select(*ORDER).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    schema = f"kind string, {ROWS}, other long, other_at long"
    found = stored(ordered.mapInPandas(compare, schema), "neighbours")
    # Neighbours on both sides of a partition's edge: four suffixes a partition at most.
    edges = found.where("kind = 'edge'").select(*ORDER).distinct().toPandas()
    across = [row for part in _compared(edges.sort_values(ORDER, ignore_index=True)) for row in part.itertuples(index=False, name=None)]
    found = found.union(kept.sparkSession.createDataFrame(across, schema))
    return (found.where("kind = 'match'").select("doc", "at", "other", "other_at"),
            found.where("kind = 'apart'").select("doc", "at"))


def _at_all_places(matches: DataFrame, kept: DataFrame) -> DataFrame:
    """Matches of the first places of a sequence in two texts, then of the second ones, and so on.

    The text with fewer places begins again with its first. So texts that say a
    line over and over match in long stretches, not once for every distance
    between two of its places.
    """
    places = (kept.where(F.col("first") != SORTED).groupBy("doc", "first").agg(F.sort_array(F.collect_set("at")).alias("later"))
              .select("doc", "first", F.concat(F.array("first"), "later").alias("all")))
    for doc, at in (("doc", "at"), ("other", "other_at")):
        own = places.select(F.col("doc").alias("d"), F.col("first").alias("p"), F.col("all").alias(f"{doc}_places"))
        matches = matches.join(own, (F.col(doc) == F.col("d")) & (F.col(at) == F.col("p")), "left").drop("d", "p")
    doc_places, other_places = F.coalesce("doc_places", F.array("at")), F.coalesce("other_places", F.array("other_at"))
    most = F.greatest(F.size(doc_places), F.size(other_places))
    return matches.withColumn("n", F.explode(F.sequence(F.lit(0), most - 1))).select(
        "doc", F.get(doc_places, F.col("n") % F.size(doc_places)).alias("at"),
        "other", F.get(other_places, F.col("n") % F.size(other_places)).alias("other_at"))


def _without_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Sorted suffixes without those of repeated rows."""
    values = rows[ORDER].to_numpy(np.int64)
    new = np.ones(len(rows), bool)
    new[1:] = (values[1:] != values[:-1]).any(axis=1)
    return rows[new]


def _compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Sorted suffixes that match the one before, and those that need windows.

    Suffixes with equal words around match. Two that only begin alike match if
    there is no third. Of more, two of each kind of surroundings are told apart
    by windows: they are of different documents, if the kind has several.
    """
    suffix, around, doc = (rows[c].to_numpy(np.int64) for c in ("suffix", "around", "doc"))
    new, match, apart = (np.zeros(len(rows), bool) for _ in range(3))
    new[1:] = suffix[1:] != suffix[:-1]
    match[1:] = ~new[1:] & (around[1:] == around[:-1])
    for step in (1, 2):
        differs = (suffix[step:] == suffix[:-step]) & (around[step:] != around[:-step])
        apart[step:] |= differs
        apart[:-step] |= differs
    second = np.flatnonzero(new[1:-2] & ~new[2:-1] & new[3:]) + 2
    apart[second] = apart[second - 1] = False
    match[second] = doc[second] != doc[second - 1]
    own = np.flatnonzero(match)
    yield _found("match", rows.iloc[own], rows.iloc[own - 1])
    yield _found("apart", rows.iloc[apart])


def _found(kind: str, rows: pd.DataFrame, others: pd.DataFrame | None = None) -> pd.DataFrame:
    hashes = rows[["suffix", "around"]] if kind == "edge" else 0
    found = pd.DataFrame({"kind": kind, "suffix": 0, "around": 0, "doc": rows["doc"], "at": rows["at"], "other": 0, "other_at": 0})
    found[["suffix", "around"]] = hashes
    if others is not None:
        found[["other", "other_at"]] = others[["doc", "at"]].to_numpy()
    return found


def _extended(joined: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Matches grown over all equal words on both sides.

    A round compares the next ``REACH`` words at each end. Matches that are equal
    so far are joined where they now overlap and go on, by longer stretches whose
    hashes tell that they are equal.
    """
    done, rows, stretches = [], joined, 0
    while not rows.isEmpty():
        grown = stored(_grown(rows, texts, stretches), "matches")
        done.append(grown.where("not goes_on"))
        line = Window.partitionBy("doc", "other", "shift").orderBy("start", "end")
        apart = F.coalesce(F.col("start") > F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
        rows = stored(grown.where("goes_on").withColumn("run", apart.cast("int")).withColumn("run", F.sum("run").over(line))
                      .groupBy("doc", "other", "shift", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")), "matches")
        stretches = STRETCHES
    if not done:
        done = [_grown(rows, texts, stretches)]
    rows = reduce(DataFrame.union, done).where(F.col("end") - F.col("start") >= least_words).select(
        "id", "other_id", "start", (F.col("start") + F.col("shift")).alias("other_start"),
        (F.col("end") - F.col("start")).alias("n_words"))
    other = rows.select(F.col("other_id").alias("id"), F.col("id").alias("other_id"), F.col("other_start").alias("start"),
                        F.col("start").alias("other_start"), "n_words")
    return rows.union(other).distinct()


def _grown(joined: DataFrame, texts: DataFrame, stretches: int) -> DataFrame:
    """Matches with more equal words on both sides; ``goes_on`` if there may be yet more."""
    start, end, shift = F.col("start"), F.col("end"), F.col("shift")
    ends = [("doc", start, BACK), ("doc", end, ONWARD), ("other", start + shift, BACK), ("other", end + shift, ONWARD)]
    wanted = joined.select(F.explode(F.array(*(F.struct(F.col(d).alias("doc"), (2 * at + way).alias("at")) for d, at, way in ends))).alias("e"))
    wanted = wanted.select("e.*").distinct().groupBy("doc").agg(F.collect_list("at").alias("places"))
    known = texts.join(wanted.withColumnRenamed("doc", "d"), F.col("doc") == F.col("d"))
    beside = stored(known.select("doc", "id", F.explode(_words_beside(F.col("text"), F.col("places"), stretches)).alias("w"))
                    .select("doc", "id", "w.*").dropDuplicates(["doc", "at"]), "words")
    rows = joined
    for (doc, at, way), name in zip(ends, ("left", "right", "other_left", "other_right")):
        words = beside.select(F.col("doc").alias("d"), F.col("at").alias("p"), F.col("id").alias(f"{name}_id"),
                              F.struct("words", "stretches").alias(name))
        rows = rows.join(words, (F.col(doc) == F.col("d")) & (2 * at + way == F.col("p"))).drop("d", "p")

    def equal_words(a: str, b: str) -> Column:
        """Words from the first on that are equal; arrays of different length are filled with null."""
        differs = F.zip_with(f"{a}.words", f"{b}.words", lambda x, y: F.coalesce(x != y, F.lit(True)))
        differing = F.array_position(differs, True)
        longer = F.zip_with(f"{a}.stretches", f"{b}.stretches", lambda x, y: F.coalesce(x == y, F.lit(False)))
        longest = F.size(F.filter(longer, lambda same: same))
        return (F.when(differing > 0, differing - 1).when(F.size(f"{a}.words") < REACH, F.size(f"{a}.words"))
                .otherwise((REACH * F.pow(F.lit(2), longest)).cast("long")))

    rows = rows.select(F.col("left_id").alias("id"), F.col("other_left_id").alias("other_id"), "doc", "other", "shift", "start", "end",
                       equal_words("left", "other_left").alias("more_left"), equal_words("right", "other_right").alias("more_right"))
    return rows.select("id", "other_id", "doc", "other", "shift", (F.col("start") - F.col("more_left")).alias("start"),
                       (F.col("end") + F.col("more_right")).alias("end"),
                       ((F.col("more_left") >= REACH) | (F.col("more_right") >= REACH)).alias("goes_on"))


def _words_beside(text: Column, places: Column, stretches: int) -> Column:
    """Hashes of the next ``REACH`` words from each place, one way or the other, and of stretches of twice as many, and so on.

    A place is twice a word's position, plus ``BACK`` or ``ONWARD``. Stretches that the text is too short for are null.
    """

    @F.pandas_udf("array<struct<at:long,words:array<int>,stretches:array<long>>>")
    def of(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def beside(text: str, places: np.ndarray) -> list[dict]:
            said = _words(text)
            words = np.fromiter(map(zlib.crc32, said), np.uint32).view(np.int32)
            at, way = places // 2, places % 2
            longer = [[]] * len(places)
            if stretches:
                length = REACH << np.arange(1, stretches + 1)
                first = at[:, None] - np.where(way == BACK, 1, 0)[:, None] * length
                fits = (first >= 0) & (first + length <= len(said))
                hashes = _hashing(said)(np.where(fits, first, 0), np.where(fits, first + length, 0)).view(np.int64)
                longer = [row[: n] for row, n in zip(hashes, fits.sum(axis=1).tolist())]
            return [{"at": place, "words": words[max(0, p - REACH):p][::-1] if back else words[p:p + REACH], "stretches": more}
                    for place, p, back, more in zip(places.tolist(), at.tolist(), (way == BACK).tolist(), longer)]

        return pd.Series([beside(t, p) for t, p in zip(texts, wanted)])

    return of(text, places)
