"""Benchmark decontamination with a positional inverted index of the training texts.

The index stores a posting (term, document, position) for every pair of
neighbouring words that any benchmark item has, too; pairs are some hundred
times rarer than their words. Each window of an item is looked up by its rarest
pairs: so many that two of them stand in their places wherever the window does,
even with as many words changed as a near match may have. Their offset-adjusted
postings are intersected, and what survives is verified word by word in the
documents themselves, which tells exact matches from near ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for the word after the last one, or for any word.
ALONE = ""


def words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters; none for null."""
    found = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(found, "")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  near_words: int = 8) -> DataFrame:
    """Benchmark passages in every document.

    A window is ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one window. Returns one row per row of ``docs``:
    ``id_col, text_key`` (hash of the text), ``n_words, n_hit`` (words inside
    an occurrence of a window), ``items`` (sorted ids, as strings, of items
    with an occurrence) and ``n_near_items`` (items with at least
    ``near_words`` words of a window in place, exact ones included).
    Repeated rows each get a result. Null texts have no words; items
    with a null id count as hits but are not listed. Other columns are ignored.
    """
    if 2 * (window - near_words) + 2 > window - 1:
        raise ValueError("a near match must keep more than half of a window's words, and three more")
    item = F.col("item_words")
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                                    words(F.col(item_text_col)).alias("item_words"))
                   .where(F.size("item_words") > 0).distinct()
                   .withColumn("item", F.monotonically_increasing_id()), "items")
    single = not items.where(F.size("item_words") == 1).isEmpty()
    item_pairs = items.select("item", F.posexplode(F.slice(_pairs(item), F.lit(1), F.greatest(F.size(item) - 1, F.lit(1))))
                              .alias("at", "pair")).select("item", "at", "pair.*")
    vocabulary = stored(item_pairs.select("word", "after").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    item_terms = stored(item_pairs.join(vocabulary, ["word", "after"]).select("item", "at", "term"), "items")

    index = _index(docs, vocabulary, id_col, text_col, single)
    postings, texts = index.where("term is not null").select("term", "row", "position"), index.where("term is null")
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))

    # The rarest pairs of every window, those that no document has included. A changed word breaks two pairs.
    length = F.least(F.size(item), F.lit(window))
    pairs, broken = F.greatest(length - 1, F.lit(1)), 2 * F.greatest(length - near_words, F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(F.size(item) - window, F.lit(0)))
    spans = items.select("item", F.explode(starts).alias("start"), pairs.alias("pairs"), F.least(broken + 2, pairs).alias("looked_up"),
                         F.least(F.lit(2), pairs - broken).alias("least"))
    in_window = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + F.col("pairs"))
    term = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")
    rarest = (spans.join(item_terms, "item").where(in_window).join(frequency, "term", "left")
              .groupBy("item", "start", "looked_up", "least").agg(F.array_sort(F.collect_list(term)).alias("t"))
              .select("item", "least", F.explode(F.slice("t", F.lit(1), F.col("looked_up"))).alias("t")))
    wanted = stored(rarest.where("t.n > 0").select("item", "least", "t.at", "t.term").distinct(), "windows")
    places = stored(_intersected(postings, wanted), "places")
    in_place = _words_in_place(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), texts, places, items)
    line = Window.partitionBy("row", "item", "shift").orderBy("at")
    around = F.count("*").over(line.rangeBetween(0, window - 1))
    runs = (in_place.select("row", "item", "shift", "at", (F.col("at") - F.row_number().over(line)).alias("run"),
                            around.alias("around"))
            .groupBy("row", "item", "shift", "run")
            .agg(F.min("at").alias("from"), F.max("at").alias("to"), F.max("around").alias("around")))
    lengths = items.select("item", "item_id", F.least(F.size(item), F.lit(window)).alias("length"))
    runs = stored(runs.join(lengths, "item").withColumn(
        "exact", F.col("to") - F.col("from") + 1 >= F.col("length")), "matches")
    exact = runs.where("exact")
    hit = (exact.select("row", F.explode(F.sequence(F.col("shift") + F.col("from"), F.col("shift") + F.col("to"))).alias("p"))
           .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    named = exact.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    nearly = (runs.where(F.col("exact") | (F.col("around") >= near_words))
              .groupBy("row").agg(F.count_distinct("item").alias("n_near_items")))
    found = nearly.join(hit, "row", "left").join(named, "row", "left").withColumnRenamed("row", "of")
    return (texts.join(found, F.col("row") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), "text_key", F.col("position").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items")))


def _intersected(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where ``least`` wanted terms of an item stand in place: ``row, item, shift``, shift being the item's first word."""
    return (postings.join(wanted, "term").groupBy("row", "item", (F.col("position") - F.col("at")).alias("shift"))
            .agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least").select("row", "item", "shift"))


def _pairs(said: Column) -> Column:
    """Every word with the word after it, ``ALONE`` behind the last: an array of (word, after)."""
    after = F.concat(F.slice(said, F.lit(2), F.size(said)), F.array(F.lit(ALONE)))
    return F.arrays_zip(said.alias("word"), after.alias("after"))


def _index(docs: DataFrame, vocabulary: DataFrame, id_col: str, text_col: str, single: bool) -> DataFrame:
    """Stored postings, and per document one row without a term whose position is its number of words.

    Words are looked up without the word after them too if there are items of a ``single`` word.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.xxhash64(text_col).alias("text_key"), words(F.col(text_col)).alias("w"))
    each = texts.select("row", "id", "text_key", F.posexplode(
        F.arrays_zip(F.concat("w", F.array(F.lit(None).cast("string"))).alias("word"),
                     F.slice("w", F.lit(2), F.size("w")).alias("after"))).alias("position", "pair"))
    each = each.select("row", "id", "text_key", "position", "pair.word", "pair.after")
    if single:
        both = F.explode(F.when(F.col("word").isNull(), F.array("after")).otherwise(F.array("after", F.lit(ALONE))))
        each = each.withColumn("after", both)
    known = vocabulary.select(F.col("word").alias("known"), F.col("after").alias("then"), "term")
    last = F.col("word").isNull()
    return stored(each.join(known, (F.col("word") == F.col("known")) & (F.col("after") == F.col("then")), "left")
                  .where(F.col("term").isNotNull() | last)
                  .select("term", "row", "position", F.when(last, F.col("id")).alias("id"),
                          F.when(last, F.col("text_key")).alias("text_key")), "postings")


def _words_in_place(docs: DataFrame, texts: DataFrame, places: DataFrame, items: DataFrame) -> DataFrame:
    """Words of the items that stand in their places where an item may lie: ``row, item, shift, at``.

    Only documents with such places are read again; each meets all its places at once.
    """
    asked = places.join(items.select("item", "item_words"), "item").groupBy("row").agg(
        F.collect_list(F.struct("item", "shift", "item_words")).alias("places"))
    keys = texts.select(F.col("row").alias("r"), F.col("id").alias("of"), F.col("text_key").alias("key"))
    wanted = stored(keys.join(places.select("row").distinct(), F.col("row") == F.col("r"), "left_semi"), "wanted")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("key"))
    said = docs.join(wanted.select("of", "key").distinct(), same, "left_semi").select("id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    met = said.join(wanted.join(asked, F.col("row") == F.col("r")), F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")))

    def in_place(place: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(place["item_words"]) - 1)
        same = F.filter(at, lambda i: F.get("w", (place["shift"] + i).cast("int")) == F.get(place["item_words"], i))
        return F.struct(place["item"].alias("item"), place["shift"].alias("shift"), same.alias("at"))

    # Repeated documents meet the places of all their copies, which are the same.
    return (met.select("row", F.inline(F.transform("places", in_place)))
            .select("row", "item", "shift", F.explode("at").alias("at")).distinct())


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    found = contamination(docs, benchmark, id_col, text_col, item_col, item_text_col).where("n_hit > 0")
    found = found.select(F.col(id_col).alias("hit id"), F.col("text_key").alias("hit key")).distinct()
    return docs.join(found, F.col(id_col).eqNullSafe(F.col("hit id")) & (F.xxhash64(text_col) == F.col("hit key")), "left_anti")
