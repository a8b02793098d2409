"""Ranked lexical search of a query set over all documents, without random access (NRA).

Every partition of the documents is an index of its own: it holds, for each
query term, the list of its documents sorted by impact, which is what the term
adds to a document's score. A query reads its lists from the top and keeps an
interval for the score of every document met: at least what its read impacts
add up to, at most that plus the next unread impact of each other list. Once no
unread document can reach the best ones, the lists are read on only for those
whose interval still does, which settles members, ties and scores. The best of
all partitions are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starframe.llm.words import words
from starframe.session import stored

#: Query terms that are broadcast and answered in one pass over the documents.
TERMS_AT_ONCE = 1_000_000
#: Each round reads down to a quarter of the impact that the round before it reached.
READ_DOWN_TO = 4


def ranked_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", best: int = 10) -> DataFrame:
    """The ``best`` documents with a score above 0 for every item: ``item_col, rank, id_col, score``.

    A term that ``df`` of N documents hold weighs w = floor(1000 ln((2N+2)/(2df+1)));
    only documents with terms count. A document with n terms, of L in all, scores
    for each of the item's terms it holds tf times w * (10^9 tf div (1000 tf + 8m)),
    with m = 10 + (90 n N div L). Equal scores rank by ascending id. Null texts
    have no terms. Repeated documents each get a place; items that share an id
    are one item with the terms of all. Items without a match, and other
    columns, give nothing.
    """
    terms = _item_terms(items, item_col, item_text_col)
    blocks = terms.count() // TERMS_AT_ONCE + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = reduce(DataFrame.union, (_answered(docs, terms.where(block == i), best) for i in range(blocks)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Each item's distinct terms: (item, term)."""
    @F.arrow_udf("array<string>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode("utf-8", "surrogatepass") for w in set(words(t))] for t in texts.to_pylist()], pa.list_(pa.string()))

    return stored(items.select(F.col(item_col).alias("item"), F.explode(distinct(text_col)).alias("term")).distinct(), "terms")


def _answered(docs: DataFrame, item_terms: DataFrame, best: int) -> DataFrame:
    """The best documents of each partition for every item of a block: (item, id, score)."""
    spark = docs.sparkSession
    asked = item_terms.select(F.dense_rank().over(Window.orderBy("item")).alias("number"), "item", "term")
    rows = asked.collect()  # TERMS_AT_ONCE or so
    vocabulary = {term: i for i, term in enumerate(sorted({r.term for r in rows}))}
    queries: dict[int, list[int]] = {}
    for r in rows:
        queries.setdefault(r.number, []).append(vocabulary[r.term])
    known = spark.sparkContext.broadcast({term.encode("utf-8", "surrogatepass"): i for term, i in vocabulary.items()})
    postings = stored(docs.mapInArrow(
        lambda batches: _postings(batches, known.value), f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>"),
        "postings")

    n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    index = spark.sparkContext.broadcast((queries, weights))
    found = postings.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _searched(batches, *index.value, n_docs, n_terms, best), f"number int, id {docs.schema['id'].dataType.simpleString()}, score long")
    named = asked.select("number", "item").distinct()
    return found.join(F.broadcast(named), "number").select("item", "id", "score")


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document the number of its terms, and those of the vocabulary with their counts."""
    for batch in batches:
        lengths, ends, terms, counts = [], [0], [], []
        for text in batch["text"]:
            said = words(text.as_py())
            held = [(vocabulary[w], n) for w, n in Counter(said).items() if w in vocabulary]
            lengths.append(len(said))
            terms += [t for t, _ in held]
            counts += [n for _, n in held]
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "n", "terms", "counts"])


def _searched(batches: Iterator[pa.RecordBatch], queries: dict[int, list[int]], weights: np.ndarray, n_docs: int, n_terms: int,
              best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each batch for every query."""
    for batch in batches:
        # Documents in the order in which equal scores rank.
        batch = batch.take(pc.sort_indices(batch["id"], null_placement="at_start"))
        size = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
        terms, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        norm = 10 + 90 * batch["n"].to_numpy() * n_docs // n_terms
        impact = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, size)))
        order = np.lexsort((-impact, terms))
        terms, impact, doc = terms[order], impact[order], np.repeat(np.arange(batch.num_rows), size)[order]
        bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
        numbers, docs, scores = [], [], []
        for number, wanted in queries.items():
            lists = [(doc[bounds[t]:bounds[t + 1]], impact[bounds[t]:bounds[t + 1]]) for t in wanted if bounds[t] < bounds[t + 1]]
            at, score = best_documents(lists, batch.num_rows, best)
            numbers.append(np.full(len(at), number, np.int32))
            docs.append(at)
            scores.append(score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(numbers)), batch["id"].take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores))],
            ["number", "id", "score"])


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents by their sum of impacts, highest first, equal ones by number; none with a sum of 0.

    Each list holds the numbers of a term's documents and their impacts, highest first.
    """
    low = np.zeros(n_docs, np.int64)
    read = [0] * len(lists)
    reach = max((int(impacts[0]) for _, impacts in lists), default=0)
    while reach > 0:
        reach //= READ_DOWN_TO
        for i, (docs, impacts) in enumerate(lists):
            to = int(np.searchsorted(-impacts, -reach, "right")) if reach else len(impacts)
            low[docs[read[i]:to]] += impacts[read[i]:to]
            read[i] = to
        unread = [int(impacts[to]) if to < len(impacts) else 0 for (_, impacts), to in zip(lists, read)]
        least = int(np.partition(low, -best)[-best]) if n_docs >= best else 0
        if sum(unread) < least:
            # Nothing new can enter; read on for what may still be among the best.
            high = low + sum(unread)
            for (docs, _), to, more in zip(lists, read, unread):
                high[docs[:to]] -= more
            open_docs = high >= least
            for (docs, impacts), to in zip(lists, read):
                wanted = open_docs[docs[to:]]
                low[docs[to:][wanted]] += impacts[to:][wanted]
            low[~open_docs] = 0
            break
    found = np.flatnonzero(low)
    found = found[np.lexsort((found, -low[found]))][:best]
    return found, low[found]
