"""Connected components of a link table, by alternating star contraction.

Every round rewires links towards the smallest node seen so far: first each
node hands its larger neighbours to its smallest one, then its smaller ones.
The number of rounds grows with the logarithm of the longest chain, whatever
the order of the node keys. Each round is two partial/final minimum
aggregates and two equi-joins, so the links of a hub are never held in memory
together, though one task may read them all. It is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.session import stored

#: Up to so many links, Spark may broadcast a table of nodes. Tables of more nodes pack so well that their size in a
#: shuffle says little about the memory they take, so they are joined by merging and never pass through the driver.
MOST_BROADCAST = 100_000


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components by their smallest node: columns ``node`` and ``component``.

    Every node that links connect with a smaller one has a row; any other node
    is its own component. Self-links, repeated links, either direction and null
    ends are all accepted.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        edges = stored(_contract(edges, merge=state[0] > MOST_BROADCAST), "links")
        after = _state(edges)
        if after == state:
            break
        state = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _contract(edges: DataFrame, merge: bool) -> DataFrame:
    def nodes(df: DataFrame) -> DataFrame:
        return df.hint("merge") if merge else df

    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))
    smallest = smallest.select("at", F.least("at", "low").alias("low"))
    large = (edges.join(nodes(smallest), edges["lo"] == smallest["at"])
             .select("hi", F.col("low").alias("lo")).distinct())
    own = large.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))
    small = (large.join(nodes(own), large["hi"] == own["at"])
             .where(F.col("lo") > F.col("low"))
             .select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
    return small.union(own).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of the links: equal from the round on in which nothing moves."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return row[0], row[1]
