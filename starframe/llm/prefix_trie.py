"""Prefix trie of conversations: what many of them begin with, and what storing that once saves.

A conversation is a path of turns; equal beginnings are one node. Sorted paths
are cut into shards, and each shard's trie is written in preorder as balanced
parentheses, one pair a node. A range-minimum tree over their excess finds the
parenthesis that closes a node and so the run of nodes under it; what stands in
that run is a difference of two cumulative sums. Only nodes on the first or last
path of a shard can go on in another one. These spines are few, and their own
trie, in which equal nodes of different shards merge, gives their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.session import stored

#: Bytes of a turn's digest, by which turns are compared.
DIGEST = 16
#: Digests that a shard holds, about; a conversation is never split.
SHARD_TURNS = 2_000_000
BLOCK = 64
ENDS = "key binary, conv long, members long, ends string"
NODES = ("spine boolean, shard int, position long, key binary, parent_key binary, size long, conv_id long, depth long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (none) on.

    ``conversations`` lists the ids of all conversations; those without turns
    belong to the root alone. Turns are ordered by ``turn_col`` (null first),
    then role and text, so rows that repeat a turn follow each other. A null
    role or text is empty; rows with a null id are left out. No conversations
    give no rows.

    ``conv_id`` is the smallest member of a node, ``n_convs`` its members,
    ``n_leaves`` the childless nodes in its subtree, ``saved_tokens`` the bytes
    of text that its subtree stores once instead of once a member, and
    ``ends_sha256`` the digest of the ids, ascending, of the conversations that
    end here. A conversation passes through memory as some 24 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    said = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    paths = turns.select(F.col(conv_col).cast("long").alias("of"), said.alias("t")).groupBy("of").agg(F.array_sort(F.collect_list("t")).alias("t"))
    known = conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null").distinct()
    paths = stored(known.join(paths, F.col("conv") == F.col("of"), "left").select(
        "conv", F.unhex(F.array_join(F.coalesce("t.digest", F.array().cast("array<string>")), "")).alias("path"),
        F.coalesce("t.size", F.array().cast("array<long>")).alias("sizes")), "paths")

    # Copies of a conversation are one path; only their ids are brought together, and pass through in order.
    ends = (paths.select(F.unhex(F.md5("path")).alias("key"), "conv").repartition("key").sortWithinPartitions("key", "conv")
            .mapInPandas(_ends, ENDS))
    shards = paths.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()[0] // SHARD_TURNS + 1
    nodes = stored(ends.join(paths, "conv").select("conv", "path", "sizes", "members", "ends")
                   .repartitionByRange(shards, "path").sortWithinPartitions("path")
                   .withColumn("shard", F.spark_partition_id()).mapInPandas(_shard, NODES), "nodes")
    spines = stored(nodes.where("spine").coalesce(1).mapInPandas(_merged, NODES), "spines")
    parents = spines.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv"))
    inner = nodes.where("not spine").join(parents, F.col("parent_key") == F.col("parent"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent_conv"))
    return inner.select(*RESULT).union(spines.select(*RESULT))


def _ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest id, number and digest of all ids of every key, from rows sorted by key and id."""
    key, conv, members, digest = None, 0, 0, hashlib.sha256()
    for frame in frames:
        done, keys, convs = [], frame["key"].to_numpy(), frame["conv"].tolist()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(starts, starts[1:]):
            of, ids = keys[start], convs[start:end]
            if of != key:
                if members:
                    done.append((key, conv, members, digest.hexdigest()))
                key, conv, members, digest = of, ids[0], 0, hashlib.sha256()
            digest.update((("," if members else "") + ",".join(map(str, ids))).encode())
            members += len(ids)
        yield pd.DataFrame(done, columns=["key", "conv", "members", "ends"])
    if members:
        yield pd.DataFrame([(key, conv, members, digest.hexdigest())], columns=["key", "conv", "members", "ends"])


def next_at_most(values: np.ndarray, after: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each query the first index behind ``after`` whose value is at most its limit; there must be one.

    Blocks whose minimum is too high are skipped, and blocks of blocks alike.
    """
    padded = np.concatenate((values, np.full(-len(values) % BLOCK, np.iinfo(values.dtype).max, values.dtype))).reshape(-1, BLOCK)
    found = np.empty(len(after), np.int64)
    for part in (slice(i, i + (1 << 16)) for i in range(0, len(after), 1 << 16)):
        block, limit = after[part] // BLOCK, limits[part]
        hit = (padded[block] <= limit[:, None]) & (np.arange(BLOCK) > (after[part] % BLOCK)[:, None])
        at, beyond = block * BLOCK + hit.argmax(axis=1), ~hit.any(axis=1)
        if beyond.any():
            later = next_at_most(padded.min(axis=1), block[beyond], limit[beyond])
            at[beyond] = later * BLOCK + (padded[later] <= limit[beyond][:, None]).argmax(axis=1)
        found[part] = at
    return found


def subtree_sizes(depth: np.ndarray) -> np.ndarray:
    """Nodes in the subtree of each node of a tree in preorder, itself included."""
    opens = 2 * np.arange(len(depth)) - depth
    excess = np.full(2 * len(depth), -1, np.int64)
    excess[opens] = 1
    closes = next_at_most(np.cumsum(excess), opens, depth)
    return (closes - opens + 1) // 2


def _below(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the values in each node's subtree."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[np.arange(len(sizes)) + sizes] - sums[:-1]


def _smallest_below(values: np.ndarray, depth: np.ndarray, parent: np.ndarray) -> np.ndarray:
    smallest, by_depth = values.copy(), np.argsort(depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:0:-1]:
        np.minimum.at(smallest, parent[level], smallest[level])
    return smallest


def _shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the trie of one partition's sorted, distinct paths; those on a spine with only what no other spine node holds."""
    frames = list(frames)
    if not sum(map(len, frames)):
        return
    rows = pd.concat(frames, ignore_index=True)
    depth, parent, size, last, line, before = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [], [0], b""
    n = 1
    for path, sizes in zip(rows["path"], rows["sizes"]):
        length, shared = len(path) // DIGEST, 0
        while shared < length and path[shared * DIGEST:(shared + 1) * DIGEST] == before[shared * DIGEST:(shared + 1) * DIGEST]:
            shared += 1
        new = range(n, n + length - shared)
        if new:
            depth.append(np.arange(shared + 1, length + 1))
            parent.append(np.concatenate(([line[shared]], np.arange(n, new[-1]))))
            size.append(np.asarray(sizes[shared:], np.int64))
            line[shared + 1:] = new
        n += len(new)
        last.append(line[length])
        before = path
    depth, parent, size = map(np.concatenate, (depth, parent, size))
    members, conv = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    members[last], conv[last] = rows["members"], rows["conv"]
    ends = np.full(n, NO_ENDS, object)
    ends[last] = rows["ends"]

    nodes, sizes = np.arange(n), subtree_sizes(depth)
    first = len(rows["path"][0]) // DIGEST
    spine = (nodes <= first) | (nodes + sizes == n)
    n_convs = _below(members, sizes)
    n_leaves = _below((sizes == 1) & ~spine, sizes)
    saved = _below(np.where(spine, 0, (n_convs - 1) * size), sizes)
    children = np.bincount(parent[1:], minlength=n)
    smallest = _smallest_below(conv, depth, parent)

    # A spine node keeps what hangs from it directly; the rest of its subtree is counted at the spine nodes below it.
    hanging = nodes[~spine & spine[parent]]

    def at_spines(own: np.ndarray, whole: np.ndarray) -> np.ndarray:
        own = own.copy()
        np.add.at(own, parent[hanging], whole[hanging])
        return np.where(spine, own, whole)

    none = np.zeros(n, np.int64)
    children = np.where(spine, np.bincount(parent[hanging], minlength=n), children)
    n_convs, n_leaves, saved = at_spines(members, n_convs), at_spines(none, n_leaves), at_spines(none, saved)
    np.minimum.at(conv, parent[hanging], smallest[hanging])
    keys, of = np.full(n, None, object), [rows["path"][0], rows["path"].iloc[-1]]
    keys[0] = b""
    for node in nodes[spine][1:]:
        turn = slice((depth[node] - 1) * DIGEST, depth[node] * DIGEST)
        keys[node] = hashlib.md5(keys[parent[node]] + of[int(node > first)][turn]).digest()
    parent_conv = pd.Series(smallest[parent], dtype="Int64").mask(spine | spine[parent])
    yield pd.DataFrame({
        "spine": spine, "shard": rows["shard"][0], "position": nodes, "key": keys, "parent_key": np.where(nodes > 0, keys[parent], None),
        "size": size, "conv_id": np.where(spine, conv, smallest), "depth": depth, "parent_conv_id": parent_conv, "n_convs": n_convs,
        "n_children": children, "n_leaves": n_leaves, "saved_tokens": saved, "ends_sha256": ends})


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spine nodes of all shards, equal ones as one, with the totals of their subtrees."""
    frames = list(frames)
    if not sum(map(len, frames)):
        return
    rows = pd.concat(frames, ignore_index=True)
    # Shards follow each other in path order, so nodes stand in preorder where they first occur.
    rows = rows.sort_values(["shard", "position"])
    merged = rows.groupby("key", sort=False).agg({
        "parent_key": "first", "size": "first", "conv_id": "min", "depth": "first", "n_convs": "sum", "n_children": "sum",
        "n_leaves": "sum", "saved_tokens": "sum", "ends_sha256": lambda ends: next((e for e in ends if e != NO_ENDS), NO_ENDS)}).reset_index()
    depth, sizes = merged["depth"].to_numpy(), subtree_sizes(merged["depth"].to_numpy())
    parent = merged["key"].reset_index().set_index("key")["index"].reindex(merged["parent_key"]).fillna(0).astype(int).to_numpy()
    n_convs = _below(merged["n_convs"].to_numpy(), sizes)
    children = merged["n_children"] + np.bincount(parent[1:], minlength=len(merged))
    conv = _smallest_below(merged["conv_id"].to_numpy(), depth, parent)
    yield merged.assign(
        spine=True, shard=0, position=merged.index, conv_id=conv, n_convs=n_convs, n_children=children,
        parent_conv_id=pd.Series(conv[parent], dtype="Int64").mask(merged.index == 0),
        n_leaves=_below(merged["n_leaves"].to_numpy() + (children == 0), sizes),
        saved_tokens=_below(merged["saved_tokens"].to_numpy() + (n_convs - 1) * merged["size"].to_numpy(), sizes),
    )[[field.split()[0] for field in NODES.split(", ")]]
