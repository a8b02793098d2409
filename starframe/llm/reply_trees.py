"""Conversations from reply trees, formatted for chat training.

Messages point at the message they answer. Iterative self-joins double the
distance each pointer spans, so a thread of n messages takes about log2(n)
rounds; the same pointers then list every message of the best-scored
root-to-leaf paths. Each chosen path becomes one text of marked turns, with
control strings inside messages escaped reversibly.

Template, one per turn: ``<turn ROLE>TEXT</turn>`` and a line feed, with the
role percent-encoded. Inside a text, ``<turn`` and ``</turn`` (and forms that
are already escaped) get one backslash before ``turn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.session import stored

TURN_END = "</turn>\n"


def linear_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages of plain conversations: every row answers the row before it.

    Rows are ordered by turn (null first), then role and text, so rows that
    repeat a turn stay and follow each other.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    node = F.row_number().over(order).cast("long")
    return (rows.select("conv", node.alias("node"), "role", "text")
            .select("conv", "node", (F.col("node") - 1).alias("parent"), "role", "text",
                    F.lit(0.0).alias("score")))


def best_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of every conversation, one row per message on a path.

    ``messages`` has ``conv, node, parent, role, text, score``; ``node`` is
    unique in its conversation. A message whose parent is null or unknown is a
    root. Paths rank by their mean score (null counts 0), then by leaf.
    Messages on a reply cycle, and answers to them, have no root and are left
    out. Returns ``conv, leaf, position, role, text``.
    """
    messages = stored(messages.select("conv", "node", "parent", "role", "text", "score"), "messages")
    known = messages.select(F.col("conv").alias("c"), F.col("node").alias("n"))
    links = messages.join(known, F.col("conv").eqNullSafe(F.col("c")) & (F.col("parent") == F.col("n")), "left")
    level = stored(links.select("conv", "node", F.col("n").alias("up"), F.lit(1).cast("long").alias("length"),
                                F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "paths")
    levels, ended = [level], level.where("up is null")
    total, pointers = level.agg(F.count("*"), F.count("up")).first()
    while pointers and 1 << len(levels) <= 2 * total:
        level = stored(_doubled(level.where("up is not null"), ended.union(level.where("up is not null"))), "paths")
        levels.append(level)
        ended = ended.union(level.where("up is null"))
        pointers = level.agg(F.count("up")).first()[0]
    answered = levels[0].where("up is not null").select(F.col("conv").alias("c"), F.col("up").alias("n")).distinct()
    rank = Window.partitionBy("conv").orderBy(F.desc(F.col("total") / F.col("length")), "node")
    leaves = (ended.join(answered, F.col("conv").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")), "left_anti")
              .withColumn("place", F.row_number().over(rank)).where(F.col("place") <= best))
    path = stored(leaves.select("conv", F.col("node").alias("leaf"), "node", F.col("length").alias("position")), "paths")
    for k in reversed(range(len(levels))):
        path = stored(_with_ancestors(path, levels[k], 1 << k), "paths")
    said = messages.select(F.col("conv").alias("c"), F.col("node").alias("n"), "role", "text")
    return (path.join(said, F.col("conv").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")))
            .select("conv", "leaf", "position", "role", "text"))


def _doubled(pointers: DataFrame, level: DataFrame) -> DataFrame:
    """Every pointer followed by the pointer it leads to; null once that is a root's."""
    upper = level.select(F.col("conv").alias("c"), F.col("node").alias("n"), F.col("up").alias("up2"),
                         F.col("length").alias("length2"), F.col("total").alias("total2"))
    return (pointers.join(upper, F.col("conv").eqNullSafe(F.col("c")) & (F.col("up") == F.col("n")))
            .select("conv", "node", F.col("up2").alias("up"), (F.col("length") + F.col("length2")).alias("length"),
                    (F.col("total") + F.col("total2")).alias("total")))


def _with_ancestors(path: DataFrame, level: DataFrame, distance: int) -> DataFrame:
    """The path rows and, for each, its ancestor ``distance`` messages above."""
    jumps = level.where("up is not null").select(F.col("conv").alias("c"), F.col("node").alias("n"), "up")
    above = (path.join(jumps, F.col("conv").eqNullSafe(F.col("c")) & (F.col("node") == F.col("n")))
             .select("conv", "leaf", F.col("up").alias("node"), (F.col("position") - distance).alias("position")))
    return path.union(above)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?)(\\*turn)", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?)\\(\\*turn)", r"$1$2")


def formatted_paths(paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per path: ``conv, leaf, formatted, loss_spans``.

    ``loss_spans`` lists the [start, end) code points of the texts of
    ``learned_role``, in order. A null text counts as empty, a null role as an
    empty role.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))
    turns = paths.select("conv", "leaf", "position", (role == learned_role).alias("learned"), head.alias("head"),
                         escaped(F.coalesce("text", F.lit(""))).alias("body"))
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    before = F.sum(length).over(Window.partitionBy("conv", "leaf").orderBy("position")) - length
    start = before + F.char_length("head")
    turns = turns.select("conv", "leaf", F.struct(
        "position", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), "learned",
        F.struct(start.alias("start"), (start + F.char_length("body")).alias("end")).alias("span")).alias("t"))
    whole = turns.groupBy("conv", "leaf").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return whole.select("conv", "leaf", F.array_join("t.turn", "").alias("formatted"),
                        F.transform(F.filter("t", lambda x: x["learned"]), lambda x: x["span"]).alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text, read back: an array of (role, text)."""
    pieces = F.split(formatted, TURN_END, -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ">", 1)
        skip = F.char_length(head)
        return F.struct(F.url_decode(F.substr(head, F.lit(len("<turn ") + 1))).alias("role"),
                        unescaped(F.substr(piece, skip + 2)).alias("text"))

    return F.transform(turns, turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
