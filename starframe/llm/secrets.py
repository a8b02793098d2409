"""Secret scans: credentials in texts, told from published examples by who uses them.

Patterns find candidate spans in every text. The hash of each candidate value
is then counted over the whole corpus by distinct repositories and owners: a
value that many owners carry is a copied example, one that stays with few
owners looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.session import stored

#: Kinds in the order in which spans with one start are listed: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "issued": (r"(?:gh[opsru]_|glpat-|sk-|xox[abprs]-)[A-Za-z0-9_-]{20,}", 0, 20),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]+?-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")


def secret_spans(text: Column) -> Column:
    """Candidate spans of a text, an array of (start, rank, kind, end, value) in that order.

    Offsets count code points, ends are exclusive. Matches of one kind don't
    overlap; those of different kinds may. Null and empty texts have none.
    """
    found = [_spans(F.coalesce(text, F.lit("")), rank, kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _spans(text: Column, rank: int, kind: str) -> Column:
    """Matches with their places: the text between matches gives every start."""
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    kept = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("spans"))

    def add(seen: Column, match: Column) -> Column:
        begin = seen["at"] + F.char_length(match["between"])
        end = begin + F.char_length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), match["value"].alias("value"))
        spans = F.when(F.char_length(match["value"]) >= least, F.array_append(seen["spans"], span))
        return F.struct(end.alias("at"), spans.otherwise(seen["spans"]).alias("spans"))

    matches = F.arrays_zip(whole.alias("whole"), value.alias("value"),
                           F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("between"))
    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.aggregate(matches, start, add, lambda seen: seen["spans"])).otherwise(F.array().cast(kept))


def value_ownership(candidates: DataFrame, widely: int) -> DataFrame:
    """Per value hash: distinct ``repository`` and ``owner`` values, and whether ``widely`` owners or more carry it."""
    by_owner = candidates.groupBy("value_hash", "owner").agg(F.lit(1).alias("one"))
    by_repository = candidates.groupBy("value_hash", "repository").agg(F.lit(1).alias("one"))
    owners = by_owner.groupBy("value_hash").agg(F.count("owner").alias("n_owners"))
    repositories = by_repository.groupBy(F.col("value_hash").alias("h")).agg(F.count("repository").alias("n_repositories"))
    return owners.join(repositories, F.col("value_hash") == F.col("h")).select(
        "value_hash", "n_owners", "n_repositories", (F.col("n_owners") >= widely).alias("example"))


def texts_with_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                       owner_col: str = "source", widely: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold secrets, in a struct ``row``, with their judged ``spans``.

    Each span is (start, rank, kind, end, value, example, n_owners,
    n_repositories). Rows without a candidate are absent. Null owners and
    repositories count as none. Repeated rows are judged apart, and clashing
    column names don't matter, since input columns stay inside ``row``.
    """
    spans = secret_spans(F.col("row")[text_col])
    found = (docs.select(F.struct("*").alias("row")).withColumn("spans", spans).where(F.size("spans") > 0)
             .select(F.monotonically_increasing_id().alias("row_id"), "row", "spans"))
    found = stored(found, "secrets")
    each = found.select("row_id", F.col("row")[repository_col].alias("repository"),
                        F.col("row")[owner_col].alias("owner"), F.explode("spans").alias("span"))
    each = each.withColumn("value_hash", F.sha2(F.col("span.value"), 256))
    owned = value_ownership(each, widely).withColumnRenamed("value_hash", "known_hash")
    judged = each.join(owned, F.col("value_hash") == F.col("known_hash")).select(
        F.col("row_id").alias("of"), F.struct("span.*", "example", "n_owners", "n_repositories").alias("span"))
    judged = judged.groupBy("of").agg(F.array_sort(F.collect_list("span")).alias("judged"))
    return found.join(judged, F.col("row_id") == F.col("of")).select("row", F.col("judged").alias("spans"))


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no candidate span is found."""
    return docs.where(F.size(secret_spans(F.col(text_col))) == 0)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced: ``[EXAMPLE KEY]`` for widely copied values, else ``[SECRET]``.

    Overlapping spans are replaced once, by the mark of the first.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(seen: Column, span: Column) -> Column:
        mark = F.when(span["example"], "[EXAMPLE KEY]").otherwise("[SECRET]")
        between = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        parts = F.when(span["start"] < seen["at"], seen["parts"]).otherwise(
            F.concat(seen["parts"], F.array(between, mark)))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(spans, start, add, lambda seen: F.concat(
        F.array_join(seen["parts"], ""), F.substr(text, seen["at"] + 1)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                   owner_col: str = "source") -> DataFrame:
    """All rows of ``docs``, with secrets in ``text_col`` replaced by marks; other texts stay as they are."""
    found = texts_with_secrets(docs, text_col, repository_col, owner_col)
    text = redacted(F.col("row")[text_col], F.col("spans"))
    return found.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*").union(
        without_secrets(docs, text_col))
