"""Secrets in texts, told from widely copied examples by who else holds the same value.

A key that stands in the texts of many owners is a documentation example or a test value.
One that a single owner holds looks live. Patterns find candidates, and a corpus-wide count
of distinct repositories and owners for each candidate's hash decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored


@dataclass(frozen=True)
class SecretKind:
    """A pattern, which of its groups is the secret, and how many characters that needs."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which spans with one start are listed. ``bare`` values count only when one owner holds them.
KINDS = (
    SecretKind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
    SecretKind("bare", r"\b(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}"),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:bigint>>"


def _spans(text: Column, kind: SecretKind, rank: int) -> Column:
    """All matches of a kind with their places in code points, from the matches and the texts between them."""
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("secret"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, one: Column) -> Column:
        begin = done["at"] + F.char_length(one["gap"])
        end = begin + F.coalesce(F.char_length(one["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), F.xxhash64(one["secret"]).alias("value"))
        keep = F.char_length(one["secret"]) >= kind.least
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step, lambda done: done["spans"])
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text_column: str = "text", example_owners: int = 3) -> DataFrame:
    """``docs`` with the array ``secrets`` added: start, rank, end, kind, and ``live``.

    ``live`` is false for values that ``example_owners`` or more distinct owners hold in as
    many repositories. Places are in code points, the end exclusive, sorted by start and kind.
    ``bare`` spans are kept only if they are live and lie in no other span. A null or empty
    text has none. A null owner or repository is not counted. Repeated rows keep a row each.
    """
    text = F.col(text_column)
    likely = F.coalesce(reduce(or_, (text.rlike(kind.pattern) for kind in KINDS)), F.lit(False))
    base = docs.drop("secrets")
    names = base.columns
    found = base.where(likely).select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(base[c] for c in names)).alias("doc"),
        F.concat(*(_spans(text, kind, rank) for rank, kind in enumerate(KINDS))).alias("spans"),
    )
    found = stored(found, "secret-candidates")
    each = found.select("row", F.col(f"doc.{repository}").alias("repository"), F.col(f"doc.{owner}").alias("owner"), F.explode("spans").alias("span"))
    holders = each.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    holders = holders.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    shared = stored(holders.where((F.col("owners") >= example_owners) & (F.col("repositories") >= example_owners)).select("value"), "shared-secrets")
    copied = each.select("row", F.col("span.value").alias("value")).distinct().join(shared, "value").groupBy("row").agg(F.collect_set("value").alias("copied"))
    judged = F.transform(
        F.array_sort("spans"),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), (~F.array_contains("copied", s["value"])).alias("live")),
    )
    known = found.join(copied, "row", "left").withColumn("copied", F.coalesce("copied", F.array().cast("array<bigint>"))).select("doc", judged.alias("spans"))
    bare = len(KINDS) - 1
    inner = F.filter("spans", lambda s: s["rank"] < bare)
    kept = F.filter("spans", lambda s: (s["rank"] < bare) | (s["live"] & ~F.exists("firm", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    known = known.withColumn("firm", inner).select("doc.*", kept.alias("secrets"))
    none = base.where(~likely).withColumn("secrets", F.array().cast(known.schema["secrets"].dataType))
    return none.unionByName(known)


def mask_secrets(found: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The rows of ``find_secrets`` with each live secret's span replaced by ``mask``, without ``secrets``."""
    text = F.col(text_column)

    def step(done: Column, s: Column) -> Column:
        before = F.when(s["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], before).alias("out"))

    live = F.filter("secrets", lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(live, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return found.withColumn(text_column, F.when(F.size(live) > 0, masked).otherwise(text)).drop("secrets")
