"""Benchmark items inside documents, by containment search with size-partitioned MinHash sketches.

A short item can lie inside a document hundreds of times its size, so their similarity says
nothing. What counts is the share of the item's shingles that the document holds. The
sketch of an item is its smallest shingle hashes. Items are partitioned by size, and a
partition's sketches are long enough that a document holding the wanted share must hold at
least one hash of the sketch. The exact shares of those pairs, and of no others, are then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored


#: Letters of scripts written without spaces between words. Each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), "")


def _runs(width: int) -> Column:
    """The distinct hashes of every run of ``width`` of the ``words``; null for fewer words."""
    words = F.col("words")
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) >= width, F.array_distinct(runs))


def _with_shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """``rows`` with the hashes of the runs of ``text`` that have one of the ``widths``."""
    none = F.array().cast("array<long>")
    shingles = _runs(widths[0]) if len(widths) == 1 else F.concat(*(F.coalesce(_runs(w), none) for w in widths))
    return rows.withColumn("words", _words(F.col("text"))).withColumn("shingles", shingles).drop("words")


def _each_shingle(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per shingle. The outer form keeps Spark from computing the array once more in a filter."""
    return rows.select(*columns, F.explode_outer("shingles").alias("shingle")).where("shingle is not null")


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id) where the document's text holds the share ``containment`` of an item's shingles.

    Columns: doc_id, item_id, n_shingles (of the item), n_shared, containment. An item of fewer
    than ``width`` words is one shingle, found where all its words stand in a row. Items without
    words are never found. Repeated rows give one pair. A null doc_id is reported as null. Items of equal text are
    all reported.
    """
    sized = items.select("item_id", "text").distinct().withColumn("words", _words(F.col("text"))).where(F.size("words") > 0)
    shingles = F.coalesce(_runs(width), F.array(F.xxhash64("words")))
    sized = sized.select(F.monotonically_increasing_id().alias("item"), "item_id", shingles.alias("shingles"), F.least(F.size("words"), F.lit(width)).alias("width"))
    sized = stored(sized.withColumn("n_shingles", F.size("shingles")), "item-shingle-sets")
    widths = sorted({width, *(r["width"] for r in sized.select("width").distinct().collect())})
    largest = F.pow(2, F.floor(F.log2("n_shingles")) + 1) - 1
    misses = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketch = sized.select("item", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), misses + 1)).alias("shingle"))
    sketch = stored(sketch, "item-sketches")

    texts = docs.select(F.xxhash64("text", F.length("text")).alias("text_key"), "text").where("text is not null")
    held = _each_shingle(_with_shingles(texts, widths), "text_key")
    candidates = stored(held.join(sketch, "shingle").select("text_key", "item").distinct(), "contamination-candidates")

    again = texts.join(candidates.select("text_key").distinct(), "text_key", "left_semi")
    wanted = stored(candidates.join(_each_shingle(sized, "item", "item_id", "n_shingles"), "item"), "candidate-shingles")
    shared = _each_shingle(_with_shingles(again, widths), "text_key").join(wanted, ["text_key", "shingle"])
    counts = shared.groupBy("text_key", "item", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
    hits = stored(counts.where(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9), "contamination-hits")

    keys = docs.select("doc_id", F.xxhash64("text", F.length("text")).alias("text_key"))
    pairs = keys.join(hits, "text_key").select("doc_id", "item_id", "n_shingles", "n_shared")
    return pairs.distinct().withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
