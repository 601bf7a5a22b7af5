"""Each text operator applied to the tables of a folder, with production settings.

Every function takes (spark, folder) and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storagewatt.llm.contamination import find_contamination
from storagewatt.llm.exact_index import exact_duplicates
from storagewatt.llm.lexical_search import search
from storagewatt.llm.neighbours import nearest_neighbours
from storagewatt.llm.prefix_bpe import round_trip_digests
from storagewatt.llm.quality import document_statistics, score_quality, train_quality
from storagewatt.llm.secret_scan import find_secrets
from storagewatt.llm.sentence_spans import remove_repeated_passages
from storagewatt.llm.shingle_join import similar_documents
from storagewatt.llm.suffix_dedup import remove_repeated_strings
from storagewatt.llm.tables import read_table, stored
from storagewatt.llm.token_counts import count_tokens
from storagewatt.llm.toxicity import score_toxicity, train_toxicity
from storagewatt.llm.whitening import fit_whitening, quantised, whiten


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int, held_out: int) -> Column:
    """Whether a document is held out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return round_trip_digests(read_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = _fold(5, 0)
    model = train_toxicity(docs.where(~held_out), labels.where(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    held_out = _fold(4, 2)
    stats = stored(document_statistics(read_table(spark, folder, "documents")), "document-statistics")
    model = train_quality(stats.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return score_quality(stats, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "source", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "bare")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    docs = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_sentences", "n_removed", "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), width=4, percent=85)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when strings of 50 bytes that an earlier document holds go."""
    return remove_repeated_strings(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on up to 16 leading components, scaled to variance 1, one row per component."""
    rows = quantised(read_table(spark, folder, "embeddings"))
    model = fit_whitening(rows, components=16)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text that several documents hold."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
