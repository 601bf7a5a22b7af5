"""Prepares a table of documents for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark items go, live secrets are masked, and the texts are encoded. Each stage reads
what its predecessor wrote, and a run that is given the folder of an earlier one goes on
after the last stage finished there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagewatt.llm.contamination import find_contamination
from storagewatt.llm.prefix_bpe import encode_texts
from storagewatt.llm.secret_scan import find_secrets, mask_secrets
from storagewatt.llm.shingle_join import similar_documents
from storagewatt.llm.tables import finished, free_name, read_table, stored
from storagewatt.llm.toxicity import score_toxicity, train_toxicity
from storagewatt.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score under 0.5. Those without an id are judged like all others."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group sharing 80 % of their five-word shingles: the one with the smallest id.

    Documents without an id or without words stay. Rows with the same id all stay or all go.
    """
    later = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(stored(later, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item. They are told by their texts, so missing and repeated ids do not matter."""
    of_text = F.xxhash64("text", F.char_length("text"))
    leaks = find_contamination(docs.select(of_text.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias(free_name(docs, "leak"))).distinct(), "contaminated")
    return docs.join(leaks, of_text == leaks[leaks.columns[0]], "left_anti")


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets that look live replaced and ``n_chars``, if there, brought up to date."""
    # The search adds a column of its own, so one of that name is put aside.
    aside = free_name(docs, "secrets")
    masked = mask_secrets(find_secrets(docs.withColumnRenamed("secrets", aside))).withColumnRenamed(aside, "secrets")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_live_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to ``documents`` and returns the encoded texts.

    Each stage is written below ``folder``, a new one by default. Stages that an earlier run
    finished there are read, not run again.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = finished(spark, f"{folder}/{name}")
        if path is None:
            path = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
