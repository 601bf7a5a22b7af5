"""Header-level reports: schema groups, tag catalog and tags that almost follow the grammar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagewatt.functions.tags import POWER_TAG_HINT, TagGrammar


def file_headers(export_columns: DataFrame) -> DataFrame:
    """Each file's header as an ordered array of tags: file_id, header."""
    ordered = F.sort_array(F.collect_list(F.struct("col_pos", "tag")))
    return (
        export_columns.select("file_id", "col_pos", "tag")
        .dropDuplicates(["file_id", "col_pos"])
        .groupBy("file_id")
        .agg(ordered.alias("__cols"))
        .select("file_id", F.col("__cols.tag").alias("header"))
    )


def export_schema_groups(export_columns: DataFrame) -> DataFrame:
    """Files grouped by their exact ordered header: first_file_id, n_files, n_columns."""
    return (
        file_headers(export_columns)
        .groupBy("header")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("n_files"))
        .select("first_file_id", "n_files", F.size("header").alias("n_columns"))
    )


def site_tag_catalog(tags: DataFrame, export_files: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Every tag seen at each site with its role and the files carrying it.

    Columns: site_id, tag, kind ('power', 'enclosure' or 'other'), n_files,
    first_received, last_received.
    """
    tag = F.col("tag")
    eid = grammar.battery_system_id(tag)
    kind = (
        F.when(grammar.is_power_tag(tag), "power")
        .when(F.coalesce(grammar.is_enclosure_id(eid), F.lit(False)), "enclosure")
        .otherwise("other")
    )
    received = export_files.select("file_id", "received_at")
    return (
        tags.select("site_id", "file_id", "tag")
        .distinct()
        .join(received, "file_id")
        .groupBy("site_id", "tag")
        .agg(
            F.count("*").alias("n_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select("site_id", "tag", kind.alias("kind"), "n_files", "first_received", "last_received")
    )


def near_miss_power_tags(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Tags mentioning DC input power that fail the power tag grammar: site_id, tag, n_files."""
    tag = F.col("tag")
    return (
        tags.filter(tag.contains(POWER_TAG_HINT) & ~grammar.is_power_tag(tag))
        .select("site_id", "file_id", "tag")
        .distinct()
        .groupBy("site_id", "tag")
        .agg(F.count("*").alias("n_files"))
    )
