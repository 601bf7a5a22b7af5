"""Wiring inferred from header tags: power channels, enclosures and their DC inputs.

Power is metered per inverter DC input, not per enclosure. The tags tell which
inputs are metered (power tags) and which enclosures exist (battery-system tags);
enclosures are ordered numerically within their inverter group and split over
the group's two inputs by the site's configured split sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.functions.tags import TagGrammar, enclosure_group, enclosure_number


def site_tags(export_columns: DataFrame, export_files: DataFrame) -> DataFrame:
    """Header entries of every listed file, with the file's site: site_id, file_id, col_pos, tag, field.

    A header entry may be listed more than once (as exact copies); every consumer
    keeps only the distinct values it needs, so no row-level dedupe is done here.
    """
    files = export_files.select("file_id", "site_id")
    return export_columns.select("file_id", "col_pos", "tag", "field").join(files, "file_id")


def power_channel_fields(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Distinct power tags per site with the telemetry field holding each.

    Columns: site_id, tag, field, inverter, inv_group, dc_input.
    """
    tag = F.col("tag")
    inverter = grammar.power_inverter(tag)
    return (
        tags.filter(grammar.is_power_tag(tag))
        .select("site_id", "tag", "field")
        .distinct()
        .withColumns({"inverter": inverter, "dc_input": grammar.power_input(tag)})
        .withColumn("inv_group", grammar.inverter_group(F.col("inverter")))
        .select("site_id", "tag", "field", "inverter", "inv_group", "dc_input")
    )


def power_channels(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """One row per site and distinct power tag: site_id, tag, inverter, inv_group, dc_input."""
    return power_channel_fields(tags, grammar).drop("field").distinct()


def battery_system_refs(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Distinct (site_id, tag) naming a battery system, with the id and whether it is well formed."""
    eid = grammar.battery_system_id(F.col("tag"))
    return (
        tags.select("site_id", "tag")
        .distinct()
        .withColumn("enclosure_id", eid)
        .filter(F.col("enclosure_id").isNotNull())
        .withColumn("well_formed", grammar.is_enclosure_id(F.col("enclosure_id")))
    )


def discover_enclosures(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Well-formed enclosure ids named anywhere in a site's headers: site_id, enclosure_id, inv_group, num."""
    return (
        battery_system_refs(tags, grammar)
        .filter("well_formed")
        .select("site_id", "enclosure_id")
        .distinct()
        .withColumns(
            {
                "inv_group": enclosure_group(F.col("enclosure_id")),
                "num": enclosure_number(F.col("enclosure_id")),
            }
        )
    )


def rejected_enclosure_ids(tags: DataFrame, grammar: TagGrammar = TagGrammar()) -> DataFrame:
    """Battery-system ids that fail the id grammar: site_id, enclosure_id, n_tags."""
    return (
        battery_system_refs(tags, grammar)
        .filter(~F.col("well_formed"))
        .groupBy("site_id", "enclosure_id")
        .agg(F.count("*").alias("n_tags"))
    )


def enclosure_positions(enclosures: DataFrame) -> DataFrame:
    """Numeric order within each site's inverter group: pos (1-based) and group_size.

    A group holds a handful of enclosures, so the window partitions are tiny.
    """
    group = Window.partitionBy("site_id", "inv_group")
    ordered = group.orderBy(F.col("num").asc_nulls_last(), F.col("enclosure_id"))
    return enclosures.select(
        "site_id",
        "inv_group",
        "enclosure_id",
        "num",
        F.row_number().over(ordered).alias("pos"),
        F.count("*").over(group).cast("int").alias("group_size"),
    )


def assign_inputs(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Add dc_input to enclosure positions from the site's split sizes (null when unassigned).

    Groups of six use ``split_6 = [a, b]``, groups of four ``split_4``: positions up to
    ``a`` go to input 1, the next ``b`` to input 2. Other sizes put the first
    ``floor(n / 2)`` on input 1 and the rest on input 2.
    """
    splits = sites.select("site_id", "split_6", "split_4")
    a = F.when(F.col("group_size") == 6, F.col("split_6")[0]).when(F.col("group_size") == 4, F.col("split_4")[0])
    b = F.when(F.col("group_size") == 6, F.col("split_6")[1]).when(F.col("group_size") == 4, F.col("split_4")[1])
    pos = F.col("pos")
    configured = F.when(pos <= F.col("__a"), 1).when(pos <= F.col("__a") + F.col("__b"), 2)
    fallback = F.when(pos <= F.floor(F.col("group_size") / 2), 1).otherwise(2)
    return (
        positions.join(splits, "site_id")
        .withColumns({"__a": a, "__b": b})
        .withColumn("dc_input", F.when(F.col("__a").isNotNull(), configured).otherwise(fallback).cast("int"))
        .drop("__a", "__b", "split_6", "split_4")
    )


def enclosure_map(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Input of each assigned enclosure and its even share of that input's energy.

    Columns: site_id, inv_group, dc_input, enclosure_id, weight.
    """
    per_input = Window.partitionBy("site_id", "inv_group", "dc_input")
    return (
        assign_inputs(positions, sites)
        .filter(F.col("dc_input").isNotNull())
        .select(
            "site_id",
            "inv_group",
            "dc_input",
            "enclosure_id",
            (F.lit(1.0) / F.count("*").over(per_input)).alias("weight"),
        )
    )
