"""Reference SQL (DuckDB dialect) stating what the header- and file-level queries return.

Each ``<name>.sql`` reads the fleet tables as views named ``sites``,
``export_files``, ``export_columns`` and ``telemetry``; the tests compare the Spark
operators with them.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "power_channels",
    "discover_enclosures",
    "enclosure_positions",
    "enclosure_map",
    "rejected_enclosure_ids",
    "near_miss_power_tags",
    "site_tag_catalog",
    "unpowered_enclosures",
    "resolve_export_files",
    "repeated_file_listings",
    "export_schema_groups",
    "select_files_by_pattern",
    "channel_quality",
)


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in NAMES}
