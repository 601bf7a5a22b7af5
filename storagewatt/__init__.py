"""Daily battery-enclosure energy from wide storage-site telemetry, as Spark DataFrame jobs.

The package turns raw logger exports (one wide row per sample, one column per
signal) into charged and discharged kWh per battery enclosure and local day:

* ``functions`` holds column expressions: timestamp grammar, tag grammar, power sign split.
* ``sources`` reads the fleet tables and raw CSV / Parquet exports; it also writes outputs.
* ``operators`` holds the DataFrame -> DataFrame steps (topology, timeline, energy, reports).
* ``plans`` composes the steps into whole-fleet jobs (validation, daily job, incremental runs).
* ``streaming`` keeps results current while telemetry arrives as a stream of files.
"""

__version__ = "0.1.0"
