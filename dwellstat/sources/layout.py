"""Storage layout of the facts for large installations.

Landed facts mix every table, level and vintage in each file, so a filter on
``table_id`` or ``geo_level`` can only skip row groups by their statistics. Kept
in folders by ``vintage, table_id, geo_level`` instead, each indicator reads
only its own folders (partition pruning): the tract rows of DP04, which make
up most of the data, are never opened by the county indicators.

The same layout is what :func:`dwellstat.sources.extracts.ingest_extracts`
writes, and :class:`dwellstat.sources.tables.SurveyTables` reads either form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import schemas

PARTITION_COLUMNS = ("vintage", "table_id", "geo_level")


def write_partitioned_facts(facts: DataFrame, path: str, files_per_folder: int = 16) -> str:
    """Store facts in folders by vintage, table and level, sorted by geography within each file.

    Each folder is split into up to ``files_per_folder`` hash buckets of
    GEOID, so a folder holding a large share of the rows (DP04 tracts) is
    written by that many tasks, while small folders stay a few files.
    """
    bucket = F.pmod(F.xxhash64("GEOID"), F.lit(files_per_folder))
    spread = facts.repartition(*PARTITION_COLUMNS, bucket)
    ordered = spread.sortWithinPartitions(*PARTITION_COLUMNS, "GEOID", "variable")
    ordered.select(*schemas.FACTS.fieldNames()).write.mode("errorifexists").partitionBy(
        *PARTITION_COLUMNS).parquet(path)
    return path
