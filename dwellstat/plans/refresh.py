"""Refreshing the published indicator tables.

* :func:`refresh_indicators` derives every indicator from one shared labelled
  scan of current facts, merges each with its history and publishes it as a new
  version. A table that fails keeps its previous version and the others still
  finish. A dry run computes and counts everything and writes nothing.
* :func:`backfill_indicators` does the same for a range of vintages at once; the
  result equals that of single-vintage runs one after the other.
* :func:`refresh_new_deliveries` recomputes only the indicators and vintages that
  received deliveries which no earlier run has taken in, whenever they landed.

History for an indicator is its newest published version; before the first
publish it is the seed table given (an exported sheet), or nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import schemas
from dwellstat.plans.indicators import INDICATORS, any_of, labelled_scan
from dwellstat.plans.merge import MERGE_RULES, merge_counts, merge_indicator
from dwellstat.session import checkpoint_root
from dwellstat.sinks.publish import Published, latest_version, publish_table, read_published
from dwellstat.sources.history import scan_history

SUMMARY_SCHEMA = T.StructType([
    T.StructField("indicator", T.StringType()), T.StructField("new_rows", T.LongType()),
    T.StructField("published_rows", T.LongType()),
])
PROCESSED_TABLE = "processed_deliveries"
# Indicator tables are independent; this many of them have jobs in flight at once.
PARALLEL_TABLES = 8


@dataclass
class RefreshReport:
    """Counts per indicator, the merged tables, and what was written or failed."""

    summary: DataFrame
    merged: dict[str, DataFrame] = field(default_factory=dict)
    published: dict[str, Published] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)
    #: Indicators without any new row, which keep their old version: a reworded label may have emptied them.
    without_new_rows: list[str] = field(default_factory=list)


def indicator_history(spark: SparkSession, name: str, publish_root: str | None,
                      seed_history: dict[str, str] | None) -> DataFrame:
    """Newest published version with its stored order, else the seed table, else empty."""
    schema = schemas.INDICATOR_SCHEMAS[name]
    if publish_root and latest_version(spark, publish_root, name):
        return read_published(spark, publish_root, name, schema, with_position=True, ordered=False)
    seed = (seed_history or {}).get(name)
    return scan_history(spark, seed, schema)


def shared_scan(scan: DataFrame, dry_run: bool) -> DataFrame:
    """Materialise the scan once for all indicators.

    A publishing run checkpoints it to the shared checkpoint folder (lineage cut,
    survives executor loss); a dry run only caches it, so nothing is written.
    """
    if dry_run:
        cached = scan.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
        return cached
    checkpoint_root(scan.sparkSession)
    return scan.checkpoint(eager=True)


def run_per_table(names: Sequence[str], work: Callable[[str], object], parallel: int = PARALLEL_TABLES) -> dict:
    """Run ``work`` for every table, several at once; returns name -> result or the exception raised.

    Spark schedules the jobs of concurrent threads side by side, so small
    per-table jobs keep every executor busy instead of running one by one.
    """
    results: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        futures = {name: pool.submit(work, name) for name in names}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:  # reported per table; the other tables still finish
                results[name] = exc
    return results


def refresh_indicators(spark: SparkSession, facts: DataFrame, labels: DataFrame, states: DataFrame,
                       publish_root: str | None, seed_history: dict[str, str] | None = None,
                       vintages: Sequence[int] | None = None, dry_run: bool = False,
                       prefixes: Sequence[str] | None = None, names: Sequence[str] | None = None,
                       skip_unchanged: bool = True, parallel: int = PARALLEL_TABLES,
                       vintages_by_name: dict[str, Sequence[int]] | None = None,
                       state_fips: str | None = None, county_fips: str | None = None) -> RefreshReport:
    """Derive, merge and publish the indicator tables; ``dry_run`` writes nothing.

    ``state_fips`` and ``county_fips`` keep the new rows of one state and county;
    places belong to no county and are chosen by ``prefixes``.

    ``vintages_by_name`` narrows single indicators to their own vintages; all of
    them still share one scan.
    """
    if not dry_run and not publish_root:
        raise ValueError("a publishing refresh needs publish_root")
    names = list(names or INDICATORS)
    own = {name: list(v) for name, v in (vintages_by_name or {}).items()}

    def wanted(name: str, part: Column) -> Column:
        return part & F.col("vintage").isin(own[name]) if name in own else part

    labelled = labelled_scan(facts, labels, states, any_of(wanted(name, INDICATORS[name].scope()) for name in names), vintages,
                             any_of(wanted(name, INDICATORS[name].rule()) for name in names), shared=True)
    if state_fips:
        labelled = labelled.where(F.col("state_fips") == state_fips)
    if county_fips:
        labelled = labelled.where((F.col("geo_level") == "place") | (F.col("county_fips") == county_fips))
    scan = shared_scan(labelled, dry_run)
    report = RefreshReport(summary=None)

    def refresh_one(name: str):
        mine = scan.where(F.col("vintage").isin(own[name])) if name in own else scan
        new = INDICATORS[name].rows(mine, prefixes)
        history = indicator_history(spark, name, publish_root, seed_history)
        if dry_run:
            return merge_indicator(name, new, history), merge_counts(name, new, history), None
        # Cached once: counting, the change check and the ordered write all read it.
        merged = merge_indicator(name, new, history).persist(StorageLevel.MEMORY_AND_DISK)
        if MERGE_RULES[name].keyed:
            counts = (new.count(), merged.count())
        else:
            row = merged.agg(F.coalesce(F.sum("_new_copies"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("p")).first()
            counts = (int(row["n"]), int(row["p"]))
        current = latest_version(spark, publish_root, name)
        if not counts[0]:
            merged.unpersist()
            return merged, counts, Published(name, current, False)
        try:
            published = publish_table(spark, merged, publish_root, name, MERGE_RULES[name].order(), skip_unchanged)
        finally:
            merged.unpersist()
        return merged, counts, published

    try:
        results = run_per_table(names, refresh_one, parallel)
    finally:
        if dry_run:
            scan.unpersist()
    report_rows = []
    for name in names:
        outcome = results[name]
        if isinstance(outcome, Exception):
            report.failures[name] = f"{type(outcome).__name__}: {outcome}"
            continue
        merged, (new_rows, published_rows), published = outcome
        report.merged[name] = merged
        if not new_rows:
            report.without_new_rows.append(name)
        if published is not None:
            report.published[name] = published
        report_rows.append((name, new_rows, published_rows))
    report.summary = spark.createDataFrame(report_rows, SUMMARY_SCHEMA)
    return report


def backfill_indicators(spark: SparkSession, facts: DataFrame, labels: DataFrame, states: DataFrame,
                        publish_root: str | None, first_vintage: int | None = None, last_vintage: int | None = None,
                        names: Sequence[str] | None = None, prefixes: Sequence[str] | None = None,
                        dry_run: bool = False, seed_history: dict[str, str] | None = None) -> DataFrame:
    """Merge the rows of a range of vintages into the indicator tables, as refreshes of each vintage would.

    Returns ``indicator, period, rows``: the rows each table holds per period afterwards.
    """
    names = list(names or INDICATORS)
    vintages = None
    if first_vintage is not None or last_vintage is not None:
        lo = first_vintage if first_vintage is not None else last_vintage
        hi = last_vintage if last_vintage is not None else first_vintage
        vintages = list(range(lo, hi + 1))
    report = refresh_indicators(spark, facts, labels, states, publish_root, seed_history, vintages, dry_run, prefixes, names)
    if report.failures:
        raise RuntimeError(f"backfill failed: {report.failures}")

    def periods(name: str) -> DataFrame:
        version = None if dry_run else report.published[name].path
        rows = spark.read.parquet(version) if version else report.merged[name]
        period = "Years" if "Years" in rows.columns else "Year"
        return rows.groupBy(F.col(period).alias("period")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("indicator"), "period", "rows")

    return reduce(DataFrame.unionByName, map(periods, names))


def refresh_new_deliveries(spark: SparkSession, facts: DataFrame, labels: DataFrame, states: DataFrame,
                           publish_root: str, seed_history: dict[str, str] | None = None,
                           prefixes: Sequence[str] | None = None, dry_run: bool = False) -> DataFrame:
    """Recompute only indicators whose tables got deliveries that no earlier run has taken in.

    The ids of processed deliveries are a published table, so a delivery counts
    whenever it lands or becomes visible. The (table, vintage) pairs of new ones,
    a set bounded by tables times vintages, pick the indicators and the vintages
    to rebuild from current facts; each rebuilt slice is merged into the
    published table. Returns ``indicator, vintages, geographies, new_rows,
    published_rows`` for the indicators touched, where ``geographies`` counts
    the geography and vintage pairs that received deliveries.
    """
    checkpoint_root(spark)
    # A delivery may land in parts, so it is known by its id and number of rows; more rows make it new again.
    new_ids = facts.groupBy("load_id").agg(F.count("*").alias("n_rows"))
    processed = None
    if latest_version(spark, publish_root, PROCESSED_TABLE):
        processed = read_published(spark, publish_root, PROCESSED_TABLE)
        new_ids = new_ids.join(processed, ["load_id", "n_rows"], "left_anti")
    new_ids = new_ids.checkpoint()
    touched = facts.join(new_ids, "load_id", "left_semi").groupBy("table_id", "geo_level", "vintage").agg(
        F.count_distinct("GEOID").alias("_geos"))
    pairs = touched.collect()  # one row per table, level and vintage: bounded by the survey's shape
    hits = {}
    for name, spec in INDICATORS.items():
        hit = [p for p in pairs if p["table_id"] == spec.table_id and p["geo_level"] in spec.levels]
        if hit:
            hits[name] = hit
    rows = []
    if hits:
        vintages_by_name = {name: sorted({p["vintage"] for p in hit}) for name, hit in hits.items()}
        report = refresh_indicators(spark, facts, labels, states, publish_root, seed_history, None, dry_run,
                                    prefixes, list(hits), vintages_by_name=vintages_by_name)
        if report.failures:
            raise RuntimeError(f"incremental refresh failed: {report.failures}")
        counts = {r["indicator"]: r for r in report.summary.collect()}
        for name, hit in hits.items():
            rows.append((name, len(vintages_by_name[name]), sum(int(p["_geos"]) for p in hit),
                         counts[name]["new_rows"], counts[name]["published_rows"]))
    if pairs and not dry_run:
        done = new_ids if processed is None else processed.unionByName(new_ids)
        publish_table(spark, done, publish_root, PROCESSED_TABLE)
    schema = ("indicator string, vintages long, geographies long, new_rows long, published_rows long")
    return spark.createDataFrame(rows, schema)
