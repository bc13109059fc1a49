"""Runnable jobs over a folder of landed tables.

Every job takes a Spark session and the folder holding the landed Parquet
tables (``survey_facts``, ``variable_labels``, ``state_codes``,
``raw_extracts`` and the exported history tabs ``hist_*``) and returns a
DataFrame. Jobs that publish, ingest or stream write below a fresh folder in
the session's checkpoint folder (``spark.checkpoint.dir``) and return what they
read back from it.

The selections the dashboard follows (its places, its county and the release
it previews) are gathered in :data:`DASHBOARD`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import schemas
from dwellstat.operators import dedup
from dwellstat.plans import indicators as ind
from dwellstat.plans import changes, consistency, linking, quality, refresh, regions, summaries
from dwellstat.plans.merge import MERGE_RULES, merge_indicator, stack_with_history
from dwellstat.session import scratch_path
from dwellstat.sinks.publish import export_csv, export_tables, publish_table, read_published
from dwellstat.sources import dictionary, extracts
from dwellstat.sources import facts as facts_scans
from dwellstat.sources import history as hist
from dwellstat.sources.tables import HISTORY_TABLES, SurveyTables
from dwellstat.streaming import current_facts as current_stream
from dwellstat.streaming.incomplete import raise_available
from dwellstat.streaming.ingest import ingest_available


@dataclass(frozen=True)
class DashboardSelection:
    """What the dashboard follows beyond whole indicator tables."""

    place_prefixes: tuple[str, ...] = ("Marlow city", "Quenby town")
    state_fips: str = "07"
    county_fips: str = "114"
    release: int = 2023
    map_table: str = "DP04"
    dictionary_release: int = 2019
    dictionary_product: str = "acs5/profile"
    trend_table: str = "S1811"


DASHBOARD = DashboardSelection()


def _tables(spark: SparkSession, base_dir: str) -> SurveyTables:
    return SurveyTables(spark, base_dir)


def _seeds(t: SurveyTables) -> dict[str, str]:
    return {name: t.history_path(name) for name in HISTORY_TABLES}


def _schema(name: str) -> T.StructType:
    return schemas.INDICATOR_SCHEMAS[name]


# Scans of current facts, the dictionary and history.
def current_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts_scans.current_facts(_tables(spark, base_dir).facts())


def label_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return summaries.label_facts(t.facts(), t.labels())


def scan_survey_table(spark: SparkSession, base_dir: str) -> DataFrame:
    d = DASHBOARD
    return facts_scans.scan_survey_table(_tables(spark, base_dir).facts(), d.map_table, d.release, "tract",
                                         d.state_fips, d.county_fips)


def scan_variable_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    d = DASHBOARD
    return dictionary.scan_variable_dictionary(_tables(spark, base_dir).labels(), d.dictionary_release,
                                               d.dictionary_product)


def scan_multi_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    d = DASHBOARD
    return facts_scans.scan_multi_vintage(_tables(spark, base_dir).facts(), d.trend_table, "county", d.release)


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return hist.scan_history(spark, t.history_path("median_home_value_tract"), _schema("median_home_value_tract"))


def union_geo_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts_scans.union_geo_levels(_tables(spark, base_dir).facts(), DASHBOARD.map_table,
                                        DASHBOARD.place_prefixes)


def filter_place_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts_scans.filter_place_prefix(_tables(spark, base_dir).facts(), DASHBOARD.place_prefixes)


def label_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return dictionary.label_segments(_tables(spark, base_dir).labels())


# Summaries for maps and monitoring.
def clean_geography_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return summaries.clean_geography_names(t.facts(), t.states())


def classify_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.classify_variables(_tables(spark, base_dir).facts())


def pair_count_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.pair_count_percent(_tables(spark, base_dir).facts())


def state_total_housing_units(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return summaries.state_total_housing_units(t.facts(), t.states())


def latest_vintage_by_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.latest_vintage_by_geography(_tables(spark, base_dir).facts())


def approx_geographies_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.approx_geographies_per_table(_tables(spark, base_dir).facts())


def tract_home_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.tract_home_value_quantiles(_tables(spark, base_dir).facts())


# The fourteen indicator tables, for every geography and vintage (all places).
def _indicator(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        t = _tables(spark, base_dir)
        return ind.derive_indicator(name, t.facts(), t.labels(), t.states())
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} table for every geography and vintage."
    return job


income_by_tenure = _indicator("income_by_tenure")
income_by_age = _indicator("income_by_age")
disability_by_poverty = _indicator("disability_by_poverty")
housing_by_type = _indicator("housing_by_type")
total_housing_units = _indicator("total_housing_units")
median_home_value = _indicator("median_home_value")
median_home_value_tract = _indicator("median_home_value_tract")
median_gross_rent = _indicator("median_gross_rent")
median_gross_rent_tract = _indicator("median_gross_rent_tract")
owner_value_distribution = _indicator("owner_value_distribution")
cost_burden_by_income = _indicator("cost_burden_by_income")
cost_burden_by_tenure = _indicator("cost_burden_by_tenure")
units_by_decade_built = _indicator("units_by_decade_built")
units_by_year_moved_in = _indicator("units_by_year_moved_in")


# Merging with history and publishing.
def publish_indicator(spark: SparkSession, base_dir: str, name: str, publish_root: str | None = None) -> DataFrame:
    """Merge an indicator's new rows into its history, publish a new version and read it back in order."""
    t = _tables(spark, base_dir)
    new = ind.derive_indicator(name, t.facts(), t.labels(), t.states(), keep_order=True)
    history = refresh.indicator_history(spark, name, publish_root, _seeds(t))
    merged = merge_indicator(name, new, history)
    root = publish_root or scratch_path(spark, "published")
    publish_table(spark, merged, root, name, MERGE_RULES[name].order())
    return read_published(spark, root, name, _schema(name))


def _publisher(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return publish_indicator(spark, base_dir, name)
    job.__name__ = f"publish_{name}"
    job.__doc__ = f"Merge new {name.replace('_', ' ')} rows into the published history and publish them."
    return job


publish_income_by_tenure = _publisher("income_by_tenure")
publish_income_by_age = _publisher("income_by_age")
publish_disability_by_poverty = _publisher("disability_by_poverty")
publish_housing_by_type = _publisher("housing_by_type")
publish_total_housing_units = _publisher("total_housing_units")
publish_median_home_value = _publisher("median_home_value")
publish_median_home_value_tract = _publisher("median_home_value_tract")
publish_median_gross_rent = _publisher("median_gross_rent")
publish_median_gross_rent_tract = _publisher("median_gross_rent_tract")
publish_owner_value_distribution = _publisher("owner_value_distribution")
publish_cost_burden_by_income = _publisher("cost_burden_by_income")
publish_cost_burden_by_tenure = _publisher("cost_burden_by_tenure")
publish_units_by_decade_built = _publisher("units_by_decade_built")
publish_units_by_year_moved_in = _publisher("units_by_year_moved_in")


def publish_home_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the exported home value history unchanged as a new version and read it back."""
    t = _tables(spark, base_dir)
    schema = _schema("median_home_value")
    table = hist.scan_history(spark, t.history_path("median_home_value"), schema)
    root = scratch_path(spark, "published")
    publish_table(spark, table, root, "median_home_value")
    return read_published(spark, root, "median_home_value", schema)


CSV_EXPORT_SCHEMA = T.StructType([
    T.StructField("Geography", T.StringType()), T.StructField("Year", T.StringType()),
    T.StructField("Home_Value", T.DoubleType()), T.StructField("row_pos", T.LongType()),
])


def export_ordered_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish merged median home values and export them as ordered CSV with row positions."""
    root = scratch_path(spark, "published")
    publish_indicator(spark, base_dir, "median_home_value", root)
    path = export_csv(spark, root, "median_home_value", f"{root}/exports/median_home_value-csv")
    return hist.scan_history(spark, path, CSV_EXPORT_SCHEMA, fmt="csv")


def publish_histories(spark: SparkSession, base_dir: str, root: str) -> None:
    """Publish every exported history unchanged, its rows in the order of the file."""
    t = _tables(spark, base_dir)
    for name in HISTORY_TABLES:
        table = hist.scan_history(spark, t.history_path(name), _schema(name)).withColumn("_line", F.monotonically_increasing_id())
        publish_table(spark, table, root, name, [F.col("_line")])


def export_published(spark: SparkSession, root: str, target: str) -> list[str]:
    """Write all indicator tables published under ``root`` as CSV files with the dashboard's headings."""
    return export_tables(spark, root, target, list(ind.INDICATORS), schemas.DISPLAY_NAMES)


def export_published_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the histories, export them, and read every line of the files back."""
    root = scratch_path(spark, "published")
    publish_histories(spark, base_dir, root)
    lines = []
    for path in export_published(spark, root, scratch_path(spark, "exports")):
        name = path.rsplit("/", 1)[1].removesuffix(".csv")
        shown = T.StructType([T.StructField(schemas.DISPLAY_NAMES.get(f.name, f.name.replace("_", " ")), f.dataType) for f in _schema(name).fields])
        cells = [(f.dataType, F.lit(f.name), F.col(f"`{f.name}`")) for f in shown.fields]
        texts, numbers = ([part for kind, *pair in cells if kind == wanted for part in pair] for wanted in (T.StringType(), T.DoubleType()))
        lines.append(hist.scan_history(spark, path, shown, fmt="csv").select(
            F.lit(name).alias("indicator"), F.create_map(*texts).alias("texts"), F.create_map(*numbers).alias("numbers")))
    return reduce(DataFrame.union, lines)


def published_changes_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What publishing new figures changes in the histories: publish these, then the merged tables, and compare the versions."""
    root = scratch_path(spark, "published")
    publish_histories(spark, base_dir, root)
    for name in HISTORY_TABLES:
        publish_indicator(spark, base_dir, name, root)
    return reduce(DataFrame.union, [changes.published_changes(spark, root, name) for name in HISTORY_TABLES])


def union_with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """New tract home values stacked on their history by column name, every row kept, with its source."""
    t = _tables(spark, base_dir)
    name = "median_home_value_tract"
    new = ind.derive_indicator(name, t.facts(), t.labels(), t.states())
    history = hist.scan_history(spark, t.history_path(name), _schema(name))
    stacked = stack_with_history(new, history, _schema(name))
    return stacked.select(*_schema(name).fieldNames(),
                          F.when(F.col("_batch") == 1, "new").otherwise("history").alias("src"))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    name = "owner_value_distribution"
    return dedup.distinct_rows(hist.scan_history(spark, t.history_path(name), _schema(name)))


def distinct_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    name = "cost_burden_by_tenure"
    rule = MERGE_RULES[name]
    return dedup.distinct_by_key(hist.scan_history(spark, t.history_path(name), _schema(name)), rule.key, rule.value)


# Refreshing everything.
def refresh_all_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = refresh.refresh_indicators(spark, t.facts(), t.labels(), t.states(), scratch_path(spark, "published"),
                                        _seeds(t))
    if report.failures:
        raise RuntimeError(f"indicators failed: {report.failures}")
    return report.summary


def refresh_dashboard(spark: SparkSession, base_dir: str, publish_root: str | None, vintages: list[int] | None = None,
                      state_fips: str | None = None, county_fips: str | None = None,
                      places: list[str] | None = None, dry_run: bool = True) -> DataFrame:
    """Refresh the tables under ``publish_root`` for chosen releases, state, county and places; a preview unless told otherwise.

    Reports row counts and whether each table got a new version; one without new rows keeps its old version.
    """
    t = _tables(spark, base_dir)
    report = refresh.refresh_indicators(spark, t.facts(), t.labels(), t.states(), publish_root, _seeds(t), vintages, dry_run,
                                        places, skip_unchanged=False, state_fips=state_fips, county_fips=county_fips)
    if report.failures:
        raise RuntimeError(f"indicators failed: {report.failures}")
    return report.summary.withColumn("published", (F.col("new_rows") > 0) & F.lit(not dry_run))


def refresh_county_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's own run: its county and places, release after release into one folder; reports the latest."""
    d, root = DASHBOARD, scratch_path(spark, "published")
    for release in (d.release - 1, d.release):
        summary = refresh_dashboard(spark, base_dir, root, [release], d.state_fips, d.county_fips, list(d.place_prefixes), dry_run=False)
    return summary


def publish_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = refresh.refresh_indicators(spark, t.facts(), t.labels(), t.states(), None, _seeds(t), dry_run=True)
    if report.failures:
        raise RuntimeError(f"indicators failed: {report.failures}")
    return report.summary


def backfill_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return refresh.backfill_indicators(spark, t.facts(), t.labels(), t.states(), scratch_path(spark, "published"),
                                       seed_history=_seeds(t))


def refresh_new_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return refresh.refresh_new_deliveries(spark, t.facts(), t.labels(), t.states(),
                                          scratch_path(spark, "published"), _seeds(t))


def refresh_from_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """From landed responses to published tables: ingest into a facts store, quarantine bad ones, then refresh from the store."""
    t, store = _tables(spark, base_dir), scratch_path(spark, "facts-store")
    extracts.ingest_extracts(spark, t.raw_extracts(), store)
    facts = extracts.ingested_as_facts(extracts.read_ingested_facts(spark, store))
    report = refresh.refresh_indicators(spark, facts, t.labels(), t.states(), scratch_path(spark, "published"), _seeds(t))
    if report.failures:
        raise RuntimeError(f"indicators failed: {report.failures}")
    return report.summary


# Long-form views and changes.
def indicators_by_geoid(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return changes.indicators_by_geoid(t.facts(), t.labels(), t.states())


def review_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the next publish would add to or revise in the exported histories; writes nothing."""
    t = _tables(spark, base_dir)
    new = {name: ind.derive_indicator(name, t.facts(), t.labels(), t.states()) for name in HISTORY_TABLES}
    return changes.review_changes(new, {name: hist.scan_history(spark, t.history_path(name), _schema(name)) for name in new})


def significant_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.significant_changes(_tables(spark, base_dir).facts())


# Regions, tracts and counties side by side.
def region_median_home_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state as a region."""
    t = _tables(spark, base_dir)
    return regions.region_median_home_value(t.facts(), t.labels())


def fit_tracts_to_county(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return regions.fit_tracts_to_county(t.facts(), t.labels()).drop("met")


def county_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return regions.county_scorecard(t.facts(), t.states())


# Links between releases, and between names and codes.
def code_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return linking.code_crosswalk(_tables(spark, base_dir).labels())


def link_history_to_geoids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes for the names of all histories that are not keyed by code already."""
    t = _tables(spark, base_dir)
    histories = [hist.scan_history(spark, t.history_path(name), _schema(name)) for name in HISTORY_TABLES if "Geography" in _schema(name).fieldNames()]
    names = reduce(DataFrame.union, [history.select("Geography") for history in histories])
    return linking.link_history_to_geoids(names, t.facts(), t.states())


def indicator_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.indicator_completeness(t.facts(), t.labels())


# Raw responses.
def decode_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.decode_extract_rows(_tables(spark, base_dir).raw_extracts())


def quarantine_bad_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate landed responses and write the quarantine table of the bad ones."""
    path = scratch_path(spark, "quarantine")
    extracts.quarantine_bad_extracts(_tables(spark, base_dir).raw_extracts()).write.parquet(path)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)


def ingest_api_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    store = scratch_path(spark, "facts-store")
    extracts.ingest_extracts(spark, _tables(spark, base_dir).raw_extracts(), store)
    return extracts.read_ingested_facts(spark, store)


def ingest_api_extracts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    store = scratch_path(spark, "facts-store")
    ingest_available(spark, _tables(spark, base_dir).path("raw_extracts"), store, scratch_path(spark, "stream-checkpoint"))
    return extracts.read_ingested_facts(spark, store)


def stream_current_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "current-facts")
    current_stream.update_available(spark, _tables(spark, base_dir).path("survey_facts"), root,
                                    scratch_path(spark, "stream-checkpoint"))
    return current_stream.read_current_facts(spark, root)


def incomplete_delivery_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for tables of a geography that lack codes thirty days after their first delivery."""
    t, target = _tables(spark, base_dir), scratch_path(spark, "alarms")
    raise_available(spark, t.path("survey_facts"), t.labels(), target, scratch_path(spark, "stream-checkpoint"))
    return spark.read.parquet(target)


# Quality reports.
def unknown_variable_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.unknown_variable_codes(t.facts(), t.labels())


def dictionary_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dictionary_label_drift(_tables(spark, base_dir).labels())


def delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.delivery_profile(_tables(spark, base_dir).facts())


def revised_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.revised_estimates(_tables(spark, base_dir).facts())


def history_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.history_revisions(hist.scan_history(spark, t.history_path("median_home_value"),
                                                       _schema("median_home_value")))


def totals_against_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return consistency.totals_against_parts(t.facts(), t.labels())


def level_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return consistency.level_breaks(_tables(spark, base_dir).facts())


def geography_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.geography_name_collisions(t.facts(), t.states())


def band_domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.band_domain_check(t.facts(), t.labels())


# Reference SQL (DuckDB dialect) for the merge and history jobs.
def _sql_columns(name: str) -> str:
    return ", ".join(_schema(name).fieldNames())


def _union_distinct_sql(name: str, history_table: str | None) -> str:
    new = f"SELECT * FROM ({ind.INDICATOR_SQL[name]}) AS new_rows"
    if history_table is None:
        return f"SELECT DISTINCT * FROM ({new}) AS merged"
    return f"{new}\nUNION\nSELECT {_sql_columns(name)} FROM {history_table}"


PUBLISH_SQL = {
    f"publish_{name}": _union_distinct_sql(name, HISTORY_TABLES.get(name))
    for name in ind.INDICATORS if name != "cost_burden_by_tenure"
}
PUBLISH_SQL["publish_cost_burden_by_tenure"] = f"""
SELECT Geography, Year, Population, max(Percentage) AS Percentage FROM (
    SELECT * FROM ({ind.COST_BURDEN_BY_TENURE_SQL}) AS new_rows
    UNION ALL SELECT Geography, Year, Population, Percentage FROM hist_tenure_burden)
GROUP BY Geography, Year, Population"""

SCAN_HISTORY_SQL = "SELECT GEOID, Tract, Year, Home_Value FROM hist_home_value_tract"
PUBLISH_TABLE_SQL = "SELECT Geography, Year, Home_Value FROM hist_home_value"
UNION_WITH_HISTORY_SQL = f"""
SELECT *, 'new' AS src FROM ({ind.MEDIAN_HOME_VALUE_TRACT_SQL}) AS new_rows
UNION ALL SELECT GEOID, Tract, Year, Home_Value, 'history' AS src FROM hist_home_value_tract"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT Geography, Years, Value, Distribution, Estimated_units FROM hist_value_distribution"
DISTINCT_BY_KEY_SQL = """
SELECT Geography, Year, Population, max(Percentage) AS Percentage FROM hist_tenure_burden
GROUP BY Geography, Year, Population"""
