"""Figures for groups of geographies and for counties within their state.

* :func:`region_median_home_value` gives any group of counties a median, which
  published medians can't be averaged into.
* :func:`fit_tracts_to_county` makes tract counts add up to those of the county.
* :func:`county_scorecard` ranks counties within their state.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.functions.geography import short_name, trimmed_name
from dwellstat.operators.aggregate import sum_strict
from dwellstat.plans.changes import PERIOD_YEARS
from dwellstat.plans.indicators import cost_burden_group, pick_owner_value, value_band_text
from dwellstat.sources.facts import CURRENT_FACTS_CTE, current_facts

COUNTY_DIGITS = 5
#: How closely fitted counts meet the county's, and when fitting gives up.
TOLERANCE, MAX_ROUNDS = 1e-6, 5000
#: Headline figures that a single code holds.
HEADLINES = {"DP04_0089": "Home Value", "DP04_0134": "Gross Rent", "DP04_0046P": "Owner Occupied"}
RENTERS = "Renters"


def homes_per_band(facts: DataFrame, labels: DataFrame, levels: list[str]) -> DataFrame:
    """Current facts that count owner-occupied homes by value band, with the band's text."""
    codes = labels.where(pick_owner_value() & ~F.col("label").contains("Percent")).select("vintage", "variable", value_band_text().alias("band"))
    scoped = facts.where((F.col("table_id") == "DP04") & F.col("geo_level").isin(levels)).select(
        "vintage", "GEOID", "variable", "estimate", "moe", "geo_level", "state_fips", "loaded_at", "load_id")
    return current_facts(scoped.join(codes, ["vintage", "variable"]))


def band_starts(bands: list[str]) -> list[int]:
    """The lowest value of each band: 0 for the first, else the first amount in its text."""
    return [0] + [int(re.search(r"\$([\d,]+)", band)[1].replace(",", "")) for band in bands[1:]]


def region_median_home_value(facts: DataFrame, labels: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Median home value of groups of counties with its margin of error, from their added-up value bands.

    ``regions`` lists ``region, GEOID``; a county may belong to several. Without
    it, every state is a region. Homes are taken as spread evenly over their band.
    A value in the open top band is given as the start of that band.
    """
    homes = homes_per_band(facts, labels, ["county"])
    homes = homes.withColumn("region", F.col("state_fips")) if regions is None else homes.join(regions.distinct(), "GEOID")
    starts = band_starts(schemas.VALUE_BANDS)

    def band_sum(band: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("band") == band, F.col("estimate"))), F.lit(0.0))

    of_county = homes.groupBy("region", "vintage", "GEOID").agg(
        F.max(F.col("estimate").isNotNull()).alias("known"), F.sum(F.when(F.col("estimate").isNotNull(), F.col("moe") * F.col("moe"))).alias("variance"),
        *(band_sum(band).alias(f"band_{at}") for at, band in enumerate(schemas.VALUE_BANDS)))
    sums = of_county.groupBy("region", "vintage").agg(
        F.count_if("known").alias("counties"), F.coalesce(F.sqrt(F.sum("variance")), F.lit(0.0)).alias("error"),
        F.array(*(F.sum(f"band_{at}") for at in range(len(starts)))).alias("bands"))
    sums = sums.withColumn("homes", F.aggregate("bands", F.lit(0.0), lambda total, band: total + band)).where("homes != 0")

    def value_at(count: Column) -> Column:
        """The smallest value with this many homes below it."""
        found, below = F.when(count <= 0, 0.0), F.lit(0.0)
        for at, (start, stop) in enumerate(zip(starts, starts[1:])):
            band = F.col("bands")[at]
            found = found.when(count <= below + band, start + (count - below) / band * (stop - start))
            below = below + band
        return found.otherwise(float(starts[-1]))

    half = F.col("homes") / 2
    return sums.select("region", "vintage", "counties", "homes", value_at(half).alias("median"),
                       value_at(half - F.col("error") / 2).alias("low"), value_at(half + F.col("error") / 2).alias("high"))


def fit_tracts_to_county(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """``GEOID, vintage, variable, start, fitted, met``: tract home counts that add up to the county's in every value band.

    Proportional fitting scales the bands and the tracts in turn until both sets
    of totals are met: the county's count of each band, and the tracts' shares of
    all homes as landed. Missing counts and those of 0 start at one half. A county
    counts for a release if it has an estimate for every band. ``met`` is false
    for all rows of a county whose totals could not be met.

    A task fits one county and release, a table of its tracts by a few bands.
    """
    homes = homes_per_band(facts, labels, ["county", "tract"]).withColumn("county", F.substring("GEOID", 1, COUNTY_DIGITS))
    codes = labels.where(pick_owner_value() & ~F.col("label").contains("Percent")).groupBy("vintage").agg(F.sort_array(F.collect_set("variable")).alias("codes"))
    tables = homes.groupBy("vintage", "county").agg(F.collect_list(F.struct("GEOID", "variable", "estimate", "geo_level")).alias("cells"))
    tables = tables.where(F.exists("cells", lambda cell: cell["geo_level"] == "tract")).join(codes, "vintage")
    whole = F.size(F.filter("cells", lambda cell: (cell["geo_level"] == "county") & cell["estimate"].isNotNull())) == F.size("codes")

    def fit(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _fitted(row)

    return tables.where(whole).mapInArrow(fit, "GEOID string, vintage int, variable string, start double, fitted double, met boolean")


def _fitted(row: dict) -> pa.RecordBatch:
    codes = {code: at for at, code in enumerate(row["codes"])}
    tracts = sorted({cell["GEOID"] for cell in row["cells"] if cell["geo_level"] == "tract"})
    place = {geoid: at for at, geoid in enumerate(tracts)}
    wanted, start = np.zeros(len(codes)), np.full((len(tracts), len(codes)), 0.5)
    for cell in row["cells"]:
        if cell["geo_level"] == "county":
            wanted[codes[cell["variable"]]] = cell["estimate"]
        elif cell["estimate"]:
            start[place[cell["GEOID"]], codes[cell["variable"]]] = cell["estimate"]
    fitted, met = fit_totals(start, start.sum(axis=1) / start.sum() * wanted.sum(), wanted)
    cells = len(tracts) * len(codes)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(tracts, len(codes)), pa.string()), pa.array(np.full(cells, row["vintage"], np.int32)), pa.array(row["codes"] * len(tracts), pa.string()),
         pa.array(start.ravel()), pa.array(fitted.ravel()), pa.array(np.full(cells, met))], names=["GEOID", "vintage", "variable", "start", "fitted", "met"])


def fit_totals(start: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, bool]:
    """``start`` with its rows and columns scaled until they have the given totals, and whether they got there."""
    fitted = start.astype(float)
    for _ in range(MAX_ROUNDS):
        fitted *= np.divide(rows, sums := fitted.sum(axis=1), out=np.zeros_like(sums), where=sums > 0)[:, None]
        fitted *= np.divide(columns, sums := fitted.sum(axis=0), out=np.zeros_like(sums), where=sums > 0)
        if np.all(np.abs(fitted.sum(axis=1) - rows) <= TOLERANCE * rows):
            return fitted, bool(np.allclose(fitted.sum(axis=0), columns, rtol=TOLERANCE, atol=0))
    return fitted, False


def county_scorecard(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Headline figures of every county and release: rank in the state, the state's median, and the change since the last separate period."""
    renters = cost_burden_group(F.col("variable")) == RENTERS
    wanted = (F.col("table_id") == "DP04") & (F.col("geo_level") == "county") & (F.col("variable").isin(list(HEADLINES)) | renters)
    current = current_facts(facts.where(wanted).select("vintage", "GEOID", "NAME", "state_fips", "variable", "estimate", "loaded_at", "load_id"))
    measure = F.when(renters, "Renters Burdened")
    for code, name in HEADLINES.items():
        measure = measure.when(F.col("variable") == code, name)
    values = current.groupBy("vintage", "GEOID", "state_fips", measure.alias("measure")).agg(
        F.max_by(trimmed_name("NAME"), F.struct("loaded_at", "load_id", "variable")).alias("NAME"), sum_strict("estimate").alias("value")).where("value is not null")
    rivals = Window.partitionBy("state_fips", "vintage", "measure")
    earlier = Window.partitionBy("GEOID", "measure").orderBy("vintage").rangeBetween(-PERIOD_YEARS, -PERIOD_YEARS)
    ranked = values.select("*", F.rank().over(rivals.orderBy(F.desc("value"))).cast("long").alias("state_rank"), F.count("*").over(rivals).alias("counties"),
                           F.median("value").over(rivals).alias("state_median"), (F.col("value") - F.first("value").over(earlier)).alias("change"))
    return ranked.join(states, "state_fips", "left").select(
        "vintage", "GEOID", short_name(F.col("NAME"), F.col("state_name"), F.col("state_abbr")).alias("Geography"), "measure", "value",
        "state_rank", "counties", "state_median", "change")


# Reference SQL (DuckDB dialect) over the landed tables.
COUNTY_SCORECARD_SQL = "WITH " + CURRENT_FACTS_CTE + """,
named AS (
    SELECT c.vintage, c.GEOID, c.variable, c.estimate, c.state_fips,
           CASE WHEN suffix(trim(c.NAME), ', ' || s.state_name)
                THEN left(trim(c.NAME), length(trim(c.NAME)) - length(s.state_name)) || s.state_abbr ELSE trim(c.NAME) END AS Geography,
           c.loaded_at, c.load_id
    FROM current_facts c LEFT JOIN state_codes s ON s.state_fips = c.state_fips WHERE c.table_id = 'DP04' AND c.geo_level = 'county'),
figures AS (
    SELECT vintage, GEOID, state_fips, Geography, estimate AS value,
           CASE variable WHEN 'DP04_0089' THEN 'Home Value' WHEN 'DP04_0134' THEN 'Gross Rent' ELSE 'Owner Occupied' END AS measure
    FROM named WHERE variable IN ('DP04_0089', 'DP04_0134', 'DP04_0046P')
    UNION ALL
    SELECT vintage, GEOID, state_fips, arg_max(Geography, (loaded_at, load_id, variable)),
           CASE WHEN count(estimate) = count(*) THEN CAST(sum(CAST(estimate AS DECIMAL(18,6))) AS DOUBLE) END, 'Renters Burdened'
    FROM named WHERE variable IN ('DP04_0141P', 'DP04_0142P') GROUP BY vintage, GEOID, state_fips),
known AS (SELECT * FROM figures WHERE value IS NOT NULL)
SELECT k.vintage, k.GEOID, k.Geography, k.measure, k.value,
       rank() OVER (PARTITION BY k.state_fips, k.vintage, k.measure ORDER BY k.value DESC) AS state_rank,
       count(*) OVER (PARTITION BY k.state_fips, k.vintage, k.measure) AS counties,
       median(k.value) OVER (PARTITION BY k.state_fips, k.vintage, k.measure) AS state_median, k.value - b.value AS change
FROM known k LEFT JOIN known b ON b.GEOID = k.GEOID AND b.measure = k.measure AND b.vintage = k.vintage - 5"""
