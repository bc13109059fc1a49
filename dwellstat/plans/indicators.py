"""The fourteen housing and income indicator tables.

Each indicator is a small spec: which current facts it reads (table, level,
codes), how it selects rows by label, and how it shapes them. All of them read
one *labelled scan*: current facts joined to the dictionary of their vintage
and to the state codes, with the display geography and the period computed once.

Vintage and geography are ordinary columns, so one plan covers every county,
place, tract and release year at once.

Every derived frame also carries ``_ord``, a text that fixes the order of new
rows (level, GEOID, code); publishing uses it and drops it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.functions.geography import display_geography, short_name, trimmed_name, tract_name
from dwellstat.functions.text import (
    has_label, lacks_label, period_label, remove_first, replace_first, segment, to_category,
)
from dwellstat.operators.aggregate import sum_strict, sum_where
from dwellstat.sources.dictionary import attach_labels
from dwellstat.sources.facts import current_facts, place_selection, latest_deliveries

SCAN_COLUMNS = ["GEOID", "NAME", "variable", "estimate", "vintage", "table_id", "geo_level", "state_fips",
                "county_fips", "load_id", "loaded_at"]


def level_rank() -> Column:
    """County rows before place rows before tract rows."""
    return F.when(F.col("geo_level") == "county", "1").when(F.col("geo_level") == "place", "2").otherwise("3")


def labelled_scan(facts: DataFrame, labels: DataFrame, states: DataFrame, scope: Column,
                  vintages: Sequence[int] | None = None, rule: Column | None = None, shared: bool = False) -> DataFrame:
    """Current facts in ``scope`` with label, trimmed name, state names, period and order text.

    ``rule`` tests labels. A label depends on vintage and variable alone, so the
    rule is applied before the reduction to current facts, and only the rows that
    pass it are shuffled. A scan ``shared`` by many indicators holds too many of
    them to be sorted before the shuffle.
    """
    cond = scope
    if vintages:
        cond = cond & F.col("vintage").isin(list(vintages))
    labelled = attach_labels(facts.select(*SCAN_COLUMNS).where(cond), labels).drop("concept")
    reduce_facts = current_facts if shared else latest_deliveries
    current = reduce_facts(labelled if rule is None else labelled.where(rule))
    with_state = current.join(states, on="state_fips", how="left")
    name = trimmed_name("NAME")
    return with_state.select(
        "vintage", "GEOID", name.alias("NAME"), "variable", "estimate", "table_id", "geo_level", "state_fips",
        "county_fips", "label", "state_name", "state_abbr",
        period_label("vintage").alias("Year"),
        F.concat(level_rank(), F.col("GEOID"), F.lit("|"), F.col("variable")).alias("_ord"),
    )


def _short() -> Column:
    return short_name(F.col("NAME"), F.col("state_name"), F.col("state_abbr"))


def _display() -> Column:
    return display_geography(F.col("NAME"), F.col("geo_level"), F.col("state_name"), F.col("state_abbr"))


@dataclass(frozen=True)
class Indicator:
    """How one indicator table is derived from the labelled scan."""

    name: str
    table_id: str
    levels: tuple[str, ...]
    derive: Callable[[DataFrame, Sequence[str]], DataFrame]
    codes: tuple[str, ...] = ()
    uses_places: bool = False
    pick: Callable[[], Column] | None = None
    dims: Callable[[], list[Column]] | None = None

    @property
    def schema(self):
        return schemas.INDICATOR_SCHEMAS[self.name]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def scope(self) -> Column:
        """Key-fixed columns only (table, level, code), so the test reaches the Parquet scan."""
        cond = (F.col("table_id") == self.table_id) & F.col("geo_level").isin(list(self.levels))
        if self.codes:
            cond = cond & F.col("variable").isin(list(self.codes))
        return cond

    def rule(self) -> Column:
        """The scope and the label rule; both depend on parts of a fact's key only."""
        return self.scope() & self.pick() if self.pick is not None else self.scope()

    def rows(self, scan: DataFrame, prefixes: Sequence[str] | None = None, keep_geoid: bool = False) -> DataFrame:
        """Derived rows with ``_ord``; ``scan`` may hold more than this indicator's scope.

        ``keep_geoid`` adds GEOID to every row and group, so that places sharing a display name stay apart.
        """
        return self.derive(self.picked(scan, prefixes), ["GEOID"] if keep_geoid else [])

    def picked(self, scan: DataFrame, prefixes: Sequence[str] | None = None) -> DataFrame:
        """The labelled facts this indicator reads: its scope, places and label rule."""
        mine = scan.where(self.scope())
        if self.uses_places:
            mine = mine.where(place_selection(prefixes))
        if self.pick is not None:
            mine = mine.where(self.pick())
        return mine


def _label() -> Column:
    return F.col("label")


# Label rules: which labelled facts an indicator reads. A NULL label fails every rule.
def pick_income_by_tenure() -> Column:
    return has_label(_label(), "-occupied", "!!HOUSEHOLD INCOME") & lacks_label(_label(), "!!Median")


def pick_income_by_age() -> Column:
    return has_label(_label(), "Estimate!!Median", "!!HOUSEHOLD INCOME BY AGE")


def pick_disability_by_poverty() -> Column:
    """Releases differ in how they write ``With a disability``."""
    return has_label(_label(), "poverty level", "isability")


def pick_owner_value() -> Column:
    return has_label(_label(), "VALUE!!Owner-occupied units!!") & lacks_label(_label(), "Median")


def pick_burden_by_income() -> Column:
    return has_label(_label(), "!!30 percent", "Renter")


def pick_units_built() -> Column:
    return lacks_label(_label(), "Percent") & has_label(_label(), "units!!Built")


def pick_units_moved_in() -> Column:
    return lacks_label(_label(), "Percent") & has_label(_label(), "!!Moved in")


# Dimension texts cut out of a label.
def tenure_of_label() -> Column:
    return F.when(_label().contains("wner-occ"), "Owner Occupied").otherwise("Renter Occupied")


def income_band_text() -> Column:
    return segment(_label(), 5)


def value_band_text() -> Column:
    return segment(_label(), 4)


def burden_bracket_text() -> Column:
    return remove_first(segment(_label(), 4), ":")


def age_of_label() -> Column:
    return remove_first(replace_first(segment(_label(), 4), " to ", "-"), " years")


def type_of_label() -> Column:
    return replace_first(segment(_label(), 4), "-o", " O")


def cost_burden_group(variable: Column) -> Column:
    """Population group of a DP04 percent code, first listed group winning; NULL when none."""
    expr = None
    for group, codes in schemas.COST_BURDEN_GROUPS:
        expr = F.when(variable.isin(codes), F.lit(group)) if expr is None else expr.when(variable.isin(codes), group)
    return expr


def _income_by_tenure(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    pct = _label().contains("Percent")
    grouped = df.groupBy(*keys, _short().alias("Geography"), "Year", tenure_of_label().alias("Tenure"),
                         income_band_text().alias("_band")).agg(
        sum_where(~pct, "estimate").alias("Housing_Units"), sum_where(pct, "estimate").alias("Percentage"),
        F.min("_ord").alias("_ord"))
    return grouped.select(*keys, "Geography", "Year", "Tenure",
                          to_category("_band", schemas.INCOME_BANDS).alias("Median_HH_Income"),
                          "Housing_Units", "Percentage", "_ord")


def _income_by_age(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, _short().alias("Geography"), "Year", age_of_label().alias("Age"),
                     F.col("estimate").alias("Median_HH_Income"), "_ord")


def _disability_by_poverty(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, _short().alias("Geography"), "Year", segment(_label(), 5).alias("Poverty_Status"),
                     F.initcap(remove_first(segment(_label(), 2), "With a ")).alias("Disability_Status"),
                     F.col("estimate").alias("Percent"), "_ord")


def _housing_by_type(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, _display().alias("Geography"), "Year", type_of_label().alias("Type"),
                     F.col("estimate").alias("Percent"), "_ord")


def _single_value(column: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    def derive(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(*keys, _display().alias("Geography"), "Year", F.col("estimate").alias(column), "_ord")
    return derive


def _tract_value(column: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    def derive(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select("GEOID", tract_name(F.col("NAME")).alias("Tract"), "Year",
                         F.col("estimate").alias(column), "_ord")
    return derive


def _owner_value_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    pct = _label().contains("Percent")
    grouped = df.groupBy(*keys, _display().alias("Geography"), F.col("Year").alias("Years"),
                         value_band_text().alias("_band")).agg(
        sum_where(pct, "estimate").alias("Distribution"), sum_where(~pct, "estimate").alias("Estimated_units"),
        F.min("_ord").alias("_ord"))
    return grouped.select(*keys, "Geography", "Years", to_category("_band", schemas.VALUE_BANDS).alias("Value"),
                          "Distribution", "Estimated_units", "_ord")


def _cost_burden_by_income(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bracket = to_category(burden_bracket_text(), schemas.BURDEN_BANDS)
    return df.select(*keys, _short().alias("Geography"), "Year", bracket.alias("Income_Bracket"),
                     F.col("estimate").alias("Estimate"), "_ord")


def _cost_burden_by_tenure(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = df.groupBy(*keys, _short().alias("Geography"), "Year",
                         cost_burden_group(F.col("variable")).alias("Population"))
    return grouped.agg(sum_strict("estimate").alias("Percentage"), F.min("_ord").alias("_ord")).where(
        F.col("Population").isNotNull())


def _units_by_label_piece(column: str, prefix: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    def derive(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(*keys, _short().alias("Geography"), "Year", remove_first(segment(_label(), 4), prefix).alias(column),
                         F.col("estimate").alias("Units"), "_ord")
    return derive


def _code() -> list[Column]:
    return [F.col("variable")]


_BURDEN_CODES = tuple(code for _, codes in schemas.COST_BURDEN_GROUPS for code in codes)
COUNTY, COUNTY_PLACE, TRACT = ("county",), ("county", "place"), ("tract",)

INDICATORS: dict[str, Indicator] = {
    spec.name: spec
    for spec in [
        Indicator("income_by_tenure", "S2503", COUNTY, _income_by_tenure, pick=pick_income_by_tenure,
                  dims=lambda: [tenure_of_label(), income_band_text()]),
        Indicator("income_by_age", "S1903", COUNTY, _income_by_age, pick=pick_income_by_age,
                  dims=lambda: [age_of_label()]),
        Indicator("disability_by_poverty", "S1811", COUNTY, _disability_by_poverty, pick=pick_disability_by_poverty,
                  dims=lambda: [segment(_label(), 5), segment(_label(), 2)]),
        Indicator("housing_by_type", "DP04", COUNTY_PLACE, _housing_by_type, ("DP04_0046P", "DP04_0047P"), True,
                  dims=lambda: [type_of_label()]),
        Indicator("total_housing_units", "B25001", COUNTY_PLACE, _single_value("Total_Units"), (), True, dims=_code),
        Indicator("median_home_value", "DP04", COUNTY_PLACE, _single_value("Home_Value"), ("DP04_0089",), True,
                  dims=_code),
        Indicator("median_home_value_tract", "DP04", TRACT, _tract_value("Home_Value"), ("DP04_0089",), dims=_code),
        Indicator("median_gross_rent", "DP04", COUNTY_PLACE, _single_value("Gross_Rent"), ("DP04_0134",), True,
                  dims=_code),
        Indicator("median_gross_rent_tract", "DP04", TRACT, _tract_value("Gross_Rent"), ("DP04_0134",), dims=_code),
        Indicator("owner_value_distribution", "DP04", COUNTY_PLACE, _owner_value_distribution, (), True,
                  pick=pick_owner_value, dims=lambda: [value_band_text()]),
        Indicator("cost_burden_by_income", "B25106", COUNTY, _cost_burden_by_income, pick=pick_burden_by_income,
                  dims=lambda: [burden_bracket_text()]),
        Indicator("cost_burden_by_tenure", "DP04", COUNTY, _cost_burden_by_tenure, _BURDEN_CODES,
                  dims=lambda: [cost_burden_group(F.col("variable"))]),
        Indicator("units_by_decade_built", "DP04", COUNTY, _units_by_label_piece("Decade", "Built "),
                  pick=pick_units_built, dims=lambda: [segment(_label(), 4)]),
        Indicator("units_by_year_moved_in", "DP04", COUNTY, _units_by_label_piece("Decade_Moved_In", "Moved in "),
                  pick=pick_units_moved_in, dims=lambda: [segment(_label(), 4)]),
    ]
}


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def derive_indicator(name: str, facts: DataFrame, labels: DataFrame, states: DataFrame,
                     prefixes: Sequence[str] | None = None, vintages: Sequence[int] | None = None,
                     keep_order: bool = False, keep_geoid: bool = False) -> DataFrame:
    """One indicator table from the landed tables.

    ``keep_order`` keeps the ``_ord`` column. ``keep_geoid`` puts GEOID first and keeps its groups apart.
    """
    spec = INDICATORS[name]
    scan = labelled_scan(facts, labels, states, spec.scope(), vintages, spec.rule())
    rows = spec.rows(scan, prefixes, keep_geoid)
    return rows if keep_order else rows.drop("_ord")


# Reference SQL (DuckDB dialect) for each indicator over the landed tables.
def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


LABELLED_FACTS_CTE = """current_facts AS (
    SELECT * EXCLUDE (_latest) FROM (
        SELECT *, row_number() OVER (PARTITION BY vintage, GEOID, variable
                                     ORDER BY loaded_at DESC, load_id DESC) AS _latest
        FROM survey_facts)
    WHERE _latest = 1),
labelled AS (
    SELECT c.vintage, c.GEOID, trim(c.NAME) AS NAME, c.variable, c.estimate, c.table_id, c.geo_level,
           c.state_fips, c.county_fips, l.label, s.state_abbr,
           CAST(c.vintage - 4 AS VARCHAR) || '-' || CAST(c.vintage AS VARCHAR) AS Year,
           CASE WHEN suffix(trim(c.NAME), ', ' || s.state_name)
                THEN left(trim(c.NAME), length(trim(c.NAME)) - length(s.state_name) - 2) END AS head
    FROM current_facts c
    LEFT JOIN variable_labels l ON l.vintage = c.vintage AND l.variable = c.variable
    LEFT JOIN state_codes s ON s.state_fips = c.state_fips),
named AS (
    SELECT *,
        CASE WHEN head IS NULL THEN NAME ELSE head || ', ' || state_abbr END AS short_name,
        CASE WHEN head IS NULL THEN NAME
             WHEN suffix(head, ' city') OR suffix(head, ' town') THEN left(head, length(head) - 5) || ', ' || state_abbr
             ELSE head || ', ' || state_abbr END AS place_name
    FROM labelled),
shown AS (
    SELECT *, CASE WHEN geo_level = 'place' THEN place_name ELSE short_name END AS display_name FROM named)"""

_EXACT = "CAST({} AS DECIMAL(18,6))"

INCOME_BY_TENURE_SQL = "WITH " + LABELLED_FACTS_CTE + f"""
SELECT short_name AS Geography, Year, Tenure,
       CASE WHEN band IN ({_sql_list(schemas.INCOME_BANDS)}) THEN band END AS Median_HH_Income,
       CAST(COALESCE(SUM(CASE WHEN NOT contains(label, 'Percent') THEN {_EXACT.format('estimate')} END), 0) AS DOUBLE)
           AS Housing_Units,
       CAST(COALESCE(SUM(CASE WHEN contains(label, 'Percent') THEN {_EXACT.format('estimate')} END), 0) AS DOUBLE)
           AS Percentage
FROM (SELECT *, CASE WHEN contains(label, 'wner-occ') THEN 'Owner Occupied' ELSE 'Renter Occupied' END AS Tenure,
             string_split(label, '!!')[5] AS band
      FROM shown
      WHERE table_id = 'S2503' AND geo_level = 'county'
        AND contains(label, '-occupied') AND contains(label, '!!HOUSEHOLD INCOME') AND NOT contains(label, '!!Median'))
GROUP BY short_name, Year, Tenure, band"""

INCOME_BY_AGE_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT short_name AS Geography, Year,
       regexp_replace(regexp_replace(string_split(label, '!!')[4], ' to ', '-'), ' years', '') AS Age,
       estimate AS Median_HH_Income
FROM shown
WHERE table_id = 'S1903' AND geo_level = 'county'
  AND contains(label, 'Estimate!!Median') AND contains(label, '!!HOUSEHOLD INCOME BY AGE')"""

DISABILITY_BY_POVERTY_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT short_name AS Geography, Year, string_split(label, '!!')[5] AS Poverty_Status,
       replace(replace(string_split(label, '!!')[2], 'With a d', 'D'), 'With a ', '') AS Disability_Status,
       estimate AS Percent
FROM shown
WHERE table_id = 'S1811' AND geo_level = 'county' AND contains(label, 'poverty level') AND contains(label, 'isability')"""

HOUSING_BY_TYPE_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT display_name AS Geography, Year, regexp_replace(string_split(label, '!!')[4], '-o', ' O') AS Type,
       estimate AS Percent
FROM shown
WHERE table_id = 'DP04' AND geo_level IN ('county', 'place') AND variable IN ('DP04_0046P', 'DP04_0047P')"""

TOTAL_HOUSING_UNITS_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT display_name AS Geography, Year, estimate AS Total_Units
FROM shown WHERE table_id = 'B25001' AND geo_level IN ('county', 'place')"""

MEDIAN_HOME_VALUE_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT display_name AS Geography, Year, estimate AS Home_Value
FROM shown WHERE table_id = 'DP04' AND geo_level IN ('county', 'place') AND variable = 'DP04_0089'"""

MEDIAN_HOME_VALUE_TRACT_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT GEOID, split_part(NAME, ', ', 1) AS Tract, Year, estimate AS Home_Value
FROM shown WHERE table_id = 'DP04' AND geo_level = 'tract' AND variable = 'DP04_0089'"""

MEDIAN_GROSS_RENT_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT display_name AS Geography, Year, estimate AS Gross_Rent
FROM shown WHERE table_id = 'DP04' AND geo_level IN ('county', 'place') AND variable = 'DP04_0134'"""

MEDIAN_GROSS_RENT_TRACT_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT GEOID, split_part(NAME, ', ', 1) AS Tract, Year, estimate AS Gross_Rent
FROM shown WHERE table_id = 'DP04' AND geo_level = 'tract' AND variable = 'DP04_0134'"""

OWNER_VALUE_DISTRIBUTION_SQL = "WITH " + LABELLED_FACTS_CTE + f"""
SELECT display_name AS Geography, Year AS Years,
       CASE WHEN band IN ({_sql_list(schemas.VALUE_BANDS)}) THEN band END AS Value,
       CAST(COALESCE(SUM(CASE WHEN contains(label, 'Percent') THEN {_EXACT.format('estimate')} END), 0) AS DOUBLE)
           AS Distribution,
       CAST(COALESCE(SUM(CASE WHEN NOT contains(label, 'Percent') THEN {_EXACT.format('estimate')} END), 0) AS DOUBLE)
           AS Estimated_units
FROM (SELECT *, string_split(label, '!!')[4] AS band FROM shown
      WHERE table_id = 'DP04' AND geo_level IN ('county', 'place')
        AND contains(label, 'VALUE!!Owner-occupied units!!') AND NOT contains(label, 'Median'))
GROUP BY display_name, Year, band"""

COST_BURDEN_BY_INCOME_SQL = "WITH " + LABELLED_FACTS_CTE + f"""
SELECT short_name AS Geography, Year,
       CASE WHEN bracket IN ({_sql_list(schemas.BURDEN_BANDS)}) THEN bracket END AS Income_Bracket,
       estimate AS Estimate
FROM (SELECT *, regexp_replace(string_split(label, '!!')[4], ':', '') AS bracket FROM shown
      WHERE table_id = 'B25106' AND geo_level = 'county' AND contains(label, '!!30 percent')
        AND contains(label, 'Renter'))"""

COST_BURDEN_BY_TENURE_SQL = "WITH " + LABELLED_FACTS_CTE + f"""
SELECT short_name AS Geography, Year, Population,
       CASE WHEN count(estimate) = count(*) THEN CAST(SUM({_EXACT.format('estimate')}) AS DOUBLE) END AS Percentage
FROM (SELECT *, CASE {" ".join(f"WHEN variable IN ({_sql_list(codes)}) THEN '{group}'"
                                for group, codes in schemas.COST_BURDEN_GROUPS)} END AS Population
      FROM shown WHERE table_id = 'DP04' AND geo_level = 'county')
WHERE Population IS NOT NULL
GROUP BY short_name, Year, Population"""

UNITS_BY_DECADE_BUILT_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT short_name AS Geography, Year, regexp_replace(string_split(label, '!!')[4], 'Built ', '') AS Decade,
       estimate AS Units
FROM shown
WHERE table_id = 'DP04' AND geo_level = 'county' AND NOT contains(label, 'Percent') AND contains(label, 'units!!Built')"""

UNITS_BY_YEAR_MOVED_IN_SQL = "WITH " + LABELLED_FACTS_CTE + """
SELECT short_name AS Geography, Year, regexp_replace(string_split(label, '!!')[4], 'Moved in ', '') AS Decade_Moved_In,
       estimate AS Units
FROM shown
WHERE table_id = 'DP04' AND geo_level = 'county' AND NOT contains(label, 'Percent') AND contains(label, '!!Moved in')"""

INDICATOR_SQL = {
    "income_by_tenure": INCOME_BY_TENURE_SQL,
    "income_by_age": INCOME_BY_AGE_SQL,
    "disability_by_poverty": DISABILITY_BY_POVERTY_SQL,
    "housing_by_type": HOUSING_BY_TYPE_SQL,
    "total_housing_units": TOTAL_HOUSING_UNITS_SQL,
    "median_home_value": MEDIAN_HOME_VALUE_SQL,
    "median_home_value_tract": MEDIAN_HOME_VALUE_TRACT_SQL,
    "median_gross_rent": MEDIAN_GROSS_RENT_SQL,
    "median_gross_rent_tract": MEDIAN_GROSS_RENT_TRACT_SQL,
    "owner_value_distribution": OWNER_VALUE_DISTRIBUTION_SQL,
    "cost_burden_by_income": COST_BURDEN_BY_INCOME_SQL,
    "cost_burden_by_tenure": COST_BURDEN_BY_TENURE_SQL,
    "units_by_decade_built": UNITS_BY_DECADE_BUILT_SQL,
    "units_by_year_moved_in": UNITS_BY_YEAR_MOVED_IN_SQL,
}
