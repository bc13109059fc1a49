"""Declared schemas, band lists and code groups of the survey tables.

Every table is read with a declared schema: geography codes are text with
leading zeros and must never be guessed as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed facts: one row per delivery, vintage, geography and variable.
FACTS = struct(
    ("GEOID", S), ("NAME", S), ("variable", S), ("estimate", D), ("moe", D), ("vintage", I),
    ("table_id", S), ("geo_level", S), ("state_fips", S), ("county_fips", S), ("load_id", L),
    ("loaded_at", TS),
)
# Code dictionary: one row per vintage and variable.
LABELS = struct(("vintage", I), ("product", S), ("variable", S), ("label", S), ("concept", S))
STATES = struct(("state_fips", S), ("state_name", S), ("state_abbr", S))
RAW_EXTRACTS = struct(
    ("extract_id", L), ("table_id", S), ("vintage", I), ("geo_level", S), ("state_fips", S),
    ("county_fips", S), ("fetched_at", TS), ("body", S),
)
# Long rows decoded from landed responses.
INGESTED_FACTS = struct(
    ("extract_id", L), ("GEOID", S), ("NAME", S), ("variable", S), ("estimate", D), ("moe", D),
    ("vintage", I), ("table_id", S), ("geo_level", S), ("state_fips", S), ("county_fips", S),
    ("fetched_at", TS),
)
QUARANTINE = struct(("extract_id", L), ("table_id", S), ("vintage", I), ("reason", S))

# Published indicator tables, in column order.
INDICATOR_SCHEMAS: dict[str, T.StructType] = {
    "income_by_tenure": struct(("Geography", S), ("Year", S), ("Tenure", S), ("Median_HH_Income", S),
                               ("Housing_Units", D), ("Percentage", D)),
    "income_by_age": struct(("Geography", S), ("Year", S), ("Age", S), ("Median_HH_Income", D)),
    "disability_by_poverty": struct(("Geography", S), ("Year", S), ("Poverty_Status", S),
                                    ("Disability_Status", S), ("Percent", D)),
    "housing_by_type": struct(("Geography", S), ("Year", S), ("Type", S), ("Percent", D)),
    "total_housing_units": struct(("Geography", S), ("Year", S), ("Total_Units", D)),
    "median_home_value": struct(("Geography", S), ("Year", S), ("Home_Value", D)),
    "median_home_value_tract": struct(("GEOID", S), ("Tract", S), ("Year", S), ("Home_Value", D)),
    "median_gross_rent": struct(("Geography", S), ("Year", S), ("Gross_Rent", D)),
    "median_gross_rent_tract": struct(("GEOID", S), ("Tract", S), ("Year", S), ("Gross_Rent", D)),
    "owner_value_distribution": struct(("Geography", S), ("Years", S), ("Value", S), ("Distribution", D),
                                       ("Estimated_units", D)),
    "cost_burden_by_income": struct(("Geography", S), ("Year", S), ("Income_Bracket", S), ("Estimate", D)),
    "cost_burden_by_tenure": struct(("Geography", S), ("Year", S), ("Population", S), ("Percentage", D)),
    "units_by_decade_built": struct(("Geography", S), ("Year", S), ("Decade", S), ("Units", D)),
    "units_by_year_moved_in": struct(("Geography", S), ("Year", S), ("Decade_Moved_In", S), ("Units", D)),
}

# Column headings the dashboard shows for stored column names (CSV exports may use them).
DISPLAY_NAMES = {
    "Median_HH_Income": "Median HH Income",
    "Housing_Units": "Housing Units",
    "Poverty_Status": "Poverty Status",
    "Disability_Status": "Disability Status",
    "Total_Units": "Total Units",
    "Home_Value": "Home Value",
    "Gross_Rent": "Gross Rent",
    "Estimated_units": "Estimated # units",
    "Income_Bracket": "Income Bracket",
    "Decade_Moved_In": "Decade Moved In",
}

# Household income bands of the income-by-tenure table, in display order.
INCOME_BANDS = [
    "Less than $5,000",
    "$5,000 to $9,999",
    "$10,000 to $14,999",
    "$15,000 to $19,999",
    "$20,000 to $24,999",
    "$25,000 to $34,999",
    "$35,000 to $49,999",
    "$50,000 to $74,999",
    "$75,000 to $99,999",
    "$100,000 to $149,999",
    "$150,000 or more",
]

# Owner-occupied home value bands, in display order.
VALUE_BANDS = [
    "Less than $50,000",
    "$50,000 to $99,999",
    "$100,000 to $149,999",
    "$150,000 to $199,999",
    "$200,000 to $299,999",
    "$300,000 to $499,999",
    "$500,000 to $999,999",
    "$1,000,000 or more",
]

# Household income brackets of the cost-burden-by-income table, in display order.
BURDEN_BANDS = [
    "Less than $20,000",
    "$20,000 to $34,999",
    "$35,000 to $49,999",
    "$50,000 to $74,999",
    "$75,000 or more",
]

# Cost burden population groups and the DP04 percent codes summed for each; the first match wins.
COST_BURDEN_GROUPS: list[tuple[str, list[str]]] = [
    ("Renters", ["DP04_0141P", "DP04_0142P"]),
    ("Owners with a Mortgage", ["DP04_0114P", "DP04_0115P"]),
    ("Owners without a Mortgage", ["DP04_0123P", "DP04_0124P"]),
]

# Negative values the survey API sends in place of a missing estimate or margin.
MISSING_VALUE_SENTINELS = [
    -111111111.0, -222222222.0, -333333333.0, -555555555.0, -666666666.0, -888888888.0, -999999999.0,
]

# Exact decimal type used for sums, so that 7.3 + 36.4 is 43.7 and repeats compare equal.
SUM_DECIMAL = T.DecimalType(18, 6)
