"""Merging newly derived indicator rows into their published history.

Two rules are in use:

* **repeat removal**: new rows stacked on history by column name, exact
  repeats dropped (NULL equals NULL, doubles compared exactly, text as is).
  A revised value is kept *beside* the old one; re-merging the same rows
  changes nothing and no history row is lost.
* **keyed**: one row per key, the largest value winning and NULL losing to any
  number; new rows win ties.

Rows carry two hidden columns that fix display order: ``_batch`` (1 for new
rows, 0 for history) and ``_ord`` (order text: level, GEOID and code for new
rows, stored position for history).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import schemas
from dwellstat.functions.text import category_rank
from dwellstat.sources.history import conform_columns

NEW, HISTORY = 1, 0


def _batch() -> Column:
    return F.col("_batch")


def _new_first() -> list[Column]:
    return [_batch().desc(), F.col("_ord").asc_nulls_last()]


def _newest_period_first(period: str = "Year") -> list[Column]:
    return [F.col(period).desc_nulls_last(), *_new_first()]


def _only_new(c: Column) -> Column:
    return F.when(_batch() == NEW, c)


@dataclass(frozen=True)
class MergeRule:
    """How an indicator's new rows meet its history, and the published order."""

    order: Callable[[], list[Column]]
    key: tuple[str, ...] = ()
    value: str | None = None

    @property
    def keyed(self) -> bool:
        return bool(self.key)


MERGE_RULES: dict[str, MergeRule] = {
    # New rows first, by tenure and position in the income band list; history after in stored order.
    "income_by_tenure": MergeRule(lambda: [
        _batch().desc(), _only_new(F.col("Tenure")).asc_nulls_last(),
        _only_new(category_rank(F.col("Median_HH_Income"), schemas.INCOME_BANDS)).asc_nulls_last(),
        F.col("_ord").asc_nulls_last()]),
    "income_by_age": MergeRule(_new_first),
    "disability_by_poverty": MergeRule(lambda: [
        _batch().desc(), _only_new(F.col("Disability_Status")).desc_nulls_last(), F.col("_ord").asc_nulls_last()]),
    "housing_by_type": MergeRule(_newest_period_first),
    "total_housing_units": MergeRule(_newest_period_first),
    "median_home_value": MergeRule(_newest_period_first),
    "median_home_value_tract": MergeRule(_newest_period_first),
    "median_gross_rent": MergeRule(_newest_period_first),
    "median_gross_rent_tract": MergeRule(_newest_period_first),
    # Newest period, then place in binary order, then band position (unlisted bands last).
    "owner_value_distribution": MergeRule(lambda: [
        F.col("Years").desc_nulls_last(), F.col("Geography").asc_nulls_last(),
        category_rank(F.col("Value"), schemas.VALUE_BANDS).asc_nulls_last(), *_new_first()]),
    "cost_burden_by_income": MergeRule(_newest_period_first),
    "cost_burden_by_tenure": MergeRule(
        lambda: [F.col("Year").desc_nulls_last(), F.col("Percentage").desc_nulls_last(), *_new_first()],
        key=("Geography", "Year", "Population"), value="Percentage"),
    "units_by_decade_built": MergeRule(_newest_period_first),
    "units_by_year_moved_in": MergeRule(_newest_period_first),
}


def tag_new(new: DataFrame, schema: T.StructType) -> DataFrame:
    ord_col = F.col("_ord") if "_ord" in new.columns else F.lit(None).cast("string")
    return new.select(*conform_columns(new, schema), F.lit(NEW).alias("_batch"), ord_col.alias("_ord"))


def tag_history(history: DataFrame, schema: T.StructType) -> DataFrame:
    """History rows keep their stored order when they carry ``_row_pos``, else their read order."""
    pos = F.col("_row_pos") if "_row_pos" in history.columns else F.monotonically_increasing_id()
    return history.select(*conform_columns(history, schema), F.lit(HISTORY).alias("_batch"),
                          F.lpad(pos.cast("string"), 20, "0").alias("_ord"))


def stack_with_history(new: DataFrame, history: DataFrame, schema: T.StructType) -> DataFrame:
    """Multiset union by column name after casting both sides to the declared types."""
    return tag_new(new, schema).unionByName(tag_history(history, schema))


def remove_repeats(stacked: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct visible row; it keeps the newest batch and, within it, the first order text.

    ``_new_copies`` counts the new rows each kept row stands for, so the number
    of new rows can be read off the merged table without another pass.
    """
    first = F.min(F.struct((-_batch()).alias("nb"), F.col("_ord").alias("o"))).alias("_first")
    copies = F.sum(F.when(_batch() == NEW, 1).otherwise(0)).alias("_new_copies")
    merged = stacked.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(first, copies)
    return merged.select(*columns, (-F.col("_first.nb")).alias("_batch"), F.col("_first.o").alias("_ord"),
                         "_new_copies")


def keep_largest(stacked: DataFrame, key: tuple[str, ...], value: str) -> DataFrame:
    """One row per key: largest value, NULL last, new rows before history, then order text."""
    w = Window.partitionBy(*key).orderBy(F.col(value).desc_nulls_last(), _batch().desc(),
                                         F.col("_ord").asc_nulls_last())
    return stacked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_with_history(new: DataFrame, history: DataFrame, schema: T.StructType, rule: MergeRule) -> DataFrame:
    """Merged rows with ``_batch`` and ``_ord``; sort by ``rule.order()`` to display."""
    stacked = stack_with_history(new, history, schema)
    if rule.keyed:
        return keep_largest(stacked, rule.key, rule.value)
    return remove_repeats(stacked, schema.fieldNames())


def merge_indicator(name: str, new: DataFrame, history: DataFrame) -> DataFrame:
    return merge_with_history(new, history, schemas.INDICATOR_SCHEMAS[name], MERGE_RULES[name])


def merge_counts(name: str, new: DataFrame, history: DataFrame) -> tuple[int, int]:
    """(new rows, rows after the merge) of an indicator, from one aggregation over the stacked rows."""
    schema, rule = schemas.INDICATOR_SCHEMAS[name], MERGE_RULES[name]
    stacked = stack_with_history(new, history, schema)
    groups = list(rule.key) if rule.keyed else schema.fieldNames()
    per_group = stacked.groupBy(*[F.col(f"`{c}`") for c in groups]).agg(
        F.sum(F.when(_batch() == NEW, 1).otherwise(0)).alias("_new"))
    row = per_group.agg(F.coalesce(F.sum("_new"), F.lit(0)).alias("new_rows"),
                        F.count(F.lit(1)).alias("published_rows")).first()
    return int(row["new_rows"]), int(row["published_rows"])
