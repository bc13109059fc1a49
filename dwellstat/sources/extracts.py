"""Landed API responses: validation, decoding and ingest into the facts store.

A response body is a JSON array of arrays of strings, header first::

    [["NAME", "DP04_0089E", "DP04_0089M", "state", "county"],
     ["Carrow County, Bellmark", "150000", "900", "07", "114"]]

Each body is parsed once into a ``VARIANT``; its inferred shape tells a table
of strings from an error object or a cut-off text. Rows and code pairs are then
exploded with higher-order functions, so the work stays on the JVM and is
spread over the bodies' partitions.

Bad responses are quarantined with the first failing reason, in this order:
``null_body``, ``not_json``, ``not_table`` (parses but is not an array of arrays
of strings, such as an error object), ``bad_shape`` (header without ``NAME``
first, repeated names, unpaired estimate/margin columns, missing geography
columns, or a row of another length).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import schemas

STRING_TABLE = "ARRAY<ARRAY<STRING>>"
# Geography columns that end a header, per request level.
GEOGRAPHY_TAILS = {
    "tract": ["state", "county", "tract"],
    "county": ["state", "county"],
    "place": ["state", "place"],
}
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
END_OF_BODY = "end of response body"


def _header() -> Column:
    return F.try_element_at(F.col("_table"), F.lit(1))


def _data_rows() -> Column:
    t = F.col("_table")
    return F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))


def _tail_matches(header: Column, tail: list[str]) -> Column:
    n = len(tail)
    return (F.size(header) >= n + 1) & (F.slice(header, -n, n) == F.array(*[F.lit(x) for x in tail]))


def geography_width(header: Column) -> Column:
    """How many trailing header columns name the geography (3 for tracts, 2 otherwise, NULL if none)."""
    return (F.when(_tail_matches(header, GEOGRAPHY_TAILS["tract"]), 3)
            .when(_tail_matches(header, GEOGRAPHY_TAILS["county"]) | _tail_matches(header, GEOGRAPHY_TAILS["place"]), 2))


def _pair_count(header: Column) -> Column:
    return F.floor((F.size(header) - 1 - geography_width(header)) / 2).cast("int")


def _pair_index(header: Column) -> Column:
    k = _pair_count(header)
    return F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))


def _paired(header: Column) -> Column:
    """Header columns between NAME and the geography are ``<code>E``, ``<code>M`` pairs."""
    def good(i: Column) -> Column:
        e = F.try_element_at(header, i * 2 + 2)
        m = F.try_element_at(header, i * 2 + 3)
        return (e.endswith("E") & m.endswith("M")
                & (F.substring(e, F.lit(1), F.length(e) - 1) == F.substring(m, F.lit(1), F.length(m) - 1)))
    middle = F.size(header) - 1 - geography_width(header)
    return (middle >= 0) & (middle % 2 == 0) & F.forall(_pair_index(header), good)


def bind_once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A single-element ``transform`` binds the value to a lambda variable. When
    Spark pushes a filter below the projection that parses a body, it inlines
    the parse into the filter; bound this way, the parse appears once rather
    than once per row and per code pair inside the validation lambdas.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _reason(parsed: Column) -> Column:
    """First failing check of one parsed body (``shape``, ``table`` fields), NULL when ingestible."""
    shape, table = parsed["shape"], parsed["table"]
    header = F.try_element_at(table, F.lit(1))
    rows = F.slice(table, 2, F.greatest(F.size(table) - 1, F.lit(0)))
    uniform = F.forall(rows, lambda r: F.size(r) == F.size(header))
    unique_names = (F.size(F.array_distinct(header)) == F.size(header)) & ~F.exists(header, lambda h: h.isNull())
    well_formed = F.coalesce(unique_names & uniform & geography_width(header).isNotNull() & _paired(header),
                             F.lit(False))
    no_rows = (shape == "ARRAY<VOID>") & (F.size(table) == 0)
    is_table = no_rows | shape.isin(STRING_TABLE, "ARRAY<ARRAY<VOID>>") & ~F.exists(table, lambda row: row.isNull())
    return (F.when(~F.coalesce(is_table, F.lit(False)), "not_table")
            .when(header.isNull() | (F.try_element_at(header, F.lit(1)) != "NAME"), "bad_shape")
            .when(~well_formed, "bad_shape"))


def _decodable(parsed: Column) -> Column:
    """A table of strings whose header names are distinct and whose rows all have the header's length."""
    shape, table = parsed["shape"], parsed["table"]
    header = F.try_element_at(table, F.lit(1))
    rows = F.slice(table, 2, F.greatest(F.size(table) - 1, F.lit(0)))
    unique_names = (F.size(F.array_distinct(header)) == F.size(header)) & ~F.exists(header, lambda h: h.isNull())
    return F.coalesce((shape == STRING_TABLE) & header.isNotNull() & unique_names
                      & F.forall(rows, lambda r: F.size(r) == F.size(header)), F.lit(False))


def check_extracts(raw: DataFrame) -> DataFrame:
    """Raw responses with ``_table`` (the parsed rows) and ``reason`` (NULL when ingestible).

    A body is parsed as the first item of an array that ends in a known text;
    anything that follows a complete value then shows.
    """
    kept = [c for c in raw.columns if c != "body"]
    closed = F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_OF_BODY}"]'))
    parsed = raw.select(*kept, F.col("body").isNull().alias("_null_body"), closed.alias("_closed"), F.try_parse_json(closed).alias("_v"))

    def checked(value: Column) -> Column:
        body = F.try_variant_get(value, "$[0]", "variant")
        return F.struct(
            (F.try_variant_get(value, "$[1]", "string") == END_OF_BODY).alias("whole"),
            F.schema_of_variant(body).alias("shape"), F.try_variant_get(body, "$", "array<array<string>>").alias("table"))

    typed = parsed.select(*kept, "_null_body", "_closed", F.col("_v").isNull().alias("_unread"), bind_once(F.col("_v"), checked).alias("_parsed"))
    # An object that repeats a key is JSON, though no variant can hold it.
    items = F.from_json("_closed", "array<string>")
    is_json = F.when(F.col("_unread"), (F.size(items) == 2) & (F.element_at(items, -1) == END_OF_BODY)).otherwise(F.col("_parsed.whole"))
    reason = (F.when(F.col("_null_body"), "null_body")
              .when(~F.coalesce(is_json, F.lit(False)), "not_json")
              .when(F.col("_unread"), "not_table")
              .otherwise(bind_once(F.col("_parsed"), _reason)))
    whole = F.coalesce(F.col("_parsed.whole"), F.lit(False))
    return typed.select(*kept, F.col("_parsed.table").alias("_table"), reason.alias("reason"),
                        (whole & bind_once(F.col("_parsed"), _decodable)).alias("_decodable"))


def quarantine_bad_extracts(raw: DataFrame) -> DataFrame:
    """One row per response that cannot be ingested, with its first failing reason."""
    checked = check_extracts(raw)
    return checked.where(F.col("reason").isNotNull()).select("extract_id", "table_id", "vintage", "reason")


def _table_rows(table: Column) -> Column:
    return F.slice(table, 2, F.greatest(F.size(table) - 1, F.lit(0)))


def _records(table: Column) -> Column:
    """``(row_num, fields)`` for every data row of a parsed table."""
    return bind_once(F.try_element_at(table, F.lit(1)), lambda header: F.transform(
        _table_rows(table), lambda row, i: F.struct((i + 1).cast("int").alias("row_num"),
                                                     F.map_from_arrays(header, row).alias("fields"))))


def decode_extract_rows(raw: DataFrame) -> DataFrame:
    """One record per data row of every decodable body: header names mapped to the row's values."""
    checked = check_extracts(raw)
    records = F.when(F.col("_decodable"), bind_once(F.col("_table"), _records))
    return checked.select("extract_id", F.explode(records).alias("_rec")).select(
        "extract_id", "_rec.row_num", "_rec.fields")


def to_estimate(text: Column) -> Column:
    """Text value to a number; non-numbers and the missing-value sentinels become NULL.

    A cast alone would also take ``NaN``, ``Infinity`` and ``12d``.
    """
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.when(~value.isin(schemas.MISSING_VALUE_SENTINELS), value)


def _cells(table: Column) -> Column:
    """Every (geography row, code) cell of a parsed table, as structs, in one array.

    Header facts (geography width, pair positions, county column) are bound
    once per body and row facts (GEOID, NAME, county) once per row, so the
    single explode that follows carries nothing large along with each cell.
    """
    header = F.try_element_at(table, F.lit(1))
    facts = F.struct(header.alias("h"), geography_width(header).alias("w"), _pair_index(header).alias("pairs"),
                     F.array_position(header, "county").cast("int").alias("county_at"))

    def per_body(meta: Column) -> Column:
        def per_row(row: Column) -> Column:
            key = F.struct(
                F.array_join(F.slice(row, -meta["w"], meta["w"]), "").alias("GEOID"),
                F.try_element_at(row, F.lit(1)).alias("NAME"),
                F.when(meta["county_at"] > 0, F.try_element_at(row, meta["county_at"])).alias("county_fips"))

            def per_code(k: Column) -> Column:
                return F.transform(meta["pairs"], lambda i: F.struct(
                    k["GEOID"].alias("GEOID"), k["NAME"].alias("NAME"), k["county_fips"].alias("county_fips"),
                    F.substring(
                        F.try_element_at(meta["h"], i * 2 + 2), F.lit(1),
                        F.length(F.try_element_at(meta["h"], i * 2 + 2)) - 1).alias("variable"),
                    F.try_element_at(row, i * 2 + 2).alias("e"),
                    F.try_element_at(row, i * 2 + 3).alias("m")))
            return bind_once(key, per_code)
        return F.flatten(F.transform(_table_rows(table), per_row))
    return bind_once(facts, per_body)


def extract_rows(checked: DataFrame) -> DataFrame:
    """Long estimate rows of the ingestible responses (``reason`` NULL)."""
    cells = F.when(F.col("reason").isNull(), bind_once(F.col("_table"), _cells))
    exploded = checked.select("extract_id", "table_id", "vintage", "geo_level", "state_fips", "fetched_at",
                              F.explode(cells).alias("_cell"))
    c = F.col("_cell")
    return exploded.select(
        "extract_id", c["GEOID"].alias("GEOID"), c["NAME"].alias("NAME"), c["variable"].alias("variable"),
        to_estimate(c["e"]).alias("estimate"), to_estimate(c["m"]).alias("moe"),
        "vintage", "table_id", "geo_level", "state_fips", c["county_fips"].alias("county_fips"), "fetched_at")


def _ingested_ids(spark: SparkSession, path: str, scope: Column | None = None) -> DataFrame | None:
    """Response ids a store already holds, read from the partitions ``scope`` selects only."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if scope is not None:
        stored = stored.where(scope)
    return stored.select("extract_id").distinct()


def _landed_partitions(raw: DataFrame) -> Column:
    """Partition filter covering the vintages, tables and levels of the incoming responses.

    The distinct triples number at most vintages x tables x levels, so they are
    gathered on the driver and become a filter that prunes the store's folders.
    """
    triples = raw.select("vintage", "table_id", "geo_level").distinct().collect()
    if not triples:
        return F.lit(False)
    return (F.col("vintage").isin(sorted({t.vintage for t in triples if t.vintage is not None}))
            & F.col("table_id").isin(sorted({t.table_id for t in triples if t.table_id is not None}))
            & F.col("geo_level").isin(sorted({t.geo_level for t in triples if t.geo_level is not None})))


def ingest_extracts(spark: SparkSession, raw: DataFrame, store_root: str) -> dict[str, str]:
    """Append new responses to the facts store and bad ones to the quarantine; re-runs add nothing.

    Facts go to ``<store>/facts`` partitioned by vintage, table and level;
    bad responses to ``<store>/quarantine``. Responses whose ``extract_id`` a
    store already holds are skipped, so a retried or replayed run never writes
    a row twice; only the store folders of the incoming vintages, tables and
    levels are consulted. Each append is one committed Spark job.

    Bodies are parsed once per output rather than cached: the columnar cache
    stores nested arrays slowly, and parsing is the cheaper of the two.
    """
    facts_path, quarantine_path = f"{store_root}/facts", f"{store_root}/quarantine"
    new = raw
    done = _ingested_ids(spark, facts_path, _landed_partitions(raw))
    if done is not None:
        new = raw.join(done, on="extract_id", how="left_anti")
    extract_rows(check_extracts(new)).write.mode("append").partitionBy("vintage", "table_id", "geo_level").parquet(facts_path)
    done_bad = _ingested_ids(spark, quarantine_path)
    if done_bad is not None:
        new = new.join(done_bad, on="extract_id", how="left_anti")
    quarantine_bad_extracts(new).write.mode("append").parquet(quarantine_path)
    return {"facts": facts_path, "quarantine": quarantine_path}


def read_ingested_facts(spark: SparkSession, store_root: str) -> DataFrame:
    path = f"{store_root}/facts"
    try:
        df = spark.read.schema(schemas.INGESTED_FACTS).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schemas.INGESTED_FACTS)
    return df.select(*schemas.INGESTED_FACTS.fieldNames())


def read_quarantine(spark: SparkSession, store_root: str) -> DataFrame:
    try:
        df = spark.read.schema(schemas.QUARANTINE).parquet(f"{store_root}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], schemas.QUARANTINE)
    return df.select(*schemas.QUARANTINE.fieldNames())


def ingested_as_facts(ingested: DataFrame) -> DataFrame:
    """Ingested rows in the landed-facts layout, so the indicator jobs can read them.

    Each response is one delivery: its ``extract_id`` becomes the delivery id
    and its fetch time the landing time, so the latest response of a vintage,
    geography and code is the one that counts.
    """
    return ingested.select(
        "GEOID", "NAME", "variable", "estimate", "moe", "vintage", "table_id", "geo_level", "state_fips",
        "county_fips", F.col("extract_id").alias("load_id"), F.col("fetched_at").alias("loaded_at"))
