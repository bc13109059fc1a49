"""From landed documents to token ids: a corpus cleaned in five stages.

Each stage takes what the one before it kept. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.byte_bpe import decode_ids, encode_texts
from dwellstat.llm.contamination import contaminated_spans
from dwellstat.llm.near_copies import near_copies
from dwellstat.llm.quality import quality_scores
from dwellstat.llm.queries import is_contaminated
from dwellstat.llm.repeated_lines import without_repeated_lines
from dwellstat.llm.text import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that the quality classifier takes for bad ones; a null text is judged as an empty one."""
    scores = quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.where("score >= 0.5").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that ten or more documents share from all but the first; a document with nothing else goes."""
    cleaned = without_repeated_lines(docs, min_documents=10, keep_first=True)
    kept = cleaned.where("n_dropped = 0 or length(trim(document.text)) > 0").select("document.*")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest id of each group of near copies, and rows without an id.

    Unlike texts that share an id are different documents, equal ones are one, and
    so are texts without words that share an id. Rows are told apart by a number
    that is written with them, so a repeated task can't deal it anew.
    """
    numbered = stored(docs.where("doc_id is not null").withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copies(numbered, id_column="_row").select(
        F.col("doc_id").alias("_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group"))
    kept = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("_group", F.when(F.col("_group").isNull(), F.col("doc_id"))).agg(
        F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark passages; a null or empty text has none and stays."""
    found = contaminated_spans(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), carry=docs.columns)
    return found.where(~is_contaminated()).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text read back from them; a null text becomes an empty one."""
    return decode_ids(encode_texts(docs)).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each one's result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
