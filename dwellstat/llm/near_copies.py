"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions give
one minimum each; bands of these minima put similar documents into common
buckets. Candidate links join each document of a bucket to the bucket's smallest
id, so a bucket of n documents gives n - 1 links, not all pairs. Their connected
components, found by alternating large-star and small-star steps, are the
neighbourhoods inside which every true link lies.

Inside a neighbourhood, links are confirmed on the full sets. A search from
document to document compares only with those that no link has reached yet, so a
crowd of copies costs little and no link between two components is missed. Large
neighbourhoods are searched in blocks: first each block with a few shared hubs,
then the documents outside the largest component, as a query set, against all
blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.components import connected_components
from dwellstat.llm.text import stored, utf8

MAX_KNOWN_WORDS = 300_000
#: Shingles that one search may hold; larger neighbourhoods are split into blocks.
BLOCK_SHINGLES = 4_000_000


def near_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                similarity: float = 0.8, bands: int = 24, rows_per_band: int = 5,
                block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``similarity``.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document. With 24 bands of 5 rows, a link at 0.8 has a chance of 7 in
    100,000 to find no common bucket, and one at 0.85 of 8 in 10 million.

    A text with fewer words is one shingle. A null, empty or blank text has no
    shingles and links to nothing. Repeated rows carry the same result, and rows
    that share an id count as one document. A row without an id keeps a null
    component and is always kept. An empty table gives an empty result.
    """
    doc_type = documents.schema[id_column].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(shingle_words, bands, rows_per_band)
        for batch in batches:
            yield hasher.sketch(batch)

    sketches = stored(
        documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
            sketch, f"doc_id {doc_type}, n_shingles long, same binary, bands array<long>, shingles binary"), "near-copies")

    linkable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    copies = linkable.groupBy("same").agg(F.min("doc_id").alias("leader"))
    leaders = linkable.join(copies.withColumnRenamed("leader", "doc_id"), ["doc_id", "same"], "left_semi")
    sets = stored(leaders.select("doc_id", "bands", "shingles"), "near-copy-sets")

    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    candidates = members.join(buckets, "bucket").where("doc_id != hub").select(
        F.col("doc_id").alias("left"), F.col("hub").alias("right")).distinct()
    neighbourhoods = connected_components(candidates).withColumnRenamed("component", "neighbourhood")
    links = _confirmed_links(sets, neighbourhoods, similarity, block_shingles, doc_type)
    components = connected_components(links)

    of_leader = copies.join(components, F.col("leader") == F.col("node"), "left").select(
        "same", F.coalesce("component", "leader").alias("component_id"))
    named = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
    result = named.join(of_leader, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


class _Hasher:
    """Sets, minima and bands of texts. Shingles are 32-bit; two different ones meet once in four billion pairs."""

    def __init__(self, shingle_words: int, bands: int, rows_per_band: int):
        self.width, self.bands, self.rows = shingle_words, bands, rows_per_band
        chance = np.random.default_rng(20240229)
        self.factors = chance.integers(0, 2**31, (bands * rows_per_band, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = chance.integers(0, 2**32, (bands * rows_per_band, 1), np.uint32)
        self.word_factors = chance.integers(0, 2**63, shingle_words, np.uint64) * np.uint64(2) + np.uint64(1)
        self.known: dict[bytes, int] = {}

    def shingles(self, text: bytes) -> np.ndarray:
        """The distinct shingles, as sorted 64-bit hashes."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        try:
            hashes = np.array([known[word] for word in words], np.uint64)
        except KeyError:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = xxhash.xxh3_64_intdigest(word)
            hashes = np.array([known[word] for word in words], np.uint64)
        width = min(self.width, len(hashes))
        mixed = np.full(len(hashes) - width + 1, width, np.uint64)
        for place in range(width):
            mixed += hashes[place:len(hashes) - width + 1 + place] * self.word_factors[place]
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), 1024):
            np.minimum(least, (shingles[start:start + 1024] * self.factors + self.shifts).min(axis=1), out=least)
        return least

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, same, buckets, sets = [], [], [], []
        for text in utf8(batch.column("text")):
            found = self.shingles(text)
            short = np.unique((found >> np.uint64(32)).astype(np.uint32))
            sizes.append(len(found))
            same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sets.append(short.tobytes())
            rows = self.minima(short).reshape(self.bands, self.rows)
            buckets.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) - 2**63 for band, row in enumerate(rows)] if len(found) else [])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
             pa.array(buckets, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            names=["doc_id", "n_shingles", "same", "bands", "shingles"])


def _confirmed_links(sets: DataFrame, neighbourhoods: DataFrame, similarity: float, block_shingles: int, doc_type: str) -> DataFrame:
    """Links that connect exactly the documents which true links connect."""
    near = sets.select("doc_id", "shingles", F.expr("length(shingles) div 4").alias("size")).join(
        neighbourhoods, F.col("doc_id") == F.col("node")).drop("node")
    blocks = F.ceil(F.sum("size") / block_shingles)
    near = stored(near.join(near.groupBy("neighbourhood").agg(blocks.alias("blocks")), "neighbourhood").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))), "near-copy-blocks")
    schema = f"left {doc_type}, right {doc_type}"

    def search(table: pa.Table) -> pa.Table:
        return _search_groups(table, similarity)

    def searched(groups: DataFrame) -> DataFrame:
        """Small groups share a task; each is searched by itself."""
        packs = int((groups.agg(F.sum("size")).first()[0] or 0) / block_shingles * 4) + 1
        packed = groups.select(F.pmod(F.xxhash64("neighbourhood", "block", "chunk"), F.lit(packs)).alias("pack"),
                               F.xxhash64("neighbourhood", "block", "chunk").alias("searched"), "doc_id", "part", "shingles")
        return stored(packed.groupBy("pack").applyInArrow(search, schema), "near-copy-links")

    # The smallest id of a neighbourhood is the hub of some bucket; it stands in every block.
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    wide = near.where("blocks > 1")
    hubs = wide.where("doc_id = neighbourhood").withColumn("block", every_block)
    links = searched(near.where("blocks = 1 or doc_id != neighbourhood").unionByName(hubs).withColumns(
        {"chunk": F.lit(0), "part": F.lit(None).cast(doc_type)}))
    if wide.isEmpty():
        return links

    parts = connected_components(links)
    placed = wide.join(parts, F.col("doc_id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "doc_id"))
    main = placed.groupBy("neighbourhood", "part").count().groupBy("neighbourhood").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"))
    placed = placed.join(main, "neighbourhood").drop("node", "component")
    chunks = placed.where("part != main").groupBy("neighbourhood").agg(blocks.alias("chunks"))
    placed = stored(placed.join(chunks, "neighbourhood").withColumn(
        "chunk", F.when(F.col("part") != F.col("main"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")))), "near-copy-parts")
    asked = placed.where("chunk is not null").withColumn("block", every_block)
    against = placed.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).where(
        "chunk is null or chunk != asked").drop("chunk").withColumnRenamed("asked", "chunk")
    return links.unionByName(searched(asked.unionByName(against)))


def _search_groups(table: pa.Table, similarity: float) -> pa.Table:
    """The links of each searched group in the table."""
    groups = table.column("searched").to_numpy()
    order = np.argsort(groups, kind="stable")
    borders = np.flatnonzero(np.diff(groups[order])) + 1
    links = [link for rows in np.split(order, borders) if len(rows) > 1 for link in _search(table.take(pa.array(rows)), similarity)]
    kind = table.schema.field("doc_id").type
    return pa.table({"left": pa.array([x[0] for x in links], kind), "right": pa.array([x[1] for x in links], kind)})


def _search(table: pa.Table, similarity: float) -> list[tuple]:
    """Links found from document to document; documents of one ``part`` are connected already."""
    ids = table.column("doc_id").to_pylist()
    parts = table.column("part").to_pylist()
    sets = [np.frombuffer(value, np.uint32) for value in table.column("shingles").to_pylist()]
    sizes = np.array([len(found) for found in sets])
    flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    members: dict = {}
    for at, part in enumerate(parts):
        if part is not None:
            members.setdefault(part, []).append(at)
    marked = np.zeros(len(flat), bool)
    waiting = np.arange(len(ids))
    links: list[tuple] = []
    open_codes, open_starts = codes, starts[:-1]
    while len(waiting):
        reached = [int(waiting[0])]
        if parts[reached[0]] is not None:
            reached = list(members[parts[reached[0]]])
        gone = np.zeros(len(ids), bool)
        gone[reached] = True
        waiting, stale = waiting[~gone[waiting]], True
        while reached and len(waiting):
            if stale:
                open_codes = np.concatenate([codes[starts[at]:starts[at + 1]] for at in waiting])
                open_starts, stale = np.concatenate(([0], np.cumsum(sizes[waiting])[:-1])), False
            at = reached.pop()
            own = codes[starts[at]:starts[at + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[open_codes], open_starts, dtype=np.int64)
            marked[own] = False
            found = waiting[shared >= similarity * (sizes[at] + sizes[waiting] - shared) - 1e-9]
            if not len(found):
                continue
            new: list[int] = []
            gone[:] = False
            for other in found.tolist():
                links.append((ids[at], ids[other]))
                new.extend(members[parts[other]] if parts[other] is not None else [other])
            gone[new] = True
            reached.extend({*new})
            waiting, stale = waiting[~gone[waiting]], True
    return links
