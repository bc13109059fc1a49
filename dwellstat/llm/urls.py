"""Filtering of web addresses by rules and by character language models.

Rules for hosts and paths decide first. Other addresses are read by two
variable-order Markov models, one of accepted and one of rejected addresses: each
character is predicted from the longest context, smoothed with all shorter ones.
The difference of the two log-likelihoods per character rejects an address above
a calibrated threshold.

Nobody has looked at most accepted addresses, so some are rejects that no list
names. A host must not speak for itself: hosts are dealt into folds, and the
model of accepted addresses that judges a host leaves out the host's own fold.

Contexts are counted exactly. Addresses are judged in blocks, and each block gets
only the counts of the contexts that occur in it, so no machine ever holds a whole
model, however many addresses there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import stored, utf8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDERS = 6
#: Rows that are judged together, and characters that are looked up at once.
BLOCK_ROWS, CHUNK_CHARS = 1 << 12, 1 << 17
#: Hosts are dealt into 2 ** FOLD_BITS folds; the fold stands above the context's characters and length in its number.
FOLD_BITS, CONTEXT_BITS = 6, 52
#: Weight of the shorter context against the counts of the longer one.
SMOOTHING = 5.0


class Rule(NamedTuple):
    """Allows or blocks a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        match = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(match, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def judged_urls(pages: DataFrame, rules: list[Rule], rejected_terms: list[str], *, id_column: str = "page_id",
                url_column: str = "url", accepted_loss: float = 0.01) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, ratio``.

    The models learn from the table itself. Rejected examples are addresses whose
    host holds one of ``rejected_terms``; all others are taken for accepted ones.
    ``ratio`` is the log-likelihood difference per character, with the share of
    rejected examples as prior chance, positive for likely rejects. The threshold
    is 0, where an address is as likely a reject as not,
    or lower if fewer than ``accepted_loss`` of the accepted examples lie above 0:
    then it is where that share of them does.

    A null or empty address, or one without ``://``, has an empty host and path
    and is judged by the models as an empty text, which passes. Repeated rows
    get equal results. An empty table gives an empty result.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("decided", rule_of(F.col("host"), F.col("path"), rules))
    suspicious = F.lit(False)
    for term in rejected_terms:
        suspicious = suspicious | F.col("host").contains(term)
    address = F.translate(F.concat("host", "path"), "0123456789", "0" * 10)
    fold = F.pmod(F.xxhash64(F.translate("host", "0123456789", "0" * 10)), F.lit(1 << FOLD_BITS))
    examples = stored(ruled.select(
        F.floor(F.monotonically_increasing_id() / BLOCK_ROWS).alias("block"), "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.col("decided.verdict").alias("decided"), suspicious.alias("rejected"), fold.alias("fold"), address.alias("address")), "addresses")
    seen = stored(examples.select("block", "rejected", "fold", "address").mapInArrow(
        _count, "block long, context long, rejected boolean, seen long"), "contexts")
    in_fold = seen.groupBy("context").agg(*(F.sum(F.when(F.col("rejected") == kind, F.col("seen")).otherwise(0)).alias(name)
                                            for name, kind in (("in_accepted", False), ("in_rejected", True)))).withColumn(
        "plain", F.col("context").bitwiseAND((1 << CONTEXT_BITS) - 1))
    in_all = in_fold.groupBy("plain").agg(F.sum("in_accepted").alias("all_accepted"), F.sum("in_rejected").alias("all_rejected"))
    counts = in_fold.join(in_all, "plain").select(
        "context", (F.col("all_accepted") - F.col("in_accepted")).alias("in_accepted"), F.col("all_rejected").alias("in_rejected"))
    known = seen.select("block", "context").join(counts, "context")
    page_type = pages.schema[id_column].dataType.simpleString()
    compared = stored(examples.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _compare, f"page_id {page_type}, host string, path string, rule string, decided string, rejected boolean, ratio double"), "ratios")
    rejects, examined = examples.agg(F.count_if("rejected"), F.count("*")).first()
    prior = math.log((rejects + 1) / (examined - rejects + 1))
    compared = compared.withColumn("ratio", F.col("ratio") + prior / (F.octet_length(F.concat("host", "path")) + 1))
    limit = compared.where("not rejected").agg(F.percentile_approx("ratio", 1 - accepted_loss, 10_000)).first()[0]
    by_model = F.when((F.col("ratio") > min(limit or 0.0, 0.0)) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    return compared.select("page_id", "host", "path", "rule", F.coalesce("decided", by_model).alias("verdict"), "ratio")


def _contexts(addresses: list[bytes], folds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each character's contexts of 0 to ORDERS - 1 characters, without and with the character itself.

    A context is a number that holds its characters and its length, so different
    ones never share a count; the fold of the address is part of it too. Each
    address ends with a character of its own.
    """
    text = np.frombuffer(b"".join(b"\x02" * ORDERS + address + b"\x03" for address in addresses), np.uint8).astype(np.int64)
    ends = np.cumsum([len(address) + 1 + ORDERS for address in addresses])
    starts = np.concatenate(([0], ends[:-1]))
    inside = np.ones(len(text), bool)
    inside[(starts[:, None] + np.arange(ORDERS)).ravel()] = False
    here = np.flatnonzero(inside)
    without, with_current, before = np.empty((ORDERS, len(here)), np.int64), np.empty((ORDERS, len(here)), np.int64), np.zeros(len(here), np.int64)
    fold = np.repeat(np.array(folds, np.int64), [len(address) + 1 for address in addresses]) << CONTEXT_BITS
    for order in range(ORDERS):
        if order:
            before |= text[here - order] << (8 * order)
        without[order] = before | (2 * order << 48) | fold
        with_current[order] = before | text[here] | (2 * order + 1 << 48) | fold
    return without, with_current


def _chunks(addresses: list[tuple[bytes, int]]) -> Iterator[tuple[list[bytes], list[int]]]:
    """The addresses and their folds in order, in lists of about CHUNK_CHARS characters."""
    chunk, size = [], 0
    for address in addresses:
        chunk.append(address)
        size += len(address[0]) + 1
        if size >= CHUNK_CHARS:
            yield tuple(map(list, zip(*chunk)))
            chunk, size = [], 0
    if chunk:
        yield tuple(map(list, zip(*chunk)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context occurs in the accepted and rejected examples of a block; a context may get several rows."""
    for batch in batches:
        groups = defaultdict(list)
        for block, rejected, *address in zip(*(batch.column(name).to_pylist() for name in ("block", "rejected")),
                                             utf8(batch.column("address")), batch.column("fold").to_pylist(), strict=True):
            groups[block, rejected].append(address)
        for (block, rejected), addresses in groups.items():
            for chunk in _chunks(addresses):
                contexts, seen = np.unique(np.concatenate(_contexts(*chunk)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seen), block)), pa.array(contexts), pa.array(np.full(len(seen), rejected)), pa.array(seen)],
                    names=["block", "context", "rejected", "seen"])


def _compare(examples: pa.Table, known: pa.Table) -> pa.Table:
    """The examples of a block with their ratios; ``known`` has the counts of all contexts in them."""
    contexts, first = np.unique(known.column("context").to_numpy(), return_index=True)
    models = [known.column(name).to_numpy()[first] for name in ("in_accepted", "in_rejected")]
    addresses = zip(utf8(examples.column("address")), examples.column("fold").to_pylist(), strict=True)
    ratios = [log_ratios(*chunk, contexts, models) for chunk in _chunks(addresses)]
    kept = examples.select(["page_id", "host", "path", "rule", "decided", "rejected"])
    return kept.append_column("ratio", pa.array(np.concatenate(ratios), pa.float64()))


def log_ratios(addresses: list[bytes], folds: list[int], contexts: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Log-likelihood per character under the model of rejected addresses less that of accepted ones.

    ``contexts`` is sorted and has every context of the addresses; ``models`` are
    their counts in accepted examples of other folds and in all rejected ones.
    """
    without, with_current = (np.searchsorted(contexts, keys) for keys in _contexts(addresses, folds))
    lengths = np.array([len(address) + 1 for address in addresses])
    found = []
    for counts in models:
        likely = np.full(without.shape[1], 1 / 256)
        for order in range(ORDERS):
            likely = (counts[with_current[order]] + SMOOTHING * likely) / (counts[without[order]] + SMOOTHING)
        found.append(np.add.reduceat(np.log(np.clip(likely, 1e-12, 1)), np.cumsum(lengths) - lengths) / lengths)
    return np.where(lengths > 1, found[1] - found[0], 0.0)
