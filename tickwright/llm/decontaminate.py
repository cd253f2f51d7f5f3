"""Find benchmark passages in training documents by winnowing.

Of every run of ``SPAN`` words both sides keep one fingerprint: the least hash
among its ``GRAM``-word runs. Texts that share ``SPAN`` words share that
fingerprint, so a join on fingerprints misses no shared passage. Each joined
pair is then extended to all runs that the two texts have in common.
An item shorter than ``SPAN`` words is one run and its own fingerprint.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.keymap import allowed, broadcast_keys, unpack
from tickwright.llm.tokens import (LOWER, PLAIN, column_of, find_words, hash_grams, hash_words,
                                   mix, text_chunks)
from tickwright.session import materialize
from tickwright.sources.tables import read_table

SPAN, GRAM = 13, 7

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _words(column):
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets, PLAIN)
        yield first, end, hash_words(data, starts, ends), bounds


def _runs(words, bounds, n):
    """Hash of the ``n``-word run at each word, and whether one text holds it whole."""
    runs = hash_grams(words, n)
    last = np.repeat(bounds[1:], np.diff(bounds))[:len(runs)]
    return mix(runs + np.uint64(n)), np.arange(len(runs)) + n <= last


def _least(words, bounds):
    """The fingerprint of each ``SPAN``-word run, and whether one text holds it whole."""
    grams, _ = _runs(words, bounds, GRAM)
    _, whole = _runs(words, bounds, SPAN)
    width = SPAN - GRAM + 1
    least = np.full(len(whole), _NONE)
    for i in range(width):
        np.minimum(least, grams[i:i + len(least)], out=least)
    return least, whole


def _item_prints(batches):
    for batch in batches:
        for first, end, words, bounds in _words(batch.column(1)):
            least, whole = _least(words, bounds)
            spans, runs, prints = [], [], []
            for low, high in zip(bounds[:-1], bounds[1:]):
                span = min(SPAN, high - low)
                spans.append(span)
                if span == SPAN:
                    runs.append(hash_grams(words[low:high], SPAN))
                    prints.append(np.unique(least[low:high][whole[low:high]]))
                elif span:
                    runs.append(hash_grams(words[low:high], span))
                    prints.append(mix(runs[-1] + np.uint64(span)))
                else:
                    runs.append(np.zeros(0, np.uint64))
                    prints.append(runs[-1])
            lists = [column_of(np.concatenate(x).view(np.int64), np.cumsum([0, *map(len, x)]))
                     for x in (runs, prints)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(spans, pa.int32()), *lists],
                ["item_id", "span", "runs", "prints"])


def _document_prints(bits, short_spans):
    def run(batches):
        known = unpack(bits)
        for batch in batches:
            for first, end, words, bounds in _words(batch.column(2)):
                found, at = [], []
                for prints, whole in (_least(words, bounds),
                                      *(_runs(words, bounds, n) for n in short_spans)):
                    hit = np.flatnonzero(whole & allowed(known, prints))
                    found.append(prints[hit])
                    at.append(np.searchsorted(bounds, hit, "right") - 1)
                found, at = np.concatenate(found), np.concatenate(at)
                order = np.lexsort((found, at))
                found, at = found[order], at[order]
                new = np.r_[True, (found[1:] != found[:-1]) | (at[1:] != at[:-1])][:len(found)]
                found, at = found[new], at[new]
                edges = np.searchsorted(at, np.arange(end - first + 1))
                # Only texts with a fingerprint are needed later; the others become null.
                text = batch.column(2).take(pa.array(np.arange(first, end), mask=np.diff(edges) == 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     batch.column(1).slice(first, end - first),
                     batch.column(3).slice(first, end - first), pa.array(np.diff(bounds)),
                     column_of(found.view(np.int64), edges), text],
                    ["row", "doc_id", "text_key", "n_words", "prints", "text"])
    return run


def _extend(batches):
    """Count the words that shared runs cover, and name the items that have any."""
    for batch in batches:
        rows, hits, items = batch.column(0), [], []
        candidates = batch.column(2)
        for _, _, words, bounds in _words(batch.column(1)):
            for low, high in zip(bounds[:-1], bounds[1:]):
                own, runs, named = words[low:high], {}, set()
                covered = np.zeros(len(own) + 1, np.int64)
                for item in candidates[len(hits)].as_py():
                    span = item["span"]
                    if span not in runs:
                        runs[span] = hash_grams(own, span)
                    at = np.flatnonzero(np.isin(runs[span], np.array(item["runs"]).view(np.uint64)))
                    if len(at):
                        named.add(item["item_id"])
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + span, -1)
                hits.append(int((np.cumsum(covered) > 0).sum()))
                items.append(sorted(named))
        yield pa.RecordBatch.from_arrays([rows, pa.array(hits, pa.int64()),
                                          pa.array(items, pa.list_(pa.string()))],
                                         ["row", "n_hit", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each document and the words that they cover.

    A document word is hit when it lies in a run of ``SPAN`` words that an item
    has too, or in a whole shorter item. Returns one row for each input row:
    ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``n_hit``, ``items``
    (their ids as text, sorted) and ``contaminated`` (at least one word and 5 %
    of the words are hit). Null and empty texts have no words and no hits, items
    without words are never found, an item id that occurs twice counts once, and
    a null item id reads as ''. Other columns are not read.
    """
    items = materialize(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit(""))
                                         .alias("item_id"), "text")
                        .mapInArrow(_item_prints, "item_id string, span int, runs array<long>, "
                                                  "prints array<long>").where("span > 0"))
    prints = items.select("item_id", "span", "runs", F.explode("prints").alias("print"))
    spans = [r.span for r in items.where(f"span < {SPAN}").select("span").distinct().collect()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                    F.xxhash64("text").alias("text_key")).mapInArrow(
            _document_prints(broadcast_keys(prints, "print"), spans),
            f"row long, doc_id {kind}, text_key long, n_words long, prints array<long>, text string"))

    met = (read.where("text is not null").select("row", F.explode("prints").alias("print"))
           .join(prints.select("item_id", "span", "print"), "print")
           .select("row", "item_id", "span").distinct())
    # An id may name several texts; each is a candidate of its own.
    candidates = (met.join(items.select("item_id", "span", "runs"), ["item_id", "span"])
                  .groupBy("row").agg(F.collect_list(F.struct("item_id", "span", "runs")).alias("c")))
    hits = (read.where("text is not null").select("row", "text").join(candidates, "row")
            .select("row", "text", "c")
            .mapInArrow(_extend, "row long, n_hit long, items array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return read.select("row", "doc_id", "text_key", "n_words").join(hits, "row", "left").select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated."""
    bad = materialize(find_contamination(docs, benchmark).where("contaminated")
                      .select("text_key").distinct())
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_key"], "left_anti")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document, with a digest of their ids."""
    found = find_contamination(read_table(spark, root, "documents"),
                               read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
