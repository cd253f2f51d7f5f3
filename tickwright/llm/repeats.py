"""Remove long byte strings that occur more than once in a corpus.

A string counts when it has ``SPAN`` bytes or more. The search has two parts:

1. Every window of ``SPAN`` bytes names an anchor, the place of the least hash
   of ``GRAM`` bytes inside it. Equal windows name equal anchors, so a fragment
   of text goes only where the same anchor occurs again. Equal fragments are
   counted and travel once.
2. The suffixes of the fragments that meet are sorted by one symbol after the
   other, as in a Burrows-Wheeler transform. A symbol is ``SYMBOL`` bytes, so few
   refinements reach ``SPAN`` bytes. Suffixes that still share a block then have
   that common prefix.

Where very many different fragments meet at one anchor, their windows are counted
by hash instead, so no task holds all fragments of an anchor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwright.llm.keymap import allowed, broadcast_keys, unpack
from tickwright.llm.tokens import BYTE_CODES, mix, power_tables, text_chunks
from tickwright.session import materialize
from tickwright.sources.tables import read_table

SPAN, GRAM, SYMBOL = 400, 160, 200
DEPTH = SPAN // SYMBOL
PIECE = 1 << 18
# Bytes of fragments for one task, about, and of those that it merges at a time. A merge
# needs some fifty times as much memory.
TASK_BYTES, LOT_BYTES = 4 << 20, 1 << 20
# Different fragments of one anchor that a task may merge: about a quarter of its bytes.
MOST_KINDS = TASK_BYTES // (4 * (SPAN + GRAM))
_PLACE = np.uint64((1 << 21) - 1)


class _Hashes:
    """Hashes of any substring of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` following values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray):
    """Runs of window starts with one anchor: first start, end, anchor key, fragment hash."""
    found = []
    for at in range(0, max(len(data) - SPAN + 1, 0), PIECE):
        piece = data[at:at + PIECE + SPAN - 1]
        hashes = _Hashes(piece)
        places = np.arange(len(piece) - GRAM + 1)
        grams = hashes.of(places, places + GRAM)
        least = _least((grams & ~_PLACE) | places.astype(np.uint64), SPAN - GRAM + 1) & _PLACE
        anchor = least.astype(np.int64)
        starts = np.arange(len(anchor)) + at
        whole = starts + SPAN <= offsets[np.searchsorted(offsets, starts, "right")
                                         .clip(max=len(offsets) - 1)]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new & whole)
        cut = np.flatnonzero(np.r_[new | ~whole, True])
        end = cut[np.searchsorted(cut, first, "right")]
        found.append((first + at, end + at, grams[anchor[first]],
                      hashes.of(first, end + SPAN - 1) ^ mix((end - first).astype(np.uint64))))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _count_anchors(batches):
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0), PIECE):
            keys, n = np.unique(anchors(data, offsets)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _fragments(repeated):
    """Fragments at repeated anchors; each task sends the bytes of equal ones once."""
    def run(batches):
        known, sent = unpack(repeated), set()
        for batch in batches:
            row_keys = batch.column(1).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_chunks(batch.column(0), PIECE):
                first, end, keys, prints = anchors(data, offsets)
                keep = allowed(known, keys)
                first, end, keys, prints = first[keep], end[keep], keys[keep], prints[keep]
                text = np.searchsorted(offsets, first, "right") - 1
                bodies = []
                for a, b, name in zip(first.tolist(), end.tolist(), prints.tolist()):
                    bodies.append(None if name in sent else data[a:b + SPAN - 1].tobytes())
                    sent.add(name)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row_keys[row + text]), pa.array(first - offsets[text]),
                    pa.array((end - first).astype(np.int32)), pa.array(keys.view(np.int64)),
                    pa.array(prints.view(np.int64)), pa.array(bodies, pa.binary())],
                    ["text_key", "at", "starts", "key", "print", "body"])
    return run


class Suffixes:
    """Suffixes of several strings, of which every ``SYMBOL``-th byte starts a symbol.

    Ids below ``n`` are places in the joined strings. Above them lie the empty
    suffixes, one for each chain of symbols, from which every order starts.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        end = np.repeat(np.cumsum(sizes), sizes)
        place = np.arange(len(data))
        self.n = len(data)
        stop = np.minimum(place + SYMBOL, end)
        # Symbols as small numbers in the order of their hashes.
        names = _Hashes(data).of(place, stop) ^ (stop - place).astype(np.uint64)
        rank = np.argsort(names)
        ordered = names[rank]
        self.symbol = np.empty(len(data), np.int64)
        self.symbol[rank] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])[:len(data)]
        last = np.flatnonzero(place + SYMBOL >= end)
        self.empty = self.n + np.arange(len(last))
        self.before = np.r_[np.where(place - SYMBOL >= begin, place - SYMBOL, -1), last]
        self.after = place + SYMBOL
        self.after[last] = self.empty
        self.block = np.zeros(self.n + len(last), np.int64)

    def refine(self, order: np.ndarray) -> np.ndarray:
        """Put one more symbol in front of every suffix of ``order``.

        The symbols before the suffixes, taken in order, are the transform; a
        stable sort of them orders the longer suffixes. Blocks hold suffixes
        whose symbols so far are equal.
        """
        longer = self.before[order]
        longer = longer[longer >= 0]
        # Sorting symbol and place as one number is a stable sort of the symbols.
        both = (self.symbol[longer] << 32) | np.arange(len(longer))
        both.sort()
        longer, symbols = longer[both & 0xFFFFFFFF], both >> 32
        rest = self.block[self.after[longer]]
        split = np.ones(len(longer), np.int64)
        split[1:] = (symbols[1:] != symbols[:-1]) | (rest[1:] != rest[:-1])
        self.block[longer] = np.cumsum(split)
        return longer


def merge_shards(shards: list[list[bytes]]) -> np.ndarray:
    """A number for each byte of all shards; equal ones start equal ``SPAN``-byte strings."""
    def sort(own: Suffixes, order):
        for _ in range(DEPTH):
            order = np.r_[own.empty, own.refine(order)]
        return order[len(own.empty):]

    orders, base = [], 0
    for shard in shards if len(shards) > 1 else []:
        own = Suffixes(shard)
        orders.append(sort(own, own.empty if own.n == 0 else np.r_[own.empty, np.arange(own.n)]) + base)
        base += own.n
    all_of = Suffixes([s for shard in shards for s in shard])
    start = np.concatenate(orders) if orders else np.arange(all_of.n)
    sort(all_of, np.r_[all_of.empty, start])
    return all_of.block[:all_of.n]


def _lots(batches):
    """Rows sorted by anchor, cut between anchors into lots of about ``LOT_BYTES``."""
    lot, held, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        sizes = np.r_[0, np.cumsum(pc.binary_length(batch.column(4)).to_numpy())]
        begin = 0
        for new in np.flatnonzero(np.r_[keys[0] != last, keys[1:] != keys[:-1]]).tolist():
            if held + sizes[new] - sizes[begin] >= LOT_BYTES:
                yield [*lot, batch.slice(begin, new - begin)]
                lot, held, begin = [], 0, new
        lot.append(batch.slice(begin))
        held, last = held + sizes[-1] - sizes[begin], keys[-1]
    if lot:
        yield lot


def _merge(batches):
    """Which starts of each fragment begin a string that occurs elsewhere too."""
    for lot in _lots(batches):
        yield _merge_lot([batch for batch in lot if len(batch)])


def _merge_lot(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    shards = [batch.column(4).to_pylist() for batch in batches]
    table = pa.Table.from_batches(batches).select(["key", "print", "starts", "n"]).combine_chunks()
    starts, times = table["starts"].to_numpy(), table["n"].to_numpy()
    sizes = np.array([len(s) for shard in shards for s in shard])
    begin = np.cumsum(sizes) - sizes
    block = merge_shards(shards)
    of = np.repeat(np.arange(len(sizes)), starts)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    block = block[begin[of] + inner]
    again = np.bincount(block, weights=times[of])[block] > 1
    # Runs of repeated starts within a fragment.
    new = again.copy()
    new[1:] &= ~again[:-1] | (of[1:] != of[:-1])
    stop = again.copy()
    stop[:-1] &= ~again[1:] | (of[1:] != of[:-1])
    first, last = np.flatnonzero(new), np.flatnonzero(stop)
    pick = pa.array(of[first])
    return pa.RecordBatch.from_arrays(
        [table["key"].combine_chunks().take(pick), table["print"].combine_chunks().take(pick),
         pa.array(inner[first]), pa.array(inner[last] + SPAN)], ["key", "print", "low", "high"])


def _windows(batches):
    """The hash of each window of the fragments."""
    for whole in batches:
        for low in range(0, len(whole), 512):
            batch = whole.slice(low, 512)
            bodies = batch.column(4).to_pylist()
            starts = batch.column(2).to_numpy().astype(np.int64)
            sizes = np.array([len(b) for b in bodies])
            of = np.repeat(np.arange(len(bodies)), starts)
            inner = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
            at = (np.cumsum(sizes) - sizes)[of] + inner
            hashes = _Hashes(np.frombuffer(b"".join(bodies), np.uint8)).of(at, at + SPAN)
            pick = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pick), batch.column(1).take(pick), batch.column(3).take(pick),
                 pa.array(inner), pa.array(hashes.view(np.int64))],
                ["key", "print", "n", "start", "window"])


def _count_windows(fragments: DataFrame) -> DataFrame:
    """What ``_merge`` finds, for anchors of any number of fragments."""
    windows = materialize(fragments.mapInArrow(
        _windows, "key long, print long, n long, start long, window long"))
    again = windows.groupBy("key", "window").agg(F.sum("n").alias("n")).where("n > 1")
    # Starts that follow each other have one difference to their rank.
    rank = F.row_number().over(Window.partitionBy("key", "print").orderBy("start"))
    return (windows.join(again, ["key", "window"], "left_semi")
            .select("key", "print", "start", (F.col("start") - rank).alias("run"))
            .groupBy("key", "print", "run")
            .agg(F.min("start").alias("low"), (F.max("start") + SPAN).alias("high"))
            .select("key", "print", "low", "high"))


def _cut(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, at, runs = (text or "").encode(), [], 0, 0
            for span in sorted(spans or [], key=lambda s: (s["low"], s["high"])):
                if span["low"] > at or not runs:
                    runs += 1
                    kept.append(data[at:span["low"]])
                at = max(at, span["high"])
            kept.append(data[at:])
            out.append((len(data), runs, b"".join(kept)))
        size, runs, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a repeated ``SPAN``-byte string covers.

    Texts are UTF-8 bytes; matches lie within one document, and copies in the
    same document count. What is cut is judged on the input, so all places of a
    repeated string go. Returns one row for each input row: ``doc_id``,
    ``n_bytes``, ``n_spans`` (runs that were cut) and ``kept`` (the remaining
    bytes, which may end inside a character). A null text is empty. Repeated
    rows repeat each other's strings. Other columns are not read.
    """
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_key"))
    repeated = (texts.select("text").mapInArrow(_count_anchors, "key long, n long").groupBy("key")
                .agg(F.sum("n").alias("n")).where("n > 1"))
    fragments = materialize(texts.mapInArrow(
        _fragments(broadcast_keys(repeated, "key")),
        "text_key long, at long, starts int, key long, print long, body binary"))
    counted = materialize(fragments.groupBy("key", "print").agg(
        F.first("starts").alias("starts"), F.count("*").alias("n")))
    keys = counted.groupBy("key").agg(F.count("*").alias("kinds"))
    # Where all fragments of an anchor are equal, all of it is repeated.
    alike = (counted.where("n > 1").join(keys.where("kinds = 1"), "key", "left_semi")
             .select("key", "print", F.lit(0).cast("long").alias("low"),
                     (F.col("starts") - 1 + SPAN).cast("long").alias("high")))
    mixed = materialize(counted.join(keys.where("kinds > 1"), "key"))
    tasks = mixed.count() * (SPAN + GRAM) // TASK_BYTES + 1
    bodies = fragments.where("body is not null").select("key", "print", "body")
    fragment = ["key", "print", "starts", "n", "body"]
    differing = materialize(bodies.join(mixed, ["key", "print"]).dropDuplicates(["key", "print"])
                            .select(*fragment, "kinds"))
    merged = (differing.where(F.col("kinds") <= MOST_KINDS).select(*fragment).repartition(tasks, "key")
              .sortWithinPartitions("key").mapInArrow(_merge, "key long, print long, low long, high long"))
    crowded = differing.where(F.col("kinds") > MOST_KINDS).select(*fragment)
    if not crowded.isEmpty():
        merged = merged.union(_count_windows(crowded))
    spans = materialize(merged.union(alike))
    of_text = (fragments.select("text_key", "at", "key", "print").join(spans, ["key", "print"])
               .groupBy("text_key").agg(F.collect_set(F.struct(
                   (F.col("at") + F.col("low")).alias("low"),
                   (F.col("at") + F.col("high")).alias("high"))).alias("spans")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .join(materialize(of_text), "text_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_spans long, kept binary"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is cut from every document, with a digest of the rest."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
