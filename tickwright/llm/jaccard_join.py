"""Similarity join of documents on word n-grams, exact at any threshold.

Two documents link when ``100 * shared n-grams >= percent * all n-grams`` of
the two. Documents with equal n-gram sets form one class, and only classes are
compared. The join is a rare-first prefix filter:

1. n-grams take one global order: those of many classes last, the rest by
   hash. Two classes that link share an n-gram in their short prefixes.
2. Classes meet in the list of each prefix n-gram. A pair stays a candidate
   only if lengths, positions in the order and bit sketches (which bound how
   far the sets differ) allow the threshold.
3. Each candidate pair is verified once on the whole texts.

A list of many classes is dealt out in blocks. From such lists the closest
pairs are verified first; after that only pairs that are not yet connected
remain to be tested, so a large group of near copies does not cost all its
pairs. No pair that could join two components is skipped.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.graph import connected
from tickwright.llm.keymap import allowed, broadcast_keys, unpack
from tickwright.llm.tokens import (LOWER, SPACED, find_words, hash_grams, hash_words, text_chunks)
from tickwright.session import materialize
from tickwright.sources.tables import read_table

# Bits in the sketch of a set. List members carry it folded to a part of that.
SKETCH_BITS = 2048
FOLDED_BITS = 256
SHORT_LIST = 64
BLOCK = 2048
# At most this many n-grams are held as frequent ones (8 bytes each).
FREQUENT_LIMIT = 1 << 19

_MEMBER = "gram long, class binary, n int, at int, sketch binary"


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``k``-word runs.

    A text of fewer words gives one hash for its whole sequence, a text
    without words none.
    """
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets, SPACED)
        words = hash_words(data, starts, ends)
        grams = hash_grams(words, k)
        for i in range(end - first):
            low, high = bounds[i], bounds[i + 1]
            if high - low >= k:
                yield np.unique(grams[low:high - k + 1])
            elif high > low:
                yield hash_grams(words[low:high], high - low) ^ np.uint64(high - low)
            else:
                yield np.zeros(0, np.uint64)


def _digest(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _sketch(grams: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether it holds an odd number of n-grams.

    Two sketches differ in no more bits than their sets do in n-grams.
    """
    shift = np.uint64(64 - (SKETCH_BITS.bit_length() - 1))
    odd = np.bincount((grams >> shift).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8))


def _folded(sketch: np.ndarray) -> bytes:
    return np.bitwise_xor.reduce(sketch.reshape(-1, FOLDED_BITS // 8)).tobytes()


def _bits(sketches: pa.Array) -> np.ndarray:
    """Sketches of one width as rows of whole words."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(1, dtype=np.int64)


def _least_shared(both, percent: int):
    """How many n-grams two sets of ``both`` in total must share to link."""
    return -(-percent * both // (100 + percent))


def _prefix(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _first_of_class(batches, k):
    """Each set once a task, however many copies the task reads."""
    seen = set()
    for batch in batches:
        for grams in shingle_sets(batch.column(0), k):
            d = _digest(grams)
            if d is not None and d not in seen:
                seen.add(d)
                yield d, grams


def _describe(k):
    def run(batches):
        for batch in batches:
            sets = [(len(g), _digest(g), _sketch(g).tobytes() if len(g) else None)
                    for g in shingle_sets(batch.column(1), k)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([x[0] for x in sets], pa.int64()),
                 pa.array([x[1] for x in sets], pa.binary()),
                 pa.array([x[2] for x in sets], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "class", "sketch"])
    return run


def _low_grams(k, percent):
    """The n-grams that may stand in a prefix: the lowest hashes, twice the prefix."""
    def run(batches):
        held, size = [], 0
        for _, grams in _first_of_class(batches, k):
            held.append(grams[:2 * _prefix(len(grams), percent)])
            size += len(held[-1])
            if size > 1 << 20:
                yield _counted(held)
                held, size = [], 0
        if held:
            yield _counted(held)

    def _counted(held):
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)],
                                          ["gram", "n"])
    return run


def _prefixes(k, percent, frequent):
    def run(batches):
        common = frequent.value.view(np.uint64)  # by rising frequency
        by_hash = np.argsort(common)
        ordered = common[by_hash]
        rows, size = [], 0
        for d, grams in _first_of_class(batches, k):
            want = _prefix(len(grams), percent)
            if len(ordered):
                at = np.minimum(np.searchsorted(ordered, grams), len(ordered) - 1)
                known = ordered[at] == grams
                lead = grams[~known][:want]
                if len(lead) < want:
                    late = np.sort(by_hash[at[known]])
                    lead = np.concatenate([lead, common[late][:want - len(lead)]])
            else:
                lead = grams[:want]
            rows.append((lead, d, len(grams), _folded(_sketch(grams))))
            size += want
            if size > 1 << 17:
                yield _posts(rows)
                rows, size = [], 0
        if rows:
            yield _posts(rows)

    def _posts(rows):
        each = np.array([len(r[0]) for r in rows])
        take = pa.array(np.repeat(np.arange(len(rows)), each))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
            pa.array([r[1] for r in rows], pa.binary()).take(take),
            pa.array([r[2] for r in rows], pa.int32()).take(take),
            pa.array(np.concatenate([np.arange(e, dtype=np.int32) for e in each])),
            pa.array([r[3] for r in rows], pa.binary()).take(take)],
            ["gram", "class", "n", "at", "sketch"])
    return run


class _Lists:
    """Columns of list members, and the filters on pairs of them."""

    def __init__(self, table: pa.Table, percent: int):
        self.percent = percent
        self.ids = table["class"].combine_chunks()
        self.n = table["n"].to_numpy().astype(np.int64)
        self.at = table["at"].to_numpy().astype(np.int64)
        self.bits = _bits(table["sketch"])

    def distance(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How far two sets differ at least, or -1 where another list has the pair or none.

        A pair that links is found in the list of the first n-gram that the two
        share, so all that they share stands from there on.
        """
        both = self.n[i] + self.n[j]
        need = _least_shared(both, self.percent)
        most = np.minimum(self.n[i] - self.at[i], self.n[j] - self.at[j])
        out = np.full(len(i), -1)
        may = np.flatnonzero(most >= need)
        for low in range(0, len(may), 1 << 14):
            x = may[low:low + (1 << 14)]
            apart = _apart(self.bits[i[x]], self.bits[j[x]])
            out[x] = np.where(apart <= both[x] - 2 * need[x], apart, -1)
        return out

    def pairs(self, i, j) -> dict:
        return {"a": self.ids.take(pa.array(i)), "b": self.ids.take(pa.array(j))}


def _whole_groups(batches, keys, also=None):
    """Join batches of sorted rows so that no group is cut.

    ``also(table)`` may take away a group that is still open.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not len(held):
            continue
        same = np.ones(len(held), bool)
        for key in keys:
            column = held[key].to_numpy()
            same &= column == column[-1]
        start = len(held) - int(np.argmin(same[::-1])) if not same.all() else 0
        if start:
            yield held.slice(0, start)
            held = held.slice(start)
        if also is not None:
            held = also(held)
    if held is not None and len(held):
        yield held


def _short_lists(percent):
    """Candidate pairs of short lists; the members of long lists as they are."""
    schema = pa.schema([("gram", pa.int64()), ("class", pa.binary()), ("n", pa.int32()),
                        ("at", pa.int32()), ("sketch", pa.binary()), ("a", pa.binary()),
                        ("b", pa.binary())])

    def out(**columns):
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type)
             for f in schema], schema=schema)

    def run(batches):
        long_gram, passed = None, []

        def members(table):
            table = table.combine_chunks()
            return out(**{c: table[c].combine_chunks() for c in ("gram", "class", "n", "at", "sketch")})

        def pass_on(table):
            nonlocal long_gram
            gram = table["gram"][0].as_py()
            if gram == long_gram or len(table) > 4096:
                long_gram = gram
                passed.append(members(table))
                return table.slice(0, 0)
            return table

        for table in _whole_groups(batches, ["gram"], pass_on):
            yield from passed
            passed.clear()
            gram = table["gram"].to_numpy()
            ids = table["class"].combine_chunks()
            again = np.zeros(len(table), bool)
            again[1:] = (gram[1:] == gram[:-1]) & pc.equal(ids[1:], ids[:-1]).to_numpy(False)
            table = table.filter(pa.array(~again))
            gram = gram[~again]
            edge = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
            size = np.diff(np.r_[edge, len(gram)])
            each = np.repeat(size, size)
            extended = (each > SHORT_LIST) | (gram == long_gram if long_gram is not None else False)
            if extended.any():
                yield members(table.filter(pa.array(extended)))
            keep = (each > 1) & ~extended
            if not keep.any():
                continue
            table, gram = table.filter(pa.array(keep)), gram[keep]
            lists = _Lists(table, percent)
            for step in range(1, SHORT_LIST):
                i = np.flatnonzero(gram[step:] == gram[:-step])
                if not len(i):
                    break
                i = i[lists.distance(i, i + step) >= 0]
                if len(i):
                    yield out(**lists.pairs(i, i + step))
        yield from passed
    return run


def _long_lists(percent, closest):
    """Pairs in blocks of long lists that are in different components.

    ``closest``: only so many for each member, those that differ least. Members of
    both blocks choose, so every member that has any candidate is in some pair.
    """
    def run(batches):
        for table in _whole_groups(batches, ["gram", "low", "high"]):
            key = [table[c].to_numpy() for c in ("gram", "low", "high")]
            edge = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in key], axis=0)])
            lists = _Lists(table, percent)
            _, label = np.unique(np.array([x.hex() for x in table["label"].to_pylist()]),
                                 return_inverse=True)
            slot, low, high = table["slot"].to_numpy(), key[1], key[2]
            for start, end in zip(edge, np.r_[edge[1:], len(table)]):
                own, other = np.arange(start, end), np.arange(start, end)
                if low[start] != high[start]:
                    own = own[slot[start:end] == low[start]]
                    other = other[slot[start:end] == high[start]]
                sides = [(i, other) for i in own]
                if closest and low[start] != high[start]:
                    sides += [(i, own) for i in other]
                found = []
                for i, others in sides:
                    j = others[label[others] != label[i]]
                    if low[start] == high[start] and not closest:
                        j = j[j > i]
                    apart = lists.distance(np.full(len(j), i), j)
                    j, apart = j[apart >= 0], apart[apart >= 0]
                    if closest and len(j) > closest:
                        j = j[np.argsort(apart, kind="stable")[:closest]]
                    found.append((np.full(len(j), i), j))
                if found:
                    i, j = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_pydict(lists.pairs(i, j))
    return run


def _packed_texts(keys):
    """The texts whose key may be wanted, compressed for the joins ahead."""
    def run(batches):
        known = unpack(keys)
        for batch in batches:
            batch = batch.filter(pa.array(allowed(known, batch.column(1).to_numpy())))
            packed = [zlib.compress(t.encode(), 1) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                ["id", "key", "text"])
    return run


def _verify(k, percent):
    def run(batches):
        def grams(packed):
            return next(shingle_sets(pa.array([zlib.decompress(packed.as_py()).decode()]), k))

        for batch in batches:
            if not len(batch):
                continue
            both = batch.column(4).to_numpy() + batch.column(5).to_numpy()
            most = both - 2 * _least_shared(both, percent)
            keep = _apart(_bits(batch.column(6)), _bits(batch.column(7))) <= most
            for i in np.flatnonzero(keep):
                a, b = grams(batch.column(2)[i]), grams(batch.column(3)[i])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _block_pairs(members: DataFrame, percent: int, closest: int) -> DataFrame:
    """Deal long lists out by pairs of blocks and find candidate pairs in each."""
    blocks = members.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "gram")
             .withColumn("slot", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("gram", "class", "n", "at", "sketch", "label", "slot",
                     F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high")))
    return (dealt.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high")
            .mapInArrow(_long_lists(percent, closest), "a binary, b binary"))


def jaccard_join(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose ``k``-word shingle sets are at least ``percent`` % alike.

    Reads ``doc_id`` and ``text``; other columns may have any name and are not
    read. Returns one row for each input row: ``doc_id``, ``text_key`` (hash of
    the text), ``n_shingles`` (size of its set), ``class`` (equal for equal sets),
    ``component`` (equal for all documents connected by links) and
    ``component_id`` (least ``doc_id`` among those, itself included). The class
    and component of a text without words are null.

    A text of fewer than ``k`` words has its whole sequence as its only
    shingle. A null text or one without words has an empty set and links with
    nothing, so its component is its own ``doc_id``. Repeated rows stay and
    share a component. A null ``doc_id`` never names a component that has
    another. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(_describe(k), f"doc_id {kind}, text_key long, n_shingles long, class binary, "
                                 "sketch binary"))
    low = materialize(texts.mapInArrow(_low_grams(k, percent), "gram long, n long")
                      .groupBy("gram").agg(F.sum("n").alias("n")).where("n >= 16"))
    # The lowest frequency from which on all n-grams fit the limit, by steps of a fourth root of 2.
    step = F.floor(4 * F.log2("n"))
    held, least = 0, None
    for row in low.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > FREQUENT_LIMIT:
            break
        least = row["step"]
    frequent = low.where(step >= F.lit(least)).orderBy("n", "gram").select("gram").toArrow()
    shared = spark.sparkContext.broadcast(frequent["gram"].to_numpy().astype(np.int64))

    posts = texts.mapInArrow(_prefixes(k, percent, shared), _MEMBER)
    met = materialize(posts.repartition("gram").sortWithinPartitions("gram", "class")
                      .mapInArrow(_short_lists(percent), _MEMBER + ", a binary, b binary"))
    # Members of long lists get their whole sketch back.
    long = met.where("class is not null").select("gram", "class", "n", "at").distinct()
    whole = described.join(long.select("class").distinct(), "class", "left_semi").select(
        "class", "sketch").dropDuplicates(["class"])
    members = materialize(long.join(whole, "class"))
    close = _block_pairs(members.withColumn("label", F.col("class")), percent, 2)
    once = lambda pairs: pairs.select(F.least("a", "b").alias("a"),
                                      F.greatest("a", "b").alias("b")).distinct()
    pairs = materialize(once(met.where("a is not null").select("a", "b").union(close)))

    # The texts of all classes that have any candidate, so also of those in later pairs.
    nodes = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    chosen = (described.join(nodes, "class").groupBy("class")
              .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "sketch")).alias("row"))
              .select("class", "row.*"))
    chosen = materialize(chosen)
    sets = materialize(
        docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"), "text")
        .mapInArrow(_packed_texts(broadcast_keys(chosen, "text_key")),
                    f"id {kind}, key long, text binary")
        .join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
        .select("class", "text", "n_shingles", "sketch").dropDuplicates(["class"]))

    def verified(candidates: DataFrame) -> DataFrame:
        side = lambda key, text, n, sketch: sets.toDF(key, text, n, sketch)
        return (candidates.join(side("a", "x", "n_x", "sketch_x"), "a")
                .join(side("b", "y", "n_y", "sketch_y"), "b")
                .select("a", "b", "x", "y", "n_x", "n_y", "sketch_x", "sketch_y")
                .mapInArrow(_verify(k, percent), "a binary, b binary"))

    links = materialize(verified(pairs))
    labels = connected(links)
    if not members.isEmpty():
        labelled = (members.join(labels, members["class"] == labels["node"], "left")
                    .withColumn("label", F.coalesce("label", "class")).drop("node"))
        rest = once(_block_pairs(labelled, percent, 0))
        late = materialize(verified(rest.join(pairs, ["a", "b"], "left_anti")))
        if not late.isEmpty():
            labels = connected(links.union(late))

    # The least doc_id of each class, then of each component.
    least_id = described.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("least_id"))
    named = least_id.join(labels, least_id["class"] == labels["node"], "left").select(
        "class", "least_id", F.coalesce("label", "class").alias("component"))
    component = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = named.join(component, "component").select("class", "component", "component_id")
    return (described.join(of_class, "class", "left")
            .select("doc_id", "text_key", "n_shingles", "class", "component",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component: that of the least ``doc_id``, whole.

    Documents without words stay, but for repeated rows. All columns stay, whatever
    their names.
    """
    first = (jaccard_join(docs, k, percent)
             .groupBy(F.coalesce("component", F.concat_ws("/", "doc_id", "text_key").cast("binary")))
             .agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
             .select(F.xxhash64("row.doc_id").alias("_id"), F.col("row.text_key").alias("_text")))
    # Two hashes, never null, stand for a row: the texts are shuffled once for both steps.
    key = ["_id", "_text"]
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("_id"),
                        F.xxhash64("text").alias("_text"))
    return keyed.dropDuplicates(key).join(first, key, "left_semi").select("row.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose 3-word shingles are at least 90 % alike."""
    return jaccard_join(read_table(spark, root, "documents"), k=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
