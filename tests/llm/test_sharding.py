import random
import zlib
from collections import Counter, defaultdict

from tickwright.llm.sharding import ring_shards


def rows_of(rng, n, copies):
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(n)] + ["the same text " * 9] * copies
    return list(enumerate(texts + [None, "", None]))


def test_shards_are_even_and_slots_gapless(documents):
    rows = rows_of(random.Random(6), 3000, 40)
    got = ring_shards(documents(rows), 8).collect()
    assert sorted(r.doc_id for r in got) == [d for d, _ in rows]
    text = dict(rows)
    loads, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        own = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(own) + 16, zlib.crc32(own))
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[own].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert len(loads) == 8 and max(loads.values()) < 1.02 * min(loads.values())


def test_a_group_larger_than_a_shard_is_dealt_out(documents):
    got = ring_shards(documents(rows_of(random.Random(7), 500, 4000)), 8)
    loads = [r[1] for r in got.groupBy("shard").sum("size").collect()]
    assert len(loads) == 8 and max(loads) < 1.05 * min(loads)


def test_more_shards_move_few_rows(documents):
    docs = documents(rows_of(random.Random(8), 3000, 1))
    before = {r.doc_id: r.shard for r in ring_shards(docs, 10).collect()}
    after = {r.doc_id: r.shard for r in ring_shards(docs, 11).collect()}
    assert sum(before[d] != after[d] for d in before) < 0.5 * len(before)


def test_empty_table(documents):
    assert ring_shards(documents([(1, "a")]).where("false")).count() == 0
