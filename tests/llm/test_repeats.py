import random
from collections import Counter

import pyarrow as pa

from tickwright.llm import repeats
from tickwright.llm.repeats import SPAN, merge_shards, remove_repeats


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if seen[d[i:i + SPAN]] > 1:
                gone[i:i + SPAN] = b"\1" * SPAN
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def made_up(seed):
    """Invented texts with copies, shared passages of many lengths and periodic runs."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("ab é", k=n))
    passages = [text(n) for n in (150, 330, 390, 500, 900)]
    texts = [text(rng.randint(0, 900)) for _ in range(30)]
    for _ in range(60):
        p = rng.choice(passages)
        texts.append(text(rng.randint(0, 300)) + p[rng.randint(0, 40):] + text(rng.randint(0, 300)))
    return texts + [texts[3] * 2, texts[40], "z" * 399, "y" * 401, "xyz" * 300, "xyz" * 140, None, ""]


def test_matches_brute_force(documents, monkeypatch):
    texts = made_up(13)
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept))
           for r in remove_repeats(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_no_task_holds_all_fragments_of_a_common_anchor(documents, monkeypatch):
    merge = repeats._merge

    def bounded(batches):
        batches = list(batches)
        kinds = Counter(key for b in batches for key in b.column(0).to_pylist())
        assert max(kinds.values(), default=0) <= 5
        return merge(iter(batches))
    monkeypatch.setattr(repeats, "MOST_KINDS", 5, raising=False)
    monkeypatch.setattr(repeats, "_merge", bounded)
    texts = made_up(17)
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept))
           for r in remove_repeats(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_lots_are_bounded_and_keep_anchors_whole(monkeypatch):
    monkeypatch.setattr(repeats, "LOT_BYTES", 5000)
    rng = random.Random(18)
    keys = sorted(rng.choices(range(40), k=300))
    bodies = [b"x" * rng.randint(0, 600) for _ in keys]
    table = pa.table({"key": keys, "print": keys, "starts": keys, "n": keys, "body": bodies})
    lots = [[(k, b) for part in lot for k, b in zip(part["key"].to_pylist(), part["body"].to_pylist())]
            for lot in repeats._lots(iter(table.to_batches(max_chunksize=37)))]
    assert [row for lot in lots for row in lot] == list(zip(keys, bodies))
    assert len(lots) > 5
    for lot, following in zip(lots, [*lots[1:], [(None, b"")]]):
        assert lot[-1][0] != following[0][0]
        assert sum(len(b) for k, b in lot if k != lot[-1][0]) < 5000


def test_long_texts_are_read_in_pieces(monkeypatch):
    import numpy as np
    text = np.frombuffer("".join(made_up(14)[:60]).encode(), np.uint8)
    offsets = np.array([0, 5000, len(text)])
    covered = lambda found: sorted(s for a, b in zip(*found[:2]) for s in range(a, b))
    whole = covered(repeats.anchors(text, offsets))
    monkeypatch.setattr(repeats, "PIECE", 1000)
    assert covered(repeats.anchors(text, offsets)) == whole == [
        *range(0, 5000 - SPAN + 1), *range(5000, len(text) - SPAN + 1)]


def test_merged_shards_equal_one_sort():
    shards = [[t.encode() for t in made_up(s)[:70] if t] for s in (15, 15, 16)]
    strings = [s for shard in shards for s in shard]
    found, at = {}, 0
    blocks = merge_shards(shards)
    for s in strings:
        for i in range(len(s) - SPAN + 1):
            assert found.setdefault(s[i:i + SPAN], blocks[at + i]) == blocks[at + i]
        at += len(s)
    assert len(set(found.values())) == len(found)


def test_empty_table(documents):
    assert remove_repeats(documents([(1, "a")]).where("false")).count() == 0
