import random
import re

from tickwright.llm import jaccard_join as module
from tickwright.llm.jaccard_join import jaccard_join


def brute_force(rows, k, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
            c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))}
                    if words else set())
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[top(i)] = min(d, least.get(top(i), d))
    return sorted((d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def made_up_rows(seed, groups, copies):
    """Invented word sequences with near copies, a passage that many share, and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "Ünï", "A", "a"]
    shared = rng.choices(vocabulary, k=30)
    texts = [None, "", " \n\t", "one", "ONE", "two words", "two  words", "a b c d"]
    for g in range(groups):
        base = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + shared * (g % 3 == 0)))
    rng.shuffle(texts)
    return [(1000 - i, t) for i, t in enumerate(texts)]


def test_matches_brute_force(documents):
    rows = made_up_rows(1, 60, 8)
    for k, percent in ((3, 90), (5, 80)):
        got = jaccard_join(documents(rows), k, percent)
        assert sorted(tuple(r) for r in got.select(
            "doc_id", "n_shingles", "component_id").collect()) == brute_force(rows, k, percent)


def test_long_lists_are_tested_in_blocks(documents, monkeypatch):
    rows = made_up_rows(2, 4, 250)
    got = jaccard_join(documents(rows), 3, 90)
    assert sorted(tuple(r) for r in got.select(
        "doc_id", "n_shingles", "component_id").collect()) == brute_force(rows, 3, 90)


def test_variants_that_link_only_to_their_original(documents, monkeypatch):
    """Invented texts: each variant has its own tenth of the words of one original."""
    monkeypatch.setattr(module, "BLOCK", 100)
    rng = random.Random(3)
    original = [f"w{i}" for i in range(100)]
    rows = [(0, " ".join(original))]
    for v in range(1, 401):
        own = set(rng.sample(range(100), 10))
        rows.append((v, " ".join(f"v{v}x{i}" if i in own else w for i, w in enumerate(original))))
    got = jaccard_join(documents(rows), 1, 80)
    assert sorted(tuple(r) for r in got.select(
        "doc_id", "n_shingles", "component_id").collect()) == brute_force(rows, 1, 80)
    assert got.select("component_id").distinct().count() == 1


def test_repeated_rows_and_empty_table(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (9, None)]
    got = sorted(tuple(r) for r in jaccard_join(documents(rows)).select(
        "doc_id", "component_id").collect())
    assert got == [(3, 3), (5, 3), (5, 3), (9, 9)]
    assert jaccard_join(documents([(1, "x")]).where("false")).count() == 0
