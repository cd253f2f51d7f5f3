import random
import re

from tickwright.llm.decontaminate import find_contamination


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items):
    out = []
    for d, text in docs:
        own, hit, named = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(13, len(w))
            runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    named.add(str(item))
        out.append((d, len(own), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out)


def test_matches_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"v{i}" for i in range(12)] + ["É", "naïve", "It's"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 5, 12, 13, 14, 40]))) for i in range(30)]
    items += [(30, None), (31, ""), (0, text(20)), (32, "Zero, one; TWO! three")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(80)]
    for i in range(80, 140):
        p = rng.choice(items)[1] or ""
        docs.append((i, f"{text(rng.randint(0, 40))} {p[:rng.randint(0, len(p))].upper()}, {p}--{text(300)}"))
    docs += [(140, None), (141, ""), (142, "x zero one two three"), (142, "x zero one two three")]
    got = find_contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated)
                  for r in got.collect()) == brute_force(docs, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    got = find_contamination(documents([(1, "a b c")]), none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in got] == [(3, 0, False)]
    assert find_contamination(documents([(1, "a")]).where("false"), none).count() == 0
