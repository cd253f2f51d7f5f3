import random
from collections import Counter

from tickwright.llm.spelling import count_words, letter_runs, near_pairs, prefixes, variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plainly(counts, times):
    out = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form = top if top and counts[top] >= times * n else None
        out[w] = (n, len(others), form, counts[form] if form else None)
    roots = {}
    for w in out:
        root = w
        while out[root][2]:
            root = out[root][2]
        roots[w] = root
    return {w: (*v, roots[w]) for w, v in out.items()}


def vocabulary(seed, letters, size):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(size)}
    for w in list(words) * 2:
        i = rng.randrange(len(w))
        words.add(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1:]]))
    return {w: rng.choice([5, 6, 25, 30, 150, 150, 900]) for w in words if len(w) >= 4}


def test_equals_a_comparison_of_all_words(spark):
    # Few letters give repeated bigrams and many near words; more letters give rare ones.
    for seed, letters, size in ((1, "ab", 150), (2, "abcé", 250), (3, "abcdefghijklmnoß", 250)):
        counts = vocabulary(seed, letters, size) | {"aaaaaa": 7, "aaaaaaa": 40, "aaaaaaaa": 300}
        words = spark.createDataFrame(list(counts.items()), "word string, n long")
        got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in variants(words, 5).collect()}
        assert got == plainly(counts, 5)


def test_pivots_do_not_overlap_and_few_pairs_are_verified(spark):
    counts = vocabulary(4, "abcdefghijklmno", 300)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    for r in prefixes(words).collect():
        a, b = r.pivots
        assert abs(a.pos - b.pos) >= 2
        apart = [x.rank["count"] + y.rank["count"] for x in r.prefix for y in r.prefix if y.pos - x.pos >= 2]
        assert a.rank["count"] + b.rank["count"] == min(apart)
    pairs = near_pairs(words).collect()
    assert {(p.a, p.b) for p in pairs} == {(a, b) for a in counts for b in counts if a < b and near(a, b)}


def test_words_of_texts(documents):
    docs = documents([(1, "Straße strasse ÉTÉ, x1y Großmutter's"), (2, None), (3, ""), (3, "ab" * 100_000)])
    got = Counter((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert got == Counter([(1, w) for w in ("straße", "strasse", "ÉtÉ", "x", "y", "großmutter", "s")] + [(3, "ab" * 100_000)])
    assert {r.word for r in letter_runs(docs, 6).collect()} == {"straße", "strasse", "großmutter", "ab" * 100_000}
    assert count_words(letter_runs(docs), 7, 1).count() == 3


def test_empty_table_and_clashing_columns(spark):
    words = spark.createDataFrame([("colour", 9, "x"), ("color", 90, "y"), ("abc", 5, "z"), (None, 4, "z")],
                                  "word string, n long, root string")
    assert {(r.word, r.root) for r in variants(words).collect()} == {("colour", "color"), ("color", "color")}
    assert variants(words.where("false")).count() == 0
