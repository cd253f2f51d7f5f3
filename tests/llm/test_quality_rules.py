import random
import re

import pytest

from tickwright.llm.quality_rules import drop_rejected, judge, measures, thresholds


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    spans = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, s in enumerate(spans) if spans.count(s) > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(documents):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "a b c d e", "a b c d e a b c d e", "x\n\nx\n x\nx", "#|# <é> 𝒳 z"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "$", "é "]) for _ in range(rng.randint(1, 90)))
              for _ in range(150)]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                      r.base_failed) for r in judge(documents(rows)).collect()}
    for i, t in rows:
        n = counts(t)
        assert got[i] == (*n, n[0] < 10 or 100 * n[4] > 20 * n[0]), repr(t)


def test_thresholds_follow_the_source(documents):
    """Text full of symbols is usual in one source and stands out in the other."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 6)))
    plain = lambda: " ".join(word() for _ in range(40))
    marked = lambda: " ".join(word() + "$$" for _ in range(40))
    rows = [(i, plain(), "en", "news") for i in range(300)]
    rows += [(i, marked(), "en", "tables") for i in range(300, 600)]
    rows += [(600, marked(), "en", "news"), (601, plain(), None, None), (602, plain(), "en", None)]
    kept = {r.doc_id: r.kept for r in judge(documents(rows)).collect()}
    assert not kept.pop(600)
    assert all(kept.values())


def symbols(rate):
    """Made-up text of 100 words with so many symbols."""
    return " ".join(f"word{i}" + "$" * (i < rate) for i in range(100))


def test_limits_equal_exact_quartiles(documents):
    """A source alone in its language is judged by its own quartiles, whatever its size."""
    for n in (40, 400):
        rates = [i % 40 for i in range(n)]
        limit, = thresholds(measures(documents([(i, symbols(r)) for i, r in enumerate(rates)]))).collect()
        low, high = sorted(rates)[n // 4 - 1] / 100, sorted(rates)[3 * n // 4 - 1] / 100
        assert limit.symbol_rate == pytest.approx(high + 4 * (high - low), rel=0.05)


def test_limits_follow_the_size_of_a_source_smoothly(documents):
    """Made-up sources of rising size whose habit differs from that of their language."""
    rows = [(i, symbols(0), "en", "web") for i in range(2000)]
    sizes = [5, 150, 199, 200, 250, 400]
    for n in sizes:
        rows += [(10_000 * n + i, symbols(20 + i % 20), "en", f"code{n}") for i in range(n)]
    limit = {r.source: r.symbol_rate for r in thresholds(measures(documents(rows))).collect()}
    found = [limit[f"code{n}"] for n in sizes]
    assert limit["web"] < 0.2 < found[-1]
    assert found[2] == pytest.approx(found[3], rel=0.05)


def test_empty_table(documents):
    assert judge(documents([(1, "a")]).where("false")).count() == 0


def test_dropping_leaves_the_kept_rows_whole(documents):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, good), (1, good), (2, "too short"), (3, None), (None, good), (None, ""), (4, good, None, "web"),
            (5, "again and " * 20, "en", None)]
    docs = documents(rows)
    kept = sorted((r.doc_id or 0, r.text, r.lang, r.n_chars) for r in drop_rejected(docs).collect())
    assert [k[0] for k in kept] == [0, 1, 1, 4]
    assert all(k[1] == good and k[3] == len(good) for k in kept)
