import hashlib
import random
import re

from tickwright.llm.fill_in_middle import fill_in_middle, restore

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\n", "\n\n\nx", "é\n日本\n🙂 end", "holds <S> itself\nb",
         "almost <P\n>\n<M", "< S>\n<\nP>", "long line " * 400_000 + "\nend"]


def plainly(doc_id, text, rate, spm_rate):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_plain_cuts_and_texts_come_back(documents):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab é\n<P>", k=rng.randint(0, 60))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(4, texts[4])]
    for rate, spm_rate in ((100, 50), (60, 0)):
        got = restore(fill_in_middle(documents(rows), rate, spm_rate)).collect()
        want = [(i, *plainly(i, t, rate, spm_rate), t or "") for i, t in rows]
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_other_markers(documents):
    docs = documents([(i, f"é{i}\nb\nc\n<P>") for i in range(50)])
    back = restore(fill_in_middle(docs, markers=("[pre]", "«s»", "|")), ("[pre]", "«s»", "|")).collect()
    assert all(r.text == f"é{r.doc_id}\nb\nc\n<P>" and r.form != "plain" for r in back)


def test_clashing_columns_and_empty_table(documents):
    docs = documents([(1, "a\nb")]).selectExpr("*", "1 AS output", "2 AS form", "3 AS draws", "4 AS n")
    assert restore(fill_in_middle(docs)).first().text == "a\nb"
    assert fill_in_middle(docs.where("false")).count() == 0
