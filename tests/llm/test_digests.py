"""The digests that jobs over a documents table return equal those of plain Python."""

import hashlib
import re

import duckdb
import pytest

from tickwright.llm.fill_in_middle import infilling_texts
from tickwright.llm.secret_scan import document_secrets

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{root}/documents.parquet'").fetchall()


def test_secrets_of_documents(spark, table):
    root, docs = table
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = []
    for doc_id, text in docs:
        found = [[(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6],
                 [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = ",".join(s for *_, s in sorted(sum(found, [])))
        want.append((doc_id, *map(len, found), digest(spans), spans))
    got = [tuple(r) for r in document_secrets(spark, root).collect()]
    assert sorted(got) == sorted(want) and any(w[1] for w in want)


def test_infilling_of_documents(spark, table):
    root, docs = table
    want = []
    for doc_id, text in docs:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest(f"7:{doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
        if not text or re.search("<[PSM]>", text):
            want.append((doc_id, len(lines), "plain", None, None, digest(text), digest(text)))
            continue
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
        want.append((doc_id, len(lines), form, len(p), len(m), digest(output), digest(text)))
    got = [tuple(r) for r in infilling_texts(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
