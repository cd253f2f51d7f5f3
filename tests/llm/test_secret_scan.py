import random
import re

import pytest

from tickwright.llm import secret_scan
from tickwright.llm.secret_scan import RULES, find_secrets, update_ledger

# All credentials here are made up for the test.
PARTS = ["token", "api_key", "APIKEY", "Passwd", "secret", "=", ": ", '"', "'", " ", "abc", "abcdef", "0123456789abcdef" * 2,
         "AKIA", "ABCDEFGH12345678", "é", "🙂", "\n", "x-y.z", "-----BEGIN RSA PRIVATE KEY-----", "-----END", "eyJabcdefgh.",
         "eyJhbGciOi.", "tokén"]


def plainly(text):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    out = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    for i, rule in enumerate(RULES[3:], 3):
        out += [(m.start(), i, m.end(), rule.kind) for m in re.finditer(rule.pattern, text)]
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(500)]
    return [None, "", "token=token=abcdefgh", "passwd=token: abcdefgh", "a" * 24, "plain words",
            "word " * 50_000 + "secret: hunter22 " * 3000, *made, *made[:50]]


def test_equals_a_plain_search(documents, texts, scratch):
    rows = list(enumerate(texts))
    got = find_secrets(documents(rows + rows[2:4]), scratch).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert [tuple(s) for s in r.secrets] == plainly(texts[r.doc_id] or ""), texts[r.doc_id]


def test_only_new_texts_and_new_rule_versions_are_read(documents, scratch):
    docs = lambda rows: find_secrets_input(documents(rows))
    first = [(1, "token=abcdef"), (2, "token=abcdef"), (3, None)]
    assert update_ledger(docs(first), scratch).count() == 2
    later = first + [(4, "token=abcdefg"), (5, "")]
    assert update_ledger(docs(later), scratch).count() == 1
    assert update_ledger(docs(later), scratch).count() == 0
    raised = (RULES[0]._replace(version=2, least=7), *RULES[1:])
    again = update_ledger(docs(later), scratch, raised).collect()
    assert len(again) == 3 and all(r.rules == ["assign@2"] for r in again)
    found = {r.doc_id: len(r.secrets) for r in find_secrets(documents(later), scratch, raised).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0}


def find_secrets_input(docs):
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text", "unhex(sha2(coalesce(text, ''), 256)) AS blob")


def test_a_scan_stopped_before_its_record_changes_nothing(documents, scratch, monkeypatch):
    docs = documents([(1, "token=abcdef"), (2, "x")])
    read = secret_scan._read(find_secrets_input(docs).selectExpr("*", "array('assign@1') AS rules"), RULES)
    read.write.parquet(f"{scratch}/findings")
    assert [len(r.secrets) for r in find_secrets(docs, scratch).orderBy("doc_id").collect()] == [1, 0]


def test_clashing_columns_and_empty_table(documents, scratch):
    docs = documents([(1, "token=abcdef")]).selectExpr("*", "1 AS blob", "2 AS rules", "3 AS secrets", "4 AS d")
    assert len(find_secrets(docs, scratch).first().secrets) == 1
    assert find_secrets(docs.where("false"), f"{scratch}/none").count() == 0
