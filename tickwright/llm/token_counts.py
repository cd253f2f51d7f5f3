"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where every token must end: before a
space between two characters that are not white space. The sum of the segments'
counts is then the count of the text. A tree of sums over the segments is kept
for each document. An edit re-encodes only the segments that it touches, along
with the neighbours whose cut it may have changed, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.session import materialize
from tickwright.sources.tables import read_table

SEGMENT_CHARS = 256
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS = "byte_bpe_50k.tiktoken"
E_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

_CUT = re.compile(r"(?<=\S) (?=\S)")
_EDITS = "array<struct<start:int,end:int,text:string>>"
_encodings: dict[int, tiktoken.Encoding] = {}


def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, made once in each process."""
    key = hash(ranks)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[key]


def segments(text: str) -> list[str]:
    """Cut a text into parts of ``SEGMENT_CHARS`` characters or a little more."""
    out, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, at + SEGMENT_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


class CountTree:
    """Lengths and token counts of a text's segments, with sums over both.

    ``nodes[1]`` is the whole text, ``nodes[i]`` the sum of ``nodes[2 * i]`` and
    ``nodes[2 * i + 1]``; the second half are the segments.
    """

    def __init__(self, nodes: list[tuple[int, int]]):
        self.nodes = nodes

    @classmethod
    def build(cls, leaves: list[tuple[int, int]]) -> CountTree:
        width = 1
        while width < len(leaves):
            width *= 2
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        for i in range(width - 1, 0, -1):
            (a, b), (c, d) = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = a + c, b + d
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return self.nodes[1][1]

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where that segment starts."""
        i, start = 1, 0
        while i < len(self.nodes) // 2:
            i *= 2
            if place - start >= self.nodes[i][0] and self.nodes[i + 1][0]:
                start += self.nodes[i][0]
                i += 1
        return i - len(self.nodes) // 2, start

    def put(self, leaf: int, value: tuple[int, int]) -> None:
        """Replace a segment and update the sums above it."""
        i = leaf + len(self.nodes) // 2
        self.nodes[i] = value
        while i > 1:
            i //= 2
            (a, b), (c, d) = self.nodes[2 * i], self.nodes[2 * i + 1]
            self.nodes[i] = a + c, b + d

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]`` and recount; returns the text and the characters encoded."""
        first, low = self.find(max(start - 1, 0))
        last, high = self.find(min(end + 1, max(len(text) - 1, 0)))
        high += self.nodes[last + len(self.nodes) // 2][0]
        after = text[:start] + new + text[end:]
        part = after[low:high + len(after) - len(text)]
        self.put(first, (len(part), count(part)))
        for leaf in range(first + 1, last + 1):
            self.put(leaf, (0, 0))
        return after, len(part)


def _build(ranks):
    def run(batches):
        encoding = encoding_of(ranks.value)
        for batch in batches:
            lengths, counts = [], []
            for text in batch.column(1).to_pylist():
                parts = segments(text or "")
                tokens = encoding.encode_ordinary_batch(parts, num_threads=1)
                tree = CountTree.build([(len(p), len(t)) for p, t in zip(parts, tokens)])
                lengths.append([n[0] for n in tree.nodes])
                counts.append([n[1] for n in tree.nodes])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], [*batch.schema.names, "chars", "tokens"])
    return run


def _recount(ranks):
    def run(batches):
        encoding = encoding_of(ranks.value)
        count = lambda part: len(encoding.encode_ordinary(part))
        for batch in batches:
            rows = []
            for text, edits, chars, tokens in zip(*(c.to_pylist() for c in batch.columns[1:])):
                tree, encoded = CountTree(list(zip(chars, tokens))), 0
                before, text = tree.tokens, text or ""
                for e in sorted(edits or [], key=lambda e: -e["start"]):
                    text, n = tree.edit(text, e["start"], e["end"], e["text"] or "", count)
                    encoded += n
                rows.append((before, tree.tokens, encoded, text))
            before, after, encoded, texts = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (before, after, encoded)),
                 pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_encoded", "text"])
    return run


def read_ranks(spark: SparkSession, folder: str | None = None):
    """The rank file of a byte-level vocabulary, for all executors (under a megabyte)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def count_tokens(docs: DataFrame, ranks) -> DataFrame:
    """Add ``chars`` and ``tokens``, the count tree of each row's ``text``.

    ``tokens[1]`` is the number of tokens of the text. Other columns stay.
    """
    rest = [c for c in docs.columns if c != "text"]
    ordered = docs.select(*rest[:1], "text", *rest[1:])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(_build(ranks), schema + ", chars array<int>, tokens array<int>")


def recount_edited(counted: DataFrame, ranks) -> DataFrame:
    """Apply each row's ``edits`` to its text and count tree.

    ``edits`` holds places of the old text (characters from ``start`` to before
    ``end``) and their new text; they must not overlap. Null is no edit, and a
    null text is empty. Returns ``doc_id``, ``n_tokens`` before, ``n_tokens_edited``
    after, ``n_chars_encoded`` and the edited ``text``, one row for each input row.
    """
    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "edits", "chars", "tokens").mapInArrow(
        _recount(ranks), f"doc_id {kind}, n_tokens long, n_tokens_edited long, "
                         "n_chars_encoded long, text string")


def _addresses(batches):
    for batch in batches:
        edits = [[{"start": m.start(), "end": m.end(), "text": "[e-mail]"} for m in E_MAIL.finditer(t or "")]
                 for t in batch.column(1).to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)],
                                         ["doc_id", "text", "edits"])


def redacted_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document before and after its e-mail addresses are masked."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranks = read_ranks(spark)
    counted = materialize(count_tokens(
        docs.mapInArrow(_addresses, f"doc_id {kind}, text string, edits {_EDITS}"), ranks))
    return recount_edited(counted, ranks).drop("text")
