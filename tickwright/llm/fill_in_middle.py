"""Rearrange texts so that a model learns to fill in their middle.

Each text is cut twice between lines into a prefix, a middle and a suffix. The
output puts a marker before each part and the middle last, with the prefix first
(``psm``) or the suffix first (``spm``). A batch of texts is moved as one byte
array: every part has one shift between its old and its new place, a difference
array spreads the shifts over the bytes, and one scatter writes all outputs. The
inverse finds the markers and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.tokens import text_chunks
from tickwright.sources.tables import read_table

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
_COLUMNS = "n long, form string, prefix_chars long, middle_chars long, output string"


def places_of(data: np.ndarray, offsets: np.ndarray, marker: str) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a marker that lies within one text, and the number of that text."""
    code = np.frombuffer(marker.encode(), np.uint8)
    at = np.flatnonzero(data[:max(len(data) - len(code) + 1, 0)] == code[0])
    for i, byte in enumerate(code[1:], 1):
        at = at[data[at + i] == byte]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + len(code) <= offsets[text + 1]
    return at[inside], text[inside]


def displaced(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The new place of each of ``size`` bytes, where the bytes from ``starts[i]`` on move by
    ``shifts[i]``. Starts ascend; of equal ones the last counts."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(steps[:size])


def line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text, and the two byte places at which its draws cut it."""
    begin, end = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, begin)
    closed = np.searchsorted(breaks, end) - first
    lines = closed + ((end > begin) & (np.r_[data, 0][end - 1] != 10))
    picks = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    # The end of line k follows its line break; an open last line ends with the text.
    ends = np.r_[breaks, 0][np.minimum(first[:, None] + picks - 1, len(breaks))] + 1
    cuts = np.where(picks == 0, begin[:, None], np.where(picks <= closed[:, None], ends, end[:, None]))
    return lines, cuts


def rearrange(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, form: np.ndarray,
              markers: tuple[str, str, str] = MARKERS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the outputs of all texts."""
    codes = [np.frombuffer(m.encode(), np.uint8) for m in markers]
    p, s, m = map(len, codes)
    begin, (low, high), end = offsets[:-1], cuts.T, offsets[1:]
    prefix, suffix = low - begin, end - high
    moved = form != PLAIN
    out_offsets = np.r_[0, np.cumsum(end - begin + moved * (p + s + m))]
    out = out_offsets[:-1]
    # Where each part starts in the output.
    at_prefix = out + np.where(form == PSM, p, s + suffix + p) * moved
    at_suffix = np.where(moved, out + np.where(form == PSM, p + prefix + s, s), out + high - begin)
    at_middle = np.where(moved, out + p + s + m + prefix + suffix, out + low - begin)
    starts = np.stack([begin, low, high], 1).ravel()
    shifts = np.stack([at_prefix - begin, at_middle - low, at_suffix - high], 1).ravel()
    result = np.empty(out_offsets[-1], np.uint8)
    result[displaced(starts, shifts, len(data))] = data
    for code, part in zip(codes, (at_prefix, at_suffix, at_middle)):
        result[(part[moved] - len(code))[:, None] + np.arange(len(code))] = code
    return result, out_offsets


def put_back(data: np.ndarray, offsets: np.ndarray, form: np.ndarray,
             markers: tuple[str, str, str] = MARKERS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts from which ``rearrange`` made these outputs."""
    moved = np.flatnonzero(form != PLAIN)
    p, s, m = (len(x.encode()) for x in markers)
    begin, end = offsets[:-1], offsets[1:]
    text_offsets = np.r_[0, np.cumsum(end - begin - (form != PLAIN) * (p + s + m))]
    # A plain output is all prefix.
    at_prefix, size, at_middle, middle, at_suffix = begin.copy(), end - begin, end.copy(), 0 * end, end.copy()
    found = []
    for marker in markers:
        places, text = places_of(data, offsets, marker)
        places = places[form[text] != PLAIN]
        if len(places) != len(moved):
            raise ValueError(f"an output does not hold {marker} exactly once")
        found.append(places)
    first, second, last = found
    at_prefix[moved], at_suffix[moved], at_middle[moved] = first + p, second + s, last + m
    size[moved] = np.where(form[moved] == PSM, second, last) - at_prefix[moved]
    middle[moved] = end[moved] - at_middle[moved]
    out = text_offsets[:-1]
    starts = np.stack([out, out + size, out + size + middle], 1)
    shifts = np.stack([at_prefix, at_middle, at_suffix], 1) - starts
    return data[displaced(starts.ravel(), shifts.ravel(), text_offsets[-1])], text_offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
                                 ).cast(pa.string())


def _transform(rate: int, spm_rate: int, markers: tuple[str, str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.frombuffer(b"".join(batch.column(2).to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                h = draws[row:stop]
                lines, cuts = line_cuts(data, offsets, h)
                form = np.where(h[:, 3] % 100 < spm_rate, SPM, PSM)
                form[(lines == 0) | (h[:, 2] % 100 >= rate)] = PLAIN
                for marker in markers:
                    form[places_of(data, offsets, marker)[1]] = PLAIN
                output, out_offsets = rearrange(data, offsets, cuts, form, markers)
                # Code points are the bytes that do not continue one.
                points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(lines), pa.array(FORMS[form]),
                     pa.array(points[cuts[:, 0]] - points[offsets[:-1]], mask=plain),
                     pa.array(points[cuts[:, 1]] - points[cuts[:, 0]], mask=plain),
                     _strings(output, out_offsets)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``spm_rate`` percent of them suffix first.

    Returns for each row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. All draws come from a hash of ``seed`` and
    ``doc_id``, so reruns agree and repeated rows give repeated outputs. Empty and
    null texts, and texts that hold a marker, stay as they are (``plain``, with
    null lengths). Texts are never shortened. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", "text", F.unhex(F.substring(draw, 1, 32)).alias("draws")).mapInArrow(
        _transform(rate, spm_rate, markers), f"doc_id {kind}, {_COLUMNS}")


def restore(transformed: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone, to rows of ``fill_in_middle``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array([list(FORMS).index(f) for f in batch.column("form").to_pylist()], np.int64)
            for row, stop, data, offsets in text_chunks(batch.column("output")):
                text = _strings(*put_back(data, offsets, form[row:stop], markers))
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])
    kind = transformed.schema["doc_id"].dataType.simpleString()
    return transformed.mapInArrow(run, f"doc_id {kind}, {_COLUMNS}, text string")


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling, as digests of the output and of the text rebuilt from it."""
    return restore(fill_in_middle(read_table(spark, root, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
