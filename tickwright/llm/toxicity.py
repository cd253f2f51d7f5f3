"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of standing in a toxic rather than a clean document,
smoothed by a Dirichlet prior in proportion to their share of the whole corpus.
A linear scan finds every maximal segment whose summed odds are positive. How
high such a segment gets by chance in a clean text of some length follows an
extreme-value law, which turns the segments of a text into one probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.tokens import LOWER, PLAIN, find_words, hash_grams, hash_words, mix, text_chunks
from tickwright.session import materialize
from tickwright.sources.tables import read_table

# The model is fitted on at most so many labelled documents (16 bytes each are
# sent to every executor), those with the least hash of their id.
LABELLED_ROWS = 100_000
# Strength of the prior, in words, and the likelihood-ratio statistic from which
# on a word counts as toxic (25 is five standard errors).
PRIOR_WORDS = 5_000.0
LEAST_EVIDENCE = 25.0
# Words as frequent as this share of the toxic text are listed, so the model
# holds at most as many words as 1 / LEAST_SHARE.
LEAST_SHARE = 1e-6

_SEGMENTS = "array<struct<start:int,end:int,score:double>>"


def _words(column):
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets, PLAIN)
        yield first, end, hash_words(data, starts, ends), bounds


def _count(batches):
    """Words of each task with their count, and the toxic and clean texts that have them."""
    for batch in batches:
        label = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
        for first, end, words, bounds in _words(batch.column(0)):
            row = np.repeat(np.arange(end - first), np.diff(bounds))
            names, at = np.unique(words, return_inverse=True)
            # A labelled text counts once for each of its words, at one place.
            of = np.full(len(words), -1)
            known = np.flatnonzero(label[first:end][row] >= 0)
            _, once = np.unique(row[known] * len(names) + at[known], return_index=True)
            of[known[once]] = label[first:end][row[known[once]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), *(pa.array(np.bincount(
                    at, weights=w, minlength=len(names)).astype(np.int64))
                    for w in (np.ones(len(at)), of == 1, of == 0))],
                ["word", "everywhere", "toxic", "clean"])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, in one pass (start, end, sum).

    No segment can be extended or cut to a higher sum, and none overlap.
    """
    positive = scores > 0
    if not positive.any():
        return []
    # Runs of positive and of other scores; only the former can start or end a segment.
    edge = np.flatnonzero(np.r_[True, positive[1:] != positive[:-1]])
    sums = np.add.reduceat(scores, edge)
    ends = np.r_[edge[1:], len(scores)]
    found: list[list] = []  # start, end, total before it, total at its end
    total = 0.0
    for start, end, gain in zip(edge.tolist(), ends.tolist(), sums.tolist()):
        if gain <= 0:
            total += gain
            continue
        segment = [start, end, total, total + gain]
        total += gain
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= segment[2]:
                j -= 1
            if j < 0 or found[j][3] >= segment[3]:
                found.append(segment)
                break
            segment = [found[j][0], end, found[j][2], segment[3]]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high in found]


def _scan(model):
    def run(batches):
        names, odds, other = model.value
        for batch in batches:
            segments, lengths = [], []
            for _, _, words, bounds in _words(batch.column(1)):
                scores = np.full(len(words), other)
                if len(names):
                    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
                    scores = np.where(names[at] == words, odds[at], other)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    lengths.append(int(high - low))
                    segments.append([{"start": a, "end": b, "score": s}
                                     for a, b, s in maximal_segments(scores[low:high])])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                       ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(segments, kind)],
                ["doc_id", "n_words", "segments"])
    return run


def _group_keys(batches):
    """The least hash of three following words; near copies mostly share it."""
    for batch in batches:
        keys = []
        for _, _, words, bounds in _words(batch.column(2)):
            grams = hash_grams(words, 3)
            for low, high in zip(bounds[:-1], bounds[1:]):
                run = grams[low:high - 2] if high - low > 2 else mix(words[low:high])
                keys.append(int(run.min().view(np.int64)) if len(run) else 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64())],
                                         ["doc_id", "toxic", "key"])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels to learn from, one for each group of near copies.

    Copies would make the words of one text look like a rule. A document that is
    labelled both ways counts as toxic. Holds ``LABELLED_ROWS`` rows at most.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = (docs.select("doc_id", "text").join(F.broadcast(materialize(chosen)), "doc_id")
             .select("doc_id", "toxic", "text")
             .mapInArrow(_group_keys, f"doc_id {kind}, toxic int, key long"))
    return materialize(keyed.groupBy("key").agg(F.min(F.struct("doc_id", "toxic")).alias("one"))
                       .select("one.*").dropDuplicates(["doc_id"]))


def word_odds(docs: DataFrame, sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes and log-odds of the toxic words, and the score of any other word."""
    counts = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
        .select("text", "toxic").mapInArrow(_count, "word long, everywhere long, toxic long, clean long")
        .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("everywhere", "toxic", "clean"))))
    total = counts.agg(*(F.sum(c).cast("double").alias(c)
                         for c in ("everywhere", "toxic", "clean"))).first()
    none = np.zeros(0, np.uint64), np.zeros(0), -1.0
    if not total["toxic"] or not total["clean"]:
        return none
    prior = PRIOR_WORDS * F.col("everywhere") / total["everywhere"]

    def odds(c):
        n = F.col(c) + prior
        return F.log(n / (total[c] + PRIOR_WORDS - n))

    def surprise(c):
        usual = (F.col("toxic") + F.col("clean")) * total[c] / (total["toxic"] + total["clean"])
        return F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / usual)).otherwise(0.0)
    listed = (counts.where(F.col("toxic") > LEAST_SHARE * total["toxic"])
              .withColumn("odds", odds("toxic") - odds("clean"))
              .where((F.col("odds") > 0) & (2 * (surprise("toxic") + surprise("clean"))
                                            > LEAST_EVIDENCE))
              .select("word", "toxic", "clean", "odds").toPandas())
    if not len(listed):
        return none
    rest = [math.log1p(-min(0.999, listed[c].sum() / total[c])) for c in ("toxic", "clean")]
    names = listed["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    return names[order], listed["odds"].to_numpy()[order], min(rest[0] - rest[1], -1e-3)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn toxic words from ``labels`` and find every toxic passage in ``docs``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` (0 or 1)
    of ``labels``. Returns one row for each document row: ``doc_id``,
    ``n_words``, ``segments`` (start and end word and score of each maximal
    segment) and ``score``, the probability that the text is toxic. A text
    without any toxic segment, null and empty ones too, gets the share of toxic
    labels, or 0 when there is nothing to learn from.
    """
    sample = labelled_sample(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(word_odds(docs, sample))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(docs.select("doc_id", "text").mapInArrow(
        _scan(model), f"doc_id {kind}, n_words long, segments {_SEGMENTS}"))

    # Chance segments in clean texts: how many there are a word, and how fast
    # they thin out with their score. One segment is added to both.
    scores = F.transform("segments", lambda x: x["score"])
    clean = found.join(F.broadcast(sample), "doc_id").agg(
        F.avg("toxic").alias("share"),
        *(F.sum(F.when(F.col("toxic") == 0, x)).cast("double").alias(name) for name, x in (
            ("words", F.col("n_words")), ("segments", F.size("segments")),
            ("scores", F.aggregate(scores, F.lit(0.0), lambda a, x: a + x))))).first()
    share = min(clean["share"] or 0.0, 0.4)
    rate = ((clean["segments"] or 0) + 1) / ((clean["words"] or 0) + 1)
    decay = ((clean["segments"] or 0) + 1) / ((clean["scores"] or 0) + 1)
    expected = rate * F.col("n_words") * F.exp(-decay * F.array_max(scores))
    by_chance = F.when(F.size("segments") > 0, 1 - F.exp(-expected)).otherwise(1.0)
    return found.select("doc_id", "n_words", "segments",
                        (share / (share + (1 - share) * by_chance) if share else F.lit(0.0))
                        .alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of a fifth of the ids are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(read_table(spark, root, "documents"),
                            read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
