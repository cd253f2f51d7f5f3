import itertools
import random

import numpy as np
import pytest

from tickwright.llm.toxicity import maximal_segments, score_toxicity


def by_division(scores, base=0):
    """The same segments by their definition: the best one, then left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a, b in itertools.combinations(
        range(len(scores) + 1), 2)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = best[2:]
    return by_division(scores[:a], base) + [(base + a, base + b, best[0])] + by_division(
        scores[b:], base + b)


def test_segments_match_their_definition():
    rng = random.Random(11)
    for _ in range(300):
        scores = [rng.uniform(-2, 1.5) for _ in range(rng.randint(0, 14))]
        got = maximal_segments(np.array(scores))
        assert [x[:2] for x in got] == [x[:2] for x in by_division(scores)]
        assert [x[2] for x in got] == pytest.approx([x[2] for x in by_division(scores)])


def test_held_out_accuracy(spark, documents):
    """Two invented insults mark toxic texts; half of the labels are held out."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    rows, labels = [], []
    for i in range(600):
        text = [word() for _ in range(rng.randint(30, 80))]
        if i % 5 == 0:
            text[rng.randrange(20):0] = ["Grumblehead", "snarkface"]
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, ""), (1001, "")]
    known = spark.createDataFrame(labels[:300], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(documents(rows), known).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, t in labels)
    assert got[1000] < 0.5 and got[1001] < 0.5
    assert score_toxicity(documents(rows), known.where("false")).where("score > 0").count() == 0
    assert score_toxicity(documents(rows).where("false"), known).count() == 0
