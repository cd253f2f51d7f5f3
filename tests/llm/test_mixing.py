import random
from collections import defaultdict

import pytest

from tickwright.llm.mixing import plan_mix, training_order


def targets_of(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        level = {s: (left - sum(full.values())) * weight[s] / sum(
            weight[x] for x in names if x not in full) for s in names if s not in full}
        above = {s: 2 * sizes[s] for s, t in level.items() if t > 2 * sizes[s]}
        if not above:
            return full | level
        full |= above


def made_up(rng, n):
    return [(i, " ".join("w" * rng.randint(0, 3) for _ in range(rng.randint(0, 50))),
             "en", rng.choice(["a", "a", "a", "a", "b", "Z", "é", None])) for i in range(n)]


def test_targets_and_taken_words(documents):
    rows = made_up(random.Random(9), 1500) + [(5000, None, "en", "a"), (5000, None, "en", "a")]
    got = plan_mix(documents(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"]) and len(r.due) == r.copies
        assert all(0 <= t <= 1 for t in r.due)
    assert len(got) == len(rows)
    assert target == pytest.approx(targets_of(sizes))
    assert all(abs(taken[s] - target[s]) <= 50 for s in sizes)


def test_training_order_repeats_rows_and_follows_the_schedule(documents):
    docs = documents(made_up(random.Random(10), 800))
    plan = {r.doc_id: r for r in plan_mix(docs).collect()}
    order = [r.doc_id for r in training_order(docs).collect()]
    assert sorted(order) == sorted(d for d, r in plan.items() for _ in range(r.copies))
    first = [min(plan[d].due) for d in dict.fromkeys(order)]
    assert first == sorted(first)


def test_empty_table(documents):
    none = documents([(1, "a")]).where("false")
    assert plan_mix(none).count() == 0 and training_order(none).count() == 0
