"""Hard negatives and their bounds, compared with scoring every pair."""

import numpy as np
import pytest

from shoplens.llm import hard_negatives


def brute_force(rows, every, positives, negatives):
    rows = {i: (label, np.floor(np.array(v, float) * 256)) for i, v, label in rows}
    out = []
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(v @ vector), i, lab) for i, (lab, v) in rows.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, j) for n, j, lab in scored if lab != label and 30 * -positive <= 100 * -n <= 90 * -positive]
            out += [(anchor, i, rank + 1, j, -positive, -n) for rank, (n, j) in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("most_rows", [1 << 20, 40])
def test_negatives_match_brute_force(spark, monkeypatch, most_rows):
    monkeypatch.setattr(hard_negatives, "MOST_ROWS", most_rows)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + random.normal(size=24) * 0.7).round(2).tolist(), i % 5) for i in range(900)]
    rows += [(900 + i, rows[10][1], i % 2) for i in range(40)]  # equal vectors: ties
    odd = [(2000, None, 1), (2010, [0.1, None], 1), (2020, [float("nan")] * 24, 1), (2030, [float("inf")] * 24, 1),
           (2040, rows[0][1], None), (None, rows[0][1], 1), rows[20]]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], "vec_id long, embedding array<float>, label int, id string")
    got = sorted(tuple(r) for r in hard_negatives.mine(table, every=10, positives=3, negatives=4).collect())
    assert got == brute_force([(i, np.float32(v), label) for i, v, label in rows], 10, 3, 4)
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_bounds_hold():
    random = np.random.default_rng(4)
    a, b = np.floor(random.normal(size=(2, 50, 37)) * 99)
    for parts in hard_negatives.LEVELS:
        (mean, rest), (other, around) = hard_negatives.summary(a, parts), hard_negatives.summary(b, parts)
        assert (np.abs(a @ b.T - mean @ other.T) <= rest @ around.T + 1e-3).all()
