"""Near-duplicate vectors against all exact cosines, and the error bounds of the codes."""

from __future__ import annotations

import numpy as np
import pytest

from candlepath.llm import vector_dedup
from candlepath.llm.vector_dedup import encode, estimate, link_vectors, lower_bounds, unit


def test_estimates_are_unbiased_and_bounded():
    random = np.random.default_rng(1)
    base = random.normal(size=(400, 64))
    near = base + random.normal(size=(400, 64)) * 0.12
    a, b = unit(base), unit(near)
    signs, factors = encode(a)
    guess, exact = estimate(signs, factors, b), a @ b.T
    assert abs((guess - exact).mean()) < 0.002
    linked = exact >= 0.98
    assert linked.any() and (guess >= lower_bounds(factors, 64, 0.98)[:, None])[linked].all()


@pytest.mark.parametrize("block", [1024, 7])
def test_links_equal_all_exact_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)  # small blocks split every bucket
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random.normal(size=16) * 0.08 * (i % 5)).tolist(), i % 3) for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(9)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None, 1.0], 1), (304, rows[0][1], None), (305, [1.0], 1), (306, [], 1)]
    units = unit(np.array([r[1] for r in rows]))
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = ((units @ units.T >= 0.98) | np.eye(len(ids), dtype=bool)) & (labels[:, None] == labels)
    low = ids
    for _ in ids:
        low = np.where(linked, low, 10**6).min(1)
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1) - 1, low)} | {r[0]: (0, r[0], True) for r in odd}
    found = link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), spark).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want
