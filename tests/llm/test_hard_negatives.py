"""Hard negatives against all scores, with ties, copies and rows that take no part."""

import numpy as np
import pytest

from quayside.llm import hard_negatives
from quayside.llm.hard_negatives import mine_hard_negatives


def mined(rows, every):
    """The plain definition: every anchor with every row."""
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, v, label in rows:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in rows)
        for p, i in [(-s, i) for s, i, other in scores if other == label and i != a][:5]:
            window = [(-s, n) for s, n, other in scores if other != label and 80 * p <= -100 * s <= 100 * p]
            out.update((a, i, k, n, p, s) for k, (s, n) in enumerate(window[:5], 1))
    return out


@pytest.mark.parametrize("spread, block", [(1.0, 16_384), (0.1, 7)])
def test_equal_to_all_scores(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 60)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 5))
    vectors = [(centres[i % 4] + spread * draw.normal(size=5)).tolist() for i in range(300)]
    rows = [(i, v, int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], i % 3) for i in range(40)]  # equal vectors: ties go by id
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 5, 1), (2030, vectors[1], None),
             (None, vectors[1], 1), (2040, [0.0] * 5, 2), (2050, [], 2), (2060, [1.0, 2.0], 0)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, label int, cell int")
    got = mine_hard_negatives(frame.union(frame.where("vec_id = 20")), every=10).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == mined(rows, 10)
    assert mine_hard_negatives(frame.where("false")).count() == 0


def test_cells_without_a_chance_are_not_visited():
    draw = np.random.default_rng(0)
    sample = [(i, 0, (100 * (i % 4) + draw.normal(size=4)).tolist()) for i in range(200)]
    index = hard_negatives.MultiIndex(sample)
    index.radii, index.blocks = [np.full(len(w), 10.0) for w in index.words], dict.fromkeys(range(256), 1)
    anchor = np.full(4, 300.0)
    assert 0 < len(index.visit(anchor, 340_000.0)) < len(index.visit(anchor, -np.inf))
