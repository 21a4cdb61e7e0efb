"""Near-duplicate vectors against all cosines, and how many pairs are looked at."""

import numpy as np
from pyspark.sql import functions as F

from quayside.llm.embedding_dedup import _cells, link_vectors


def test_links_components_and_kept_equal_all_cosines(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 32))
    rows = [(i, (centres[i % 60] + 0.11 * draw.normal(size=32)).tolist(), int(i % 60 % 3)) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    x = np.array([np.float32(v) for _, v, _ in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    np.fill_diagonal(links, False)
    root = np.array([r[0] for r in rows])
    while (lower := np.minimum(root, np.where(links, root, 1 << 30).min(axis=1))).tolist() != root.tolist():
        root = lower
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    want = {r[0]: (int(n), int(c), r[0] == c) for r, n, c in zip(rows, links.sum(axis=1), root)}
    assert links.sum() > 200 and sum(got[i] == w for i, w in want.items()) >= 0.99 * len(want)


def test_vectors_that_are_only_related_rarely_meet(spark):
    draw = np.random.default_rng(5)
    common = draw.normal(size=64)
    rows = [(i, (1.2 * common + draw.normal(size=64)).tolist(), 1) for i in range(3000)]  # mean cosine about 0.6
    cells = _cells(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    pairs = cells.select(F.explode("cells").alias("c")).groupBy("c").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert pairs < 0.02 * len(rows) ** 2 / 2
