"""Vector links against all cosines."""

from __future__ import annotations

import numpy as np

from revpulse.llm import similar_vectors


def test_links_and_groups(spark):
    # Made-up vectors: noisy and exact copies, other labels, scaled copies, and unusable ones.
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        base = rng.normal(size=12)
        for k in range(rng.integers(1, 9)):
            v = base + rng.normal(size=12) * rng.choice([0, 0.05, 0.15, 0.3])
            rows.append((len(rows), int(rng.integers(2)), [float(x) for x in np.float32(v * rng.choice([1, 1, 3]))]))
    sound = list(rows)
    odd = [None, [], [0.0] * 12, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows += [(len(rows) + i, 0, v) for i, v in enumerate(odd)] + [(900, None, rows[0][2]), (901, 0, [1.0, 2.0]), (902, 0, [1.0, 2.0])]
    sound += rows[-2:]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, label, u) in enumerate(sound):
        for b, other, v in sound[:i]:
            if label == other and len(u) == len(v) and np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98:
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert sum(links.values()) > 50
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    for block_rows in (4096, 20):
        got = similar_vectors.similar_vectors(frame, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {d: (links[d], find(d)) for d in root}
        assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
