"""Near-duplicate vectors against all pairs, on small made-up vectors with odd ones among them."""

import numpy as np

from tablewright.llm import embeddings


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 40)
    monkeypatch.setattr(embeddings, "SKETCH_ROWS", 50)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 25)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 24))
    near = np.repeat(centres[:10], 12, axis=0) + 0.2 * draw.standard_normal((120, 24))
    vectors = np.concatenate([centres, near, centres[:5] * 3])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [float("inf")] + [1.0] * 23]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist() + odd)] + [(0, vectors[0].tolist())], "vec_id long, embedding array<double>, n long".replace(", n long", ""))
    every = np.concatenate([vectors, vectors[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = embeddings.near_duplicate_vectors(table, recall=0.999).collect()
    got = {r.vec_id: r for r in rows}
    assert len(rows) == len(vectors) + len(odd) + 1
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.98 * linked[:-1].sum() <= found <= linked[:-1].sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    first = len(vectors)
    assert [got[first + k].n_links for k in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert got[first + 6].component_id == first + 5 and not got[first + 6].kept and got[first].kept
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_plan_reaches_the_recall():
    """Pairs at exactly the threshold meet in a table and collide often enough."""
    draw = np.random.default_rng(0)
    one = draw.standard_normal((4000, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    two = 0.9 * one + 0.19 ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    for rows in (10, 100_000, 10_000_000):
        plan = embeddings.plan_for(rows, 0.9, 0.99)
        pairs = np.stack([embeddings.sketches(one, plan), embeddings.sketches(two, plan)], 1)
        found = sum(any(len(i) for table in range(plan.tables) for i, _ in embeddings.colliding_pairs(pair, table, plan)) for pair in pairs[:1500])
        assert found >= 0.98 * 1500


def test_a_pair_counts_in_one_table_only():
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.standard_normal((20, 16)), 6, axis=0) + 0.1 * draw.standard_normal((120, 16))
    plan = embeddings.plan_for(10_000, 0.9, 0.99)
    own = embeddings.sketches(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), plan)
    pairs = [tuple(sorted(p)) for table in range(plan.tables) for i, j in embeddings.colliding_pairs(own, table, plan) for p in zip(i.tolist(), j.tolist())]
    assert len(pairs) == len(set(pairs)) >= 250
