"""Near-duplicate embeddings against all pairs. The small vectors are made up for the tests."""

import numpy as np
import pytest

from barsmith.llm import embeddings
from barsmith.llm.components import connected_components
from barsmith.llm.embeddings import embedding_duplicates, near_embeddings


def all_pairs(rows, similarity=0.93):
    """{id: (links, component)} from every pair of usable vectors."""
    usable = {}
    for vec_id, vector, label in rows:
        x = np.array([np.nan if v is None else v for v in vector], float) if vector is not None else np.array([])
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            usable[vec_id] = (label, len(x), x / np.linalg.norm(x))
    near = {r[0]: {r[0]} for r in rows}
    for key in {v[:2] for v in usable.values()}:
        ids = [i for i, v in usable.items() if v[:2] == key]
        x = np.stack([usable[i][2] for i in ids])
        for a, b in zip(*np.nonzero(x @ x.T >= similarity)):
            near[ids[a]].add(ids[b])
    component = {i: i for i in near}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            least = min(component[j] for j in others)
            if least < component[i]:
                component[i], changed = least, True
    return {i: (len(others) - 1, component[i]) for i, others in near.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stored_embeddings(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    expected = all_pairs(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == expected.keys()
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert np.mean([got[i] == expected[i] for i in got]) >= 0.99


def test_odd_rows_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 3)
    nan = float("nan")
    rows = [(i, [1.0, 0.01 * i, 0.0], 1) for i in range(12)]
    rows += [(20, None, 1), (21, [0.0, 0.0, 0.0], 1), (22, [nan, 1.0, 0.0], 1), (23, [1.0, None, 0.0], 1), (24, [1.0, 0.0, 0.0], None), (25, [], 1),
             (26, [1.0, 0.0], 1), (27, [1e300, 0.0, 0.0], 1), (28, [1.0], 1), (29, [2.0], 1)]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, row int")
    out = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(frame).collect()}
    assert out == all_pairs(rows)
    assert near_embeddings(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
