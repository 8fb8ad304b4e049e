"""Vector searches against brute force on made-up embeddings."""

import numpy as np
import pytest

from shelfstats.llm.components import connected_components
from shelfstats.llm.top_scores import top_scores
from shelfstats.llm.vector_graph import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, row int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    found = rng.normal(size=(300, 8)).astype(np.float32)
    found[40:90] = found[0] + 0.05 * rng.normal(size=(50, 8))
    found[90:95] = found[1]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [1.0, None] * 4, 0), (903, [float("nan")] * 8, 0), (904, [1.0], 0)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA).cache()


def test_top_scores_equal_brute_force(table, vectors):
    rows = top_scores(table, table.where("vec_id % 50 = 0"), k=5, scale=16).collect()
    whole = np.floor(16 * vectors.astype(float)).astype(int)
    for query in range(0, 300, 50):
        scores = [(-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query] + ([(0, 901)] if query != 901 else [])
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert found == [(k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5])]


def test_near_duplicates_equal_brute_force(table, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = {r["vec_id"]: r for r in near_duplicates(table).collect()}
    assert [rows[i]["n_links"] for i in range(300)] == links.tolist()
    assert all(rows[i]["component_id"] == 0 for i in range(40, 90) if unit[i] @ unit[0] >= 0.95)
    assert all((rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (0, i, True) for i in range(900, 905))


def test_empty_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_scores(none, none).count() == near_duplicates(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(10, 30)] + [(50, i) for i in range(60, 80)] + [(5, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys([50, *range(60, 80)], 50)}
