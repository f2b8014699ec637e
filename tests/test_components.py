"""Connected components on shapes that need many rounds."""

from __future__ import annotations

from airq.operators.components import connected_components


def test_a_long_chain_with_shuffled_ids_is_one_component(spark):
    chain = [0, *range(200, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in [*chain, 900]], "node long")
    got = {r["node"]: r["component"] for r in connected_components(edges, nodes).collect()}
    assert got == {**dict.fromkeys(chain, 0), 900: 900}
