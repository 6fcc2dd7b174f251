"""Connected components: long chains, hubs and loops."""

from __future__ import annotations

from ledgerlake.llm.spread import join_spread
from ledgerlake.operators import components
from ledgerlake.operators.components import connected_components
from ledgerlake.session import checkpoint


def test_chain_hub_and_loop(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1050)] + [(5000, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1050)} | {5000: 5000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_node_table_is_broadcast(spark, monkeypatch):
    """Node tables grow with the graph, so no join may hold one in the driver, however small its file is."""
    plans = []

    def noted(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpoint(table)

    monkeypatch.setattr(components, "checkpoint", noted)
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long")
    assert components.connected_components(edges).count() == 51
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_spread_groups_are_not_broadcast(spark):
    """Groups are repeated for each part of a key, which a small file does not show."""
    rows = checkpoint(spark.range(100).selectExpr("id", "id % 7 as key"))
    groups = checkpoint(spark.range(5).selectExpr("id as key", "id * 10 as value"))
    joined = join_spread(rows, groups, ["key"], "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.value) for r in joined.collect()} == {(i, i % 7 * 10 if i % 7 < 5 else None) for i in range(100)}
