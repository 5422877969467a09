"""Test connected components against a reference implementation, with and without salted joins."""

import pytest

from tests.llm.corpus import reference_components
from tonewatch.llm.components import find_component_roots
from tonewatch.operators import joins
from tonewatch.storage import Scratch

# Hubs with the largest and smallest id in their component, a chain, a self-loop and a duplicate edge.
EDGES = [
    *((60, leaf) for leaf in range(60)),
    *((61, leaf) for leaf in range(62, 120)),
    *((node, node + 1) for node in range(119, 124)),
    (125, 125),
    (126, 127),
    (127, 126),
]


def collect_component_roots(spark, edges):
    with Scratch(spark, "components") as scratch:
        edges_df = spark.createDataFrame(edges, "node long, root long")
        return sorted(map(tuple, find_component_roots(edges_df, scratch).collect()))


@pytest.mark.parametrize(
    ("rows_per_task", "salted"), [(1_000, set()), (10, {"node", "root"})]
)
def test_joins_are_salted_only_for_skewed_keys(
    spark, monkeypatch, rows_per_task, salted
):
    salted_keys = set()
    original_join = joins.spread_join

    def spy_join(left, right, key, how):
        salted_keys.add(key)
        return original_join(left, right, key, how)

    monkeypatch.setattr(joins, "spread_join", spy_join)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    expected = enumerate(reference_components(list(range(128)), EDGES))
    assert collect_component_roots(spark, EDGES) == [
        (node, root) for node, root in expected if node != root
    ]
    assert salted_keys == salted


def test_empty_graph_returns_no_roots(spark):
    assert collect_component_roots(spark, []) == []
