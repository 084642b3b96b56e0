import random

import pytest
from pyspark.sql.types import StringType

from annals import settings
from annals.operators.components import connected_components
from annals.sources.tables import schema_of, create_local_df
from tests.support import assert_same_rows, configured


def brute_force_components(edges):
    components = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return [
        {"node": n, "group_id": min(c), "group_size": len(c)}
        for n, c in components.items()
    ]


@pytest.mark.parametrize(
    "links_per_task", [1_000, 40], ids=["one_pass", "several_passes"]
)
def test_finds_components_in_chains_stars_and_cycles(spark, links_per_task):
    rng = random.Random(5)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    edges += [("hub", f"ray{n}") for n in range(200)]
    edges += [(f"loop{n}", f"loop{(n + 1) % 7}") for n in range(7)] * 2
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(120)]
    edges += [("self", "self"), ("half", None), ("～", "\U0001f695")]
    schema = schema_of(a=StringType(), b=StringType())
    edges_df = create_local_df(spark, [{"a": a, "b": b} for a, b in edges], schema)
    with configured(spark, {settings.LINKS_PER_TASK.name: links_per_task}):
        assert_same_rows(connected_components(edges_df), brute_force_components(edges))
