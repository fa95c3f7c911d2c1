"""Connected components against a plain search, on small and on large plans."""

from __future__ import annotations

import random

import pytest

from epiclime.llm import components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


@pytest.mark.parametrize("broadcast_links", [0, components.BROADCAST_LINKS])
def test_components_with_a_hot_node_and_a_long_path(spark, monkeypatch, broadcast_links):
    monkeypatch.setattr(components, "BROADCAST_LINKS", broadcast_links)
    rng = random.Random(1)
    links = [(5000, i) for i in range(1000, 1500)] + [(i, i + 1) for i in range(60)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
    links = [(a, b) for a, b in links if a != b]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.select("node", "component").collect()) == smallest_reachable(links)
