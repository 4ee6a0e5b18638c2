"""Pure-Python reference implementation of connected components."""

from collections import defaultdict
from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(list)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return dict(sorted(component_by_node.items()))
