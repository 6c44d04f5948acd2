"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Hashable, Iterable


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, which includes the node itself."""
    components: dict[Hashable, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components
