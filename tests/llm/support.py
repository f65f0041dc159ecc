"""Naive reference implementations shared by several tests."""

from collections.abc import Iterable


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots |= {
            node: min_root
            for node, root in roots.items()
            if root == max_root != min_root
        }
    return roots
