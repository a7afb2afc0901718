"""Strongly connected components of a subgraph that is known to fit in one task.

This module is pickled by value for the executors, so it must not import the rest of the library.
"""

from collections import defaultdict

import pyarrow as pa


def label_components(links: pa.Table) -> pa.Table:
    """Return ``id, member`` for each vertex in ``src, dst`` rows; ``member`` identifies its strongly connected component.

    Uses Kosaraju's algorithm: a forward depth-first search, then a backward search in reverse postorder.
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(
        links["src"].to_numpy().tolist(), links["dst"].to_numpy().tolist(), strict=True
    ):
        successors[src].append(dst)
        predecessors[dst].append(src)

    labels = {}
    for root in reversed(_compute_dfs_postorder(successors)):
        stack = [root]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = root
                stack.extend(predecessors[vertex])
    return pa.table({"id": list(labels), "member": list(labels.values())})


def _compute_dfs_postorder(successors: dict[int, list[int]]) -> list[int]:
    """Return the vertices in depth-first postorder. Empties the lists in ``successors`` in place."""
    postorder, visited = [], set()
    for start in list(successors):
        stack = [] if start in visited else [start]
        visited.add(start)
        while stack:
            if not successors[stack[-1]]:
                postorder.append(stack.pop())
            elif (target := successors[stack[-1]].pop()) not in visited:
                visited.add(target)
                stack.append(target)
    return postorder
