"""Expected near-duplicate search results, computed from a dense adjacency matrix."""

from collections import Counter

import numpy as np


def expected_components(ids: list[int | None], adjacency: np.ndarray) -> Counter:
    """Return a multiset of each row's id, degree and component id (the smallest reachable id)."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    component_ids = [
        min(
            (ids[node] for node in np.flatnonzero(row) if ids[node] is not None),
            default=None,
        )
        for row in reachable
    ]
    return Counter(zip(ids, adjacency.sum(axis=1).tolist(), component_ids, strict=True))
