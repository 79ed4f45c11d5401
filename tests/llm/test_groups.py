"""Test the connected components of a single tile against a reference union-find."""

import numpy as np
import pytest

from callcycle.llm.groups import find_tile_components
from tests.llm.support import find_connected_components


@pytest.mark.parametrize("density", [0, 0.01, 0.04, 0.2, 1])
@pytest.mark.parametrize("one_block", [False, True])
def test_tile_components_match_union_find(density, one_block):
    rng = np.random.default_rng(2)
    for _ in range(40):
        row_ids, col_ids = np.split(rng.permutation(70) - 20, [30])
        col_ids = row_ids if one_block else col_ids
        adjacency = (rng.random((len(row_ids), len(col_ids))) < density) & (
            row_ids[:, None] != col_ids
        )
        edges = [
            (row_ids[row], col_ids[column]) for row, column in np.argwhere(adjacency)
        ]
        actual = dict(zip(*find_tile_components(row_ids, col_ids, adjacency)))
        assert actual == find_connected_components(np.unique(edges), edges)
