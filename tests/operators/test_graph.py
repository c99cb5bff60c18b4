import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_column
from tonewatch.operators.graph import connected_components, page_rank
from tonewatch.sources.scratch import new_scratch_folder

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def test_page_rank_is_within_one_percent_of_exact_solution():
    rng = random.Random(0)
    star = [(0, leaf, 1) for leaf in range(1, 300)]
    chain = [(a, b, rng.choice([1, 1000])) for a, b in pairwise(range(299, 330))]
    edges = [*star, *chain, (330, 331, 5000)]
    weights = np.zeros((332, 332))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    exact_ranks = np.linalg.solve(
        np.eye(332) - 0.85 * weights / weights.sum(0), np.full(332, 0.15 / 332)
    )

    ranks = page_rank(make_df("a int, b int, weight bigint", edges))
    assert collect_column(ranks, "rank", "node") == pytest.approx(exact_ranks, rel=0.01)
    assert collect_column(ranks, "neighbours", "node") == list(
        np.count_nonzero(weights, axis=0)
    )


def test_connected_components_handles_long_chains():
    nodes = random.Random(0).sample(range(1000), 230)
    chain = nodes[:200]
    star = nodes[200:228]
    pair = nodes[228:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), tuple(pair)]
    assert_same_rows(
        connected_components(make_df("a int, b int", edges)),
        [
            (node, min(component), len(component))
            for component in (chain, star, pair)
            for node in component
        ],
    )


def test_intermediate_tables_are_cleaned_up(spark):
    scratch_root = Path(urlparse(new_scratch_folder(spark, "any").path).path).parent
    existing_dirs = set(scratch_root.glob("tonewatch-*"))
    edges = make_df("a int, b int, weight bigint", [(1, 2, 1)])
    assert (
        page_rank(edges).count()
        == connected_components(edges.drop("weight")).count()
        == 2
    )
    new_dirs = set(scratch_root.glob("tonewatch-*")) - existing_dirs
    dir_labels = (
        path.name.removeprefix("tonewatch-").rpartition("-")[0] for path in new_dirs
    )
    assert sorted(dir_labels) == ["hot-keys", "ranks", "roots"]


def test_empty_graph_returns_empty_results():
    edges = make_df("a int, b int, weight bigint", [])
    assert page_rank(edges).isEmpty()
    assert connected_components(edges.drop("weight")).isEmpty()
