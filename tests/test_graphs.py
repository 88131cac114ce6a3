"""Test components, longest paths, interval coverage and set similarity against brute force."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from runlens.operators import longest_path, similarity
from runlens.operators.components import connected_components
from runlens.operators.intervals import count_covering_intervals
from runlens.plans.runs import stage_critical_path
from tests.builders import make_df
from tests.compare import as_tuples, sorted_rows

NODE_SCHEMA = "graph string, node int, weight bigint, parents array<int>"


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_label(node_labels: Iterable[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def reference_critical_paths(nodes: list[tuple]) -> list[tuple]:
    paths = {}
    for graph, node, weight, parents in sorted(nodes, key=lambda row: row[:2]):
        parent_paths = [
            paths[graph, parent] for parent in parents or () if (graph, parent) in paths
        ]
        _, predecessor, _, length, _, depth = min(
            parent_paths,
            key=lambda path: (-path[3], path[1]),
            default=(graph, None, 0, 0, None, 0),
        )
        paths[graph, node] = (
            graph,
            node,
            weight,
            length + weight,
            predecessor,
            depth + 1,
        )
    return list(paths.values())


def test_connected_components_of_chain_star_and_random_graphs(spark, any_task_size):
    rng = Random(5)
    chain = rng.sample(range(150), 150)
    edges = [
        *(("chain", a, b) for a, b in zip(chain, chain[1:])),
        *(("star", 99, leaf) for leaf in range(60)),
        *(("random", *rng.sample(range(150), 2)) for _ in range(90)),
    ]
    edges_df = make_df(
        spark, [*edges, *edges[::4], ("loop", 1, 1)], "graph string, a bigint, b bigint"
    )
    labels = as_tuples(connected_components(edges_df, ["graph"]))
    pairs = [((graph, a), (graph, b)) for graph, a, b in edges]
    nodes = {node for pair in pairs for node in pair}
    assert len(labels) == len(nodes)
    assert group_by_label(
        ((g, node), (g, label)) for g, node, label in labels
    ) == reference_connected_components(nodes, pairs)


def test_longest_paths_with_ties_and_missing_parents(spark, any_task_size):
    rng = Random(8)
    nodes = [
        (graph, node, rng.randrange(3), rng.choice([None, *[[None, *parents]] * 9]))
        for graph in "ab"
        for node in rng.sample(range(-15, 50), 55)
        for parents in [[node + rng.randrange(-20, 3) for _ in range(3)]]
    ]
    result_df = longest_path.longest_paths(make_df(spark, nodes, NODE_SCHEMA))
    assert sorted_rows(result_df) == sorted_rows(reference_critical_paths(nodes))


def test_chain_spanning_many_blocks_takes_two_traversals(spark, tiny_tasks):
    nodes = [("chain", node, 2, [node - 1]) for node in range(20 * tiny_tasks)]
    with mock.patch.object(longest_path, "_walk", wraps=longest_path._walk) as walk_spy:
        result_df = longest_path.longest_paths(make_df(spark, nodes, NODE_SCHEMA))
    assert sorted_rows(result_df) == sorted_rows(reference_critical_paths(nodes))
    assert walk_spy.call_count == 2


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir"])
def test_critical_paths_of_event_logs(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    lines = pq.read_table(f"{data_dir}/event_log_lines.parquet").to_pylist()
    stages = {}
    for line in sorted(lines, key=lambda line: (line["roll_no"], line["line_no"])):
        try:
            event = json.loads(line["line"])
        except ValueError:
            continue
        stage_info = event.get("Stage Info", {})
        if (
            event["Event"] == "SparkListenerStageCompleted"
            and stage_info["Stage ID"] is not None
        ):
            start = stage_info.get("Submission Time")
            end = stage_info.get("Completion Time")
            duration_ms = (
                max(end - start, 0)
                if isinstance(start, int) and isinstance(end, int)
                else 0
            )
            stages[line["run_id"], stage_info["Stage ID"]] = (
                duration_ms,
                stage_info["Parent IDs"],
            )
    paths = reference_critical_paths([(*key, *stage) for key, stage in stages.items()])
    end_stage_by_run = {
        path[0]: path[1] for path in sorted(paths, key=lambda path: (path[3], -path[1]))
    }
    expected = [(*path, end_stage_by_run[path[0]] == path[1]) for path in paths]
    assert sorted_rows(stage_critical_path(spark, data_dir)) == sorted_rows(expected)


def test_covering_intervals(spark, any_task_size):
    rng = Random(2)
    intervals = [
        (
            rng.choice("aab"),
            start,
            start + rng.choice([-1, 0, 1, 7, 8, 60, 2**40]),
            rank,
        )
        for rank, start in enumerate(rng.choices(range(130), k=150))
    ]
    points = [
        (key, point) for key in "abc" for point in (None, 2**40, 2**41, *range(-2, 200))
    ]
    result_df = count_covering_intervals(
        make_df(spark, points, "key string, at bigint"),
        make_df(spark, intervals, "key string, first bigint, last bigint, rank int"),
        ["key"],
    )
    expected = []
    for key, point in points:
        ranks = [
            r
            for k, a, b, r in intervals
            if k == key and point is not None and a <= point <= b
        ]
        expected.append((key, point, len(ranks), max(ranks, default=None)))
    assert sorted_rows(result_df) == sorted_rows(expected)


def assert_groups_match_brute_force(
    spark, token_sets: dict[str, set], threshold: Fraction
) -> None:
    rows = [
        (item, str(token)) for item, tokens in token_sets.items() for token in tokens
    ]
    tokens_df = make_df(spark, rows + rows[::5], "item string, token string")
    actual = as_tuples(similarity.group_by_similarity(tokens_df, threshold))
    edges = [
        (a, b)
        for a, b in combinations(token_sets, 2)
        if len(token_sets[a] & token_sets[b])
        >= threshold * len(token_sets[a] | token_sets[b])
    ]
    assert sorted(row[:2] for row in actual) == sorted(
        (i, len(s)) for i, s in token_sets.items()
    )
    assert group_by_label(
        (item, label) for item, _, label in actual
    ) == reference_connected_components(token_sets, edges)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(2, 3)], ids=str)
@pytest.mark.parametrize("crowded", [False, True])
def test_similarity_groups_match_brute_force(spark, threshold, crowded):
    rng = Random(4)
    token_sets = {
        f"random-{n}": set(rng.sample(range(45), rng.randrange(1, 7)))
        for n in range(130)
    }
    token_sets |= {f"alike-twin-{n}": {"x", "y", f"only-{n}"} for n in range(3)}
    token_sets |= {f"lone-twin-{n}": {"z", f"own-{n}"} for n in range(3)}
    token_sets |= {f"linked-twin-{n}": {"hub", f"mine-{n}"} for n in range(3)} | {
        "": {"hub"}
    }
    with mock.patch.object(similarity, "_is_crowded", return_value=crowded):
        with mock.patch.object(similarity, "_ANCHORS_PER_SLICE", 2):
            assert_groups_match_brute_force(spark, token_sets, threshold)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    rng = Random(6)
    token_sets = {f"copy-{n}": set(rng.sample(range(30), 25)) for n in range(600)}
    with mock.patch.object(
        similarity, "_verify", wraps=similarity._verify
    ) as verify_spy:
        assert_groups_match_brute_force(spark, token_sets, Fraction(1, 2))
    candidate_count = sum(call.args[0].count() for call in verify_spy.call_args_list)
    assert candidate_count < 40 * len(token_sets)
