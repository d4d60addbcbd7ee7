"""Test the graph algorithms against single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_events, make_df, message, collect_sorted_rows
from tests.comparing import connect
from tests.watching import (
    shuffles_of_this_thread,
    snapshots_of_this_thread,
    make_no_broadcast_session,
)
from tidegauge.graph.chains import find_chain_ends
from tidegauge.graph.communities import detect_communities
from tidegauge.graph.components import connected_components
from tidegauge.graph.cores import compute_core_numbers
from tidegauge.graph.distances import distance_to_nearest
from tidegauge.graph.influence import compute_pagerank
from tidegauge.graph.links import (
    Graph,
    build_contact_edges,
    build_message_edges,
    get_messenger_users,
    build_mutual_edges,
)
from tidegauge.graph.triangles import count_triangles
from tidegauge.plans import contacts

pytestmark = pytest.mark.usefixtures("concurrently")

HUB = 2**63 - 1
SMALL_HUB_DEGREE = 20


def make_bidirectional_edges(pairs) -> list[tuple]:
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def make_corner_case_edges() -> list[tuple]:
    """Build long chains, a cycle, a hub, cliques, one-way edges, self-loops and null user IDs."""
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1600), 600)
    mutual = [
        *pairwise([1, *chain]),
        *pairwise([2, *range(2000, 2040), 11]),
        *pairwise([3, *range(2100, 2105), 3]),
        *pairwise([*range(3000, 3009), 3000]),
        *pairwise(range(4000, 4100)),
        *combinations(range(1, 7), 2),
        *combinations(range(10, 14), 2),
        *((HUB, user) for user in range(100, 190)),
        *((rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(150)),
        (-(2**63), 0),
    ]
    one_way = [(rng.randrange(100, 260), rng.randrange(100, 260)) for _ in range(200)]
    return (
        make_bidirectional_edges(mutual)
        + one_way * 2
        + [(7, 7), (8, None), (None, 9), (None, None)]
    )


def make_random_edges(rng: random.Random) -> list[tuple]:
    """Build 60 disjoint graphs of varying density, with some edges subdivided into chains."""
    edges = []
    for graph_index in range(60):
        base_id, size = graph_index * 10_000, rng.randrange(2, 40)
        for _ in range(int(size * rng.choice([0.6, 1, 1.3, 2, 4]))):
            src = base_id + rng.randrange(size)
            dst = base_id + rng.randrange(size) if rng.random() < 0.7 else base_id
            length = rng.choice([0] * 12 + [1, 3, 40] if graph_index % 4 == 0 else [0])
            interior_nodes = [
                base_id + rng.randrange(100, 10_000) for _ in range(length)
            ]
            edges += pairwise([src, *interior_nodes, dst])
    return make_bidirectional_edges(edges)


def build_adjacency(edges, *, mutual: bool) -> dict[int, set[int]]:
    valid_edges = {(a, b) for a, b in edges if None not in (a, b) and a != b}
    adjacency = defaultdict(set)
    for a, b in valid_edges:
        if not mutual or (b, a) in valid_edges:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return dict(adjacency)


def search(adjacency, sources) -> dict[int, tuple[int, int]]:
    visited = frontier = {user: (0, user) for user in sources}
    while frontier:
        candidates = defaultdict(list)
        for user, (hops, source) in frontier.items():
            for neighbor in adjacency.get(user, ()):
                candidates[neighbor].append((hops + 1, source))
        frontier = {
            user: min(paths)
            for user, paths in candidates.items()
            if user not in visited
        }
        visited = visited | frontier
    return visited


def expected_components(edges) -> list[tuple]:
    adjacency = build_adjacency(edges, mutual=True)
    rows = {}
    for user in sorted({user for edge in edges for user in edge} - {None}):
        if user not in rows:
            members = search(adjacency, [user])
            rows |= {member: (member, user, len(members)) for member in members}
    return sorted(rows.values())


def expected_distances(edges, targets) -> list[tuple]:
    adjacency = build_adjacency(edges, mutual=True)
    distances = search(adjacency, set(targets) & set(adjacency))
    return sorted((user, *distances.get(user, (None, None))) for user in adjacency)


def expected_cores(edges) -> list[tuple]:
    adjacency = build_adjacency(edges, mutual=False)
    remaining_degrees = {user: len(neighbors) for user, neighbors in adjacency.items()}
    rows, core = [], 0
    while remaining_degrees:
        user = min(remaining_degrees, key=remaining_degrees.get)
        core = max(core, remaining_degrees.pop(user))
        rows.append((user, len(adjacency[user]), core))
        for neighbor in adjacency[user] & remaining_degrees.keys():
            remaining_degrees[neighbor] -= 1
    return sorted(rows)


def expected_pagerank(edges) -> dict[int, float]:
    users = sorted(build_adjacency(edges, mutual=False))
    index = {user: position for position, user in enumerate(users)}
    weights = np.zeros((len(users), len(users)))
    for a, b in edges:
        if None not in (a, b) and a != b:
            weights[index[a], index[b]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition, np.full(len(users), 0.15)
    )
    return dict(zip(users, scores, strict=True))


def validate_and_compute_modularity(edges, result) -> float:
    """Assert that the community assignment is valid and return its modularity."""
    adjacency = build_adjacency(edges, mutual=True)
    assert [row[:2] for row in result] == sorted(
        (u, len(neighbors)) for u, neighbors in adjacency.items()
    )
    communities = defaultdict(set)
    for user, _, community in result:
        communities[community].add(user)
    total_degree = sum(map(len, adjacency.values()))
    modularity = 0.0
    for label, members in communities.items():
        subgraph = {user: adjacency[user] & members for user in members}
        assert label == min(members)
        assert search(subgraph, [label]).keys() == members
        modularity += sum(map(len, subgraph.values())) / total_degree
        modularity -= (
            sum(len(adjacency[user]) for user in members) / total_degree
        ) ** 2
    return modularity


def make_messages_df(spark, edges):
    return make_events(spark, messages=[message(None, a, b) for a, b in edges]).messages


@pytest.fixture(scope="module")
def odd_messages(spark):
    return make_messages_df(spark, make_corner_case_edges())


@pytest.fixture(scope="module")
def friends(odd_messages):
    return Graph(build_mutual_edges(odd_messages), SMALL_HUB_DEGREE)


@pytest.fixture(scope="module")
def acquaintances(odd_messages):
    return Graph(build_contact_edges(odd_messages), SMALL_HUB_DEGREE)


@pytest.fixture(scope="module")
def stored_arcs(small):
    with connect(small) as connection:
        return connection.sql(
            "SELECT user_id, receiver_id FROM message_actions"
        ).fetchall()


def test_hub_salting_does_not_drop_or_duplicate_edges(friends):
    assert friends.hubs == {HUB: 5}
    sent = friends.send(friends.nodes.select("user_id", "degree"))
    assert collect_sorted_rows(sent, "src", "dst") == collect_sorted_rows(
        friends.arcs, "src", "dst"
    )


def test_chain_ends_exclude_interior_nodes_and_cycles(spark):
    edges = [*pairwise(range(1, 6)), *pairwise([10, 11, 12, 10])]
    ends = collect_sorted_rows(
        find_chain_ends(
            Graph(
                build_mutual_edges(
                    make_messages_df(spark, make_bidirectional_edges(edges))
                )
            )
        )
    )
    assert ends == sorted(
        (u, end, abs(u - end)) for u in range(1, 6) for end in (1, 5) if u != end
    )


def test_components_on_corner_case_graph(friends, odd_messages):
    result = connected_components(friends, get_messenger_users(odd_messages))
    assert collect_sorted_rows(result) == expected_components(make_corner_case_edges())


def test_distances_on_corner_case_graph(spark, friends):
    targets = [None, 4, 5, 2030, 2020, 3004, 150, 151, 151, 999_999]
    result = distance_to_nearest(
        friends, make_df(spark, zip(targets), "user_id bigint")
    )
    assert collect_sorted_rows(result) == expected_distances(
        make_corner_case_edges(), targets
    )


def test_core_numbers_on_corner_case_graph(acquaintances):
    assert collect_sorted_rows(compute_core_numbers(acquaintances)) == expected_cores(
        make_corner_case_edges()
    )


def test_core_numbers_on_dense_graph_with_long_branching_tail(spark):
    rng = random.Random(5)
    edges = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if rng.random() < (a * b / 90**2) ** 0.7
    ]
    edges += pairwise(range(89, 400))
    edges += [(user, -user) for user in range(90, 400)]
    graph = Graph(build_contact_edges(make_messages_df(spark, edges)))
    assert collect_sorted_rows(compute_core_numbers(graph)) == expected_cores(edges)


def test_core_numbers_far_below_node_degrees(spark):
    edges = list(product(range(20), range(100, 700)))
    graph = Graph(build_contact_edges(make_messages_df(spark, edges)))
    assert collect_sorted_rows(compute_core_numbers(graph)) == expected_cores(edges)


def test_cycle_keeps_core_number_after_long_tail_is_pruned(spark):
    edges = [*pairwise([1, 2, 3, 1]), *pairwise(range(3, 100))]
    graph = Graph(build_contact_edges(make_messages_df(spark, edges)))
    assert collect_sorted_rows(
        compute_core_numbers(graph).where("core_number = 2"), "user_id"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("algorithm", ["distances", "cores"])
def test_high_diameter_graph_retains_one_snapshot_with_one_row_per_user(
    spark, algorithm
):
    pairs = list(product(range(-3000, -2995), range(-2995, 0)))
    pairs += [(user, user + step) for user in range(-2, 44) for step in (1, 2)]
    # Unreachable cliques whose core number equals the level still being peeled in the strip above.
    pairs += [
        pair
        for start in range(1000, 2000, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    edges = make_bidirectional_edges(pairs)
    graph = Graph(build_mutual_edges(make_messages_df(spark, edges)))
    n_users = graph.nodes.count() - (1000 if algorithm == "distances" else 0)
    with snapshots_of_this_thread() as (sizes, retained_snapshots):
        if algorithm == "distances":
            result = distance_to_nearest(
                graph, make_df(spark, [(-3000,)], "user_id bigint")
            )
            assert collect_sorted_rows(result) == expected_distances(edges, [-3000])
        else:
            assert collect_sorted_rows(compute_core_numbers(graph)) == expected_cores(
                edges
            )
    assert [snapshot.rows.count() for snapshot in retained_snapshots] == [n_users]
    assert max(sizes[-2:]) < 300


def test_random_graphs(spark):
    rng = random.Random(0)
    edges = make_random_edges(rng)
    messages = make_messages_df(spark, edges)
    graph = Graph(build_mutual_edges(messages), hub_degree=8)
    targets = rng.sample(sorted({user for user, _ in edges}), 50)
    distances = distance_to_nearest(
        graph, make_df(spark, zip(targets), "user_id bigint")
    )
    components = connected_components(graph, get_messenger_users(messages))
    assert collect_sorted_rows(distances) == expected_distances(edges, targets)
    assert collect_sorted_rows(components) == expected_components(edges)
    assert collect_sorted_rows(compute_core_numbers(graph)) == expected_cores(edges)


def test_triangle_counts_on_corner_case_graph(acquaintances):
    adjacency = build_adjacency(make_corner_case_edges(), mutual=False)
    expected = [
        (
            user,
            len(neighbors),
            sum(b in adjacency[a] for a, b in combinations(neighbors, 2)),
        )
        for user, neighbors in sorted(adjacency.items())
    ]
    assert (
        collect_sorted_rows(
            count_triangles(acquaintances), "user_id", "degree", "triangles"
        )
        == expected
    )


def test_pagerank_on_corner_case_graph(odd_messages):
    scores = dict(
        collect_sorted_rows(
            compute_pagerank(Graph(build_message_edges(odd_messages), SMALL_HUB_DEGREE))
        )
    )
    assert scores == pytest.approx(
        expected_pagerank(make_corner_case_edges()), rel=0.01
    )


def test_pagerank_iterations_exclude_dangling_nodes(spark):
    edges = [
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 10),
        *((1, user) for user in range(10, 610)),
    ]
    graph = Graph(
        build_message_edges(make_messages_df(make_no_broadcast_session(spark), edges))
    )
    with shuffles_of_this_thread() as shuffles:
        scores = dict(collect_sorted_rows(compute_pagerank(graph)))
    assert scores == pytest.approx(expected_pagerank(edges), rel=0.01)
    assert len(edges) < sum(shuffles) < 8 * len(edges)


def test_communities_do_not_depend_on_row_order(friends, odd_messages):
    result = collect_sorted_rows(detect_communities(friends))
    assert validate_and_compute_modularity(make_corner_case_edges(), result) > 0.7
    shuffled = odd_messages.repartition(3, F.rand(1))
    assert (
        collect_sorted_rows(detect_communities(Graph(build_mutual_edges(shuffled))))
        == result
    )


def test_communities_recover_planted_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 10)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += pairwise(clique[0] for clique in cliques)
    result = collect_sorted_rows(
        detect_communities(
            Graph(
                build_mutual_edges(
                    make_messages_df(spark, make_bidirectional_edges(edges))
                )
            )
        )
    )
    assert Counter(row[2] for row in result) == {clique[0]: 6 for clique in cliques}


def test_communities_on_large_dense_clusters(spark):
    rng = random.Random(4)
    pairs = combinations(range(480), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.4 if a // 60 == b // 60 else 0.003)
    ]
    result = collect_sorted_rows(
        detect_communities(
            Graph(
                build_mutual_edges(
                    make_messages_df(spark, make_bidirectional_edges(edges))
                )
            )
        )
    )
    assert (
        validate_and_compute_modularity(make_bidirectional_edges(edges), result) > 0.7
    )


def test_components_on_stored_messages(spark, small, stored_arcs):
    assert collect_sorted_rows(
        contacts.contact_components(spark, small)
    ) == expected_components(stored_arcs)


def test_distances_on_stored_messages(spark, small, stored_arcs):
    with connect(small) as connection:
        active_users = connection.sql(
            "SELECT user_id FROM feed_actions WHERE time::DATE = '2024-01-29'"
        )
        targets = [user for (user,) in active_users.fetchall()]
    result = contacts.distance_to_feed_users(spark, small)
    assert collect_sorted_rows(result) == expected_distances(stored_arcs, targets)


def test_core_numbers_on_stored_messages(spark, small, stored_arcs):
    assert collect_sorted_rows(contacts.contact_cores(spark, small)) == expected_cores(
        stored_arcs
    )


def test_pagerank_on_stored_messages(spark, small, stored_arcs):
    scores = dict(collect_sorted_rows(contacts.contact_influence(spark, small)))
    assert scores == pytest.approx(expected_pagerank(stored_arcs), rel=0.01)


def test_communities_on_stored_messages(spark, small, stored_arcs):
    result = collect_sorted_rows(contacts.contact_communities(spark, small))
    assert validate_and_compute_modularity(stored_arcs, result) > 0.7


@pytest.mark.parametrize(
    "plan",
    [
        contacts.contact_components,
        contacts.contact_influence,
        contacts.contact_cores,
        contacts.contact_communities,
        contacts.distance_to_feed_users,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, plan):
    assert plan(spark, empty).isEmpty()
