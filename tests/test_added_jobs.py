"""Small hand-written cases of the newer trend, graph and timeline operators."""

import datetime as dt
import re

import numpy as np

from flockstat.operators import graph, hashtags


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_new_tag_has_its_earliest_message_in_ten_windows(spark):
    tags = spark.createDataFrame([(_at("2024-03-01 10:05:30"), 7, "#a"), (_at("2024-03-01 10:05:30"), 4, "#a"),
                                  (_at("2024-03-01 12:00:00"), 1, "#a")], "arrival_ts timestamp, offset long, tag string")
    rows = hashtags.new_hashtags(tags).orderBy("window_start").collect()
    assert len(rows) == 10 and {row.first_offset for row in rows} == {4}
    assert (rows[0].window_start, rows[-1].window_end) == (_at("2024-03-01 09:56:00"), _at("2024-03-01 10:15:00"))


def test_repaired_lists_keep_order_and_gain_edges(spark):
    users = spark.createDataFrame([
        ("a", ["c", None, "b", "c"], None), ("a", ["b"], ["z"]), ("b", None, []), ("c", [], ["b", "a"]), (None, ["a", "a"], None),
    ], "username string, following array<string>, followers array<string>")
    rows = {(tuple(row.following or ()), tuple(row.followers or ()), row.username) for row in graph.repair_follow_lists(users).collect()}
    assert rows == {(("c", "b"), ("z",), "a"), (("b", "c"), ("z",), "a"), (("c",), ("a",), "b"), ((), ("b", "a"), "c"), (("a", "a"), (), None)}
    again = graph.repair_follow_lists(graph.repair_follow_lists(users))
    assert {(tuple(row.following or ()), tuple(row.followers or ()), row.username) for row in again.collect()} == rows


def test_suggestions_count_shared_accounts_once(spark):
    users = spark.createDataFrame([
        ("a", ["b", "c", "b", "a", "gone"], None), ("b", ["d", "e"], None), ("c", ["d", "b", "a"], None), ("d", [], None), ("e", None, ["c"]),
        ("f", ["gone"], []), (None, ["d"], ["a"]), ("gone2", [], []),
    ], "username string, following array<string>, followers array<string>")
    rows = {tuple(row) for row in graph.follow_suggestions(users).collect()}
    assert rows == {("a", 1, "d", 2), ("a", 2, "e", 2)}


def test_accounts_are_numbered_by_handle_and_edges_listed_once(spark):
    users = spark.createDataFrame([("b", ["a", "a", "gone", "b"], ["c"]), ("c", None, []), ("a", [None], ["b"]), ("b", ["c"], None), (None, ["a"], ["b"])],
                                  "username string, following array<string>, followers array<string>")
    accounts, edges = graph.numbered_accounts(users)
    assert {tuple(row) for row in accounts.select("username", "id").collect()} == {("a", 1), ("b", 2), ("c", 3)}
    assert sorted(tuple(row) for row in edges.select("follower", "followee").collect()) == [(2, 1), (2, 3), (3, 2)]


def test_suggestions_do_not_depend_on_how_many_edges_a_task_gets(spark, monkeypatch):
    users = spark.createDataFrame([(f"u{i}", [f"u{i * j % 23}" for j in range(2, 6)], None) for i in range(23)],
                                  "username string, following array<string>, followers array<string>")
    monkeypatch.setattr(graph, "TASK_EDGES", 2)
    follows = {(i, i * j % 23) for i in range(23) for j in range(2, 6)} - {(i, i) for i in range(23)}
    shared = {}
    for a, b in follows:
        for c in (c for other, c in follows if other == b and c != a and (a, c) not in follows):
            shared[a, c] = shared.get((a, c), 0) + 1
    want = {(f"u{a}", rank, f"u{c}", n) for a in range(23) for rank, (n, _, c) in enumerate(
        sorted(((n, f"u{c}", c) for (own, c), n in shared.items() if own == a), key=lambda found: (-found[0], found[1]))[:10], 1)}
    assert {tuple(row) for row in graph.follow_suggestions(users).collect()} == want


def test_influence_equals_the_dense_solution(spark):
    names = [f"u{i}" for i in range(40)]
    follows = {i: sorted({(i * 7 + 3) % 40, (i * i) % 11, 5} - {i}) if i % 4 else [] for i in range(40)}
    users = spark.createDataFrame([(names[i], [names[j] for j in follows[i]] + ["gone", names[i]], None) for i in range(40)] + [(None, ["u1"], None)],
                                  "username string, following array<string>, followers array<string>")
    moves = np.full((40, 40), 1 / 40)
    for i, targets in follows.items():
        if targets:
            moves[:, i] = 0
            moves[targets, i] = 1 / len(targets)
    exact = np.linalg.solve(np.eye(40) - 0.85 * moves, np.full(40, 0.15 / 40))
    got = {row.username: row.score for row in graph.account_influence(users).collect()}
    assert sorted(got) == sorted(names)
    assert all(abs(got[name] / exact[i] - 1) < 1e-3 for i, name in enumerate(names))


def test_influence_of_no_accounts_is_empty(spark):
    users = spark.createDataFrame([], "username string, following array<string>, followers array<string>")
    assert graph.account_influence(users).count() == 0
