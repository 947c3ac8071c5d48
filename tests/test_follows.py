"""Follow-log jobs against a one-command-at-a-time replay, and their laws."""

import os

import pytest

from flockstat.operators import follows as FO
from flockstat.operators.graph import follow_edges
from flockstat.plans import follows
from flockstat.sources.tables import scan_table
from tests.replay import replay_follow_log
from tests.sqlcheck import normalized

COLS = ["username", "name", "following", "followers", "password", "date"]


def _rows(df):
    return [r.asDict() for r in df.select(*COLS).collect()]


def _expected(spark, root, ops):
    users = _rows(scan_table(spark, root, "users"))
    log = [r.asDict() for r in scan_table(spark, root, "follow_log").collect()]
    return replay_follow_log(users, log, ops)


def _tuples(rows):
    return normalized([tuple(r[c] for c in COLS) for r in rows])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,ops", [
    ("apply_follow_log", ("follow", "unfollow")),
    ("apply_follows_only", ("follow",)),
    ("apply_unfollows_only", ("unfollow",)),
])
def test_matches_replay(spark, data_dir, folder, job, ops):
    root = os.path.join(data_dir, folder)
    got = _rows(getattr(follows, job)(spark, root))
    assert _tuples(got) == _tuples(_expected(spark, root, ops))


def test_follows_are_idempotent(spark, sf001):
    users = scan_table(spark, sf001, "users")
    log = scan_table(spark, sf001, "follow_log")
    once = FO.apply_follows(users, log)
    twice = FO.apply_follows(once, log)
    assert _tuples(_rows(once)) == _tuples(_rows(twice))


def test_golden_cases(spark):
    # Small hand-made accounts: a one-sided edge, repeats, a dangling handle.
    users = spark.createDataFrame([
        ("ann", "Ann", ["bob", "bob", "ghost"], [], "ann123", None),
        ("bob", "Bob", ["bob"], ["ann", "bob", "cy"], "bob123", None),
        ("cy", "Cy", [], [], "cy123", None),
        ("dee", "Dee", None, None, "dee123", None),
    ], "username string, name string, following array<string>, followers array<string>, password string, date string")

    def run(cmds, fn=FO.apply_follow_log):
        log = spark.createDataFrame(cmds, "seq long, op string, actor string, target string")
        return {r.username: (r.following, r.followers) for r in fn(users, log).collect()}

    assert run([(1, "follow", "cy", "bob")])["cy"] == ([], [])
    assert run([(1, "unfollow", "cy", "bob")])["bob"][1] == ["ann", "bob"]
    out = run([(1, "unfollow", "cy", "bob"), (2, "follow", "cy", "bob")])
    assert out["cy"][0] == ["bob"] and out["bob"][1] == ["ann", "bob", "cy"]
    out = run([(1, "unfollow", "ann", "bob")])
    assert out["ann"][0] == ["ghost"] and out["bob"][1] == ["bob", "cy"]
    out = run([(1, "follow", "ann", "cy"), (2, "follow", "ann", "cy")])
    assert out["ann"][0] == ["bob", "bob", "ghost", "cy"] and out["cy"][1] == ["ann"]
    out = run([(1, "follow", "dee", "ghost")])
    assert out["dee"] == (["ghost"], None) and set(out) == {"ann", "bob", "cy", "dee"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["apply_follow_log", "apply_follows_only", "apply_unfollows_only", "follow_history"])
def test_matches_sql(spark, data_dir, folder, job):
    from tests.sqlcheck import assert_same_rows

    root = os.path.join(data_dir, folder)
    assert_same_rows(getattr(follows, job)(spark, root), root, getattr(follows, job.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_ends_in_the_graph_after_the_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    users, log = scan_table(spark, root, "users"), scan_table(spark, root, "follow_log")
    history = FO.follow_history(users, log)
    standing = {(r.follower, r.followee) for r in history.where("ended_seq IS NULL").collect()}
    assert standing == {(r.follower, r.followee) for r in follow_edges(FO.apply_follow_log(users, log)).collect()}
    # Cutting the log into many short parts changes nothing.
    assert normalized(map(tuple, FO.follow_history(users, log, span=7).collect())) == normalized(map(tuple, history.collect()))


def test_periods_of_hand_made_commands(spark):
    users = spark.createDataFrame([("ann", ["bob"], None), ("cy", None, None)], "username string, following array<string>, followers array<string>")
    names = {"f": "follow", "u": "unfollow"}
    log = spark.createDataFrame(
        [(seq, names[op], actor, target, None) for seq, op, actor, target in [
            (1, "f", "ann", "bob"), (2, "u", "ann", "bob"), (2, "u", "ann", "bob"), (3, "u", "ann", "bob"), (4, "f", "ann", "bob"), (5, "f", "ann", "bob"),
            (6, "f", "gone", "lost"), (7, "f", "gone", "cy"), (8, "u", "gone", "cy"), (9, "u", "cy", "ann"), (10, "f", None, "ann")]],
        "seq long, op string, actor string, target string, issued_at timestamp")
    for span in (1, 3, 100):
        rows = {(r.follower, r.followee, r.period, r.began_seq, r.ended_seq) for r in FO.follow_history(users, log, span).collect()}
        assert rows == {("ann", "bob", 1, None, 2), ("ann", "bob", 2, 4, None), ("gone", "cy", 1, 7, 8)}
