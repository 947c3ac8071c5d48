"""Bulk loads: malformed lines and registration against SQL, loads against the line rules."""

import datetime as dt
import os

import pytest

from flockstat.plans import loading
from flockstat.session import new_workspace
from flockstat.sources.jsonlines import BLANK, MALFORMED, OK, USER_FIELDS, parse_line, parse_lines
from flockstat.sources.store import TableStore
from flockstat.sources.tables import scan_table
from tests.sqlcheck import assert_same_rows

NOW = dt.datetime(2014, 11, 2, 15, 4, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["malformed_user_lines", "malformed_tweet_lines", "account_registration"])
def test_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same_rows(getattr(loading, name)(spark, root), root, getattr(loading, name.upper() + "_SQL"))


def test_built_in_reading_agrees_with_the_strict_parser(spark):
    # Lines made up for this test, most of them damaged on purpose.
    lines = [
        None, "", " \t", "{}", ' {"username":"a"} ', '{"username":1}', '{"username":null,"followers":[]}', '{"followers":[null]}',
        '{"followers":["a",1]}', '{"followers":["a","b"],"x":{"followers":3}}', '{"followers":"x"}', '{"followers":[["a"]]}',
        '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1}}{', '{"a":1},"b":2', '[{"a":1}]', "null", '{"a":NaN}', '{"a":01}',
        "{'a':1}", '{"a":1,}', '{"a":1} // c', '{"username":"\\ud83d\\ude00"}', '{"username":"\\ud83d"}', '\ufeff{"a":1}', '{"a":1}\u00a0',
        '{"username":"a","username":"b"}', '{"a":' + "9" * 5000 + "}", '{"a":' + "[" * 100_000 + "}", '{"username":"a\tb"}',
        '{"username":"2020-01-01"}', '{"username":true}', '{"username":"\\u0000x"}', '{"a":1e400}', '{"a":1.}',
    ]
    rows = parse_lines(spark.createDataFrame([(line,) for line in lines], "line string"), USER_FIELDS).collect()
    assert len(rows) == len(lines)
    for row in rows:
        assert {name: row[name] for name in ["status", *USER_FIELDS]} == parse_line(row.line, USER_FIELDS)


def test_line_rules():
    fields = USER_FIELDS
    assert parse_line("   \t", fields)["status"] == BLANK
    assert parse_line('{"username": "a"} {"username": "b"}', fields)["status"] == MALFORMED
    assert parse_line("﻿{}", fields)["status"] == MALFORMED
    assert parse_line("null", fields)["status"] == MALFORMED
    assert parse_line('[{"username": "a"}]', fields)["status"] == MALFORMED
    assert parse_line('{"username": 5}', fields)["status"] == MALFORMED
    assert parse_line('{"following": "a,b"}', fields)["status"] == MALFORMED
    assert parse_line('{"following": ["a", 1]}', fields)["status"] == MALFORMED
    assert parse_line('{"x": NaN}', fields)["status"] == MALFORMED
    # Made-up extremes: nesting no parser reads, and a number longer than Python converts.
    assert parse_line("[" * 200_000, fields)["status"] == MALFORMED
    assert parse_line('{"username": "a", "x": ' + "9" * 5000 + "}", fields)["username"] == "a"
    assert parse_line('{"username": ' + "9" * 5000 + "}", fields)["status"] == MALFORMED
    ok = parse_line(' {"username": "\\u00e9", "bio": {"a": 1}, "followers": null}\r\n', fields)
    assert ok == {"status": OK, "username": "é", "name": None, "followers": None, "following": None}


def _python_load(rows):
    kept, seen = [], set()
    for line_id, line in sorted(rows):
        p = parse_line(line, USER_FIELDS)
        if p["status"] != OK:
            continue
        if p["username"] in seen:
            continue
        seen.add(p["username"])
        kept.append((p["username"], p["name"], p["following"] or [], p["followers"] or [],
                     (p["username"] if p["username"] is not None else "undefined") + "123",
                     "November 2nd 2014, 3:04:05 pm"))
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_user_file_keeps_first_line_per_handle(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines = [tuple(r) for r in scan_table(spark, root, "user_lines").select("line_id", "line").collect()]
    got = loading.load_user_file(spark, root, now=NOW).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_python_load(lines), key=repr)


def test_reload_counts_cover_every_line_and_repeat_cleanly(spark, sf001):
    store = TableStore(spark, new_workspace(spark, "test-reload"))
    first = {r.table_name: r for r in loading.reload_social_tables(spark, sf001, store, NOW).collect()}
    for table, file in [("users", "user_lines"), ("tweets", "tweet_lines")]:
        lines = scan_table(spark, sf001, file).collect()
        blank = sum(1 for r in lines if not r.line.strip(" \t\r\n"))
        c = first[table]
        assert c.written + c.taken + c.malformed + blank == len(lines)
    users_once = sorted(map(tuple, store.read("users").collect()), key=repr)
    second = {r.table_name: r for r in loading.reload_social_tables(spark, sf001, store, NOW).collect()}
    assert first == second
    assert sorted(map(tuple, store.read("users").collect()), key=repr) == users_once
    assert store.read("tweets").count() == first["tweets"].written


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tweet_load_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(loading.load_tweet_file(spark, root), root, loading.LOAD_TWEET_FILE_SQL)


def test_json_lines_files_round_trip(spark, tmp_path):
    from flockstat.operators import loading as L
    from flockstat.sources.jsonlines import read_json_lines

    # Made-up account lines for the test, with a repeat, a bad line and a blank line.
    lines = ['{"username": "ann", "name": "Ann", "following": ["bob"], "followers": []}',
             '{"username": "bob", "name": "Bob"}', "", '{"username": "ann", "name": "Second Ann"}',
             '{not json', '[{"username": "cy"}]']
    path = tmp_path / "users.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    read = read_json_lines(spark, str(path))
    assert [(r.line_id, r.line) for r in read.orderBy("line_id").collect()] == list(enumerate(lines))
    parsed = L.parsed_user_lines(read)
    kept, taken = L.register_fresh(L.valid_accounts(parsed), NOW)
    assert sorted(r.username for r in kept.collect()) == ["ann", "bob"]
    assert [r.name for r in kept.collect() if r.username == "ann"] == ["Ann"]
    assert [r.line_id for r in taken.collect()] == [3]
    assert sorted(r.line_id for r in L.malformed(parsed).collect()) == [4, 5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_default_fields(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lines = scan_table(spark, root, "user_lines").select("line_id", "line").collect()
    expected = []
    for r in lines:
        p = parse_line(r.line, USER_FIELDS)
        if p["status"] == OK:
            handle = p["username"]
            expected.append((r.line_id, handle, ("undefined" if handle is None else handle) + "123",
                             "November 2nd 2014, 3:04:05 pm"))
    got = [tuple(r) for r in loading.account_default_fields(spark, root, now=NOW).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reload_counts_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(loading.reload_social_tables(spark, root, now=NOW), root, loading.RELOAD_SOCIAL_TABLES_SQL)
