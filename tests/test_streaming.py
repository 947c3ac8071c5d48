"""Live jobs that stop inside a batch, and messages that come late; all texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flockstat import schemas
from flockstat.operators import hashtags as H
from flockstat.operators import follows, slides
from flockstat.sources import parts
from flockstat.sources.store import replace_text_file, text_file_replacer
from flockstat.sources.topic import read_topic_stream
from flockstat.streaming import follows as follow_stream
from flockstat.streaming import  trending

NOON = dt.datetime(2024, 3, 29, 12)
ONCE = {"availableNow": True}


def message(offset, minute, text):
    return (offset, 0, NOON + dt.timedelta(minutes=minute), "tweets", None, text if text is None else text.encode())


#: Batches with a silent hour, a message a day late, and tags that come first in the alphabet late.
BATCHES = [
    [message(0, 0, "#m #n"), message(1, 3, "#n x#y"), message(2, 3, None)],
    [message(3, 70, "#z")],
    [message(4, -1440, "#late #a"), message(5, 71, "#z #z")],
    [message(6, 72, "no tag")],
    [message(7, 71, "#n"), message(8, 0, "#m")],
]


def feed(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def finish(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def same(a, b):
    a = a.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b.collect())) and a


def break_once(monkeypatch, owner, name):
    """The method fails the first time it is called."""
    method, calls = getattr(owner, name), []

    def broken(*args, **kwargs):
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped for the test")
        return method(*args, **kwargs)

    monkeypatch.setattr(owner, name, broken)
    return calls


JOBS = [(trending.start_trending, trending.read_top), (trending.start_window_counts, trending.read_window_counts),
        (trending.start_slide_reports, trending.read_slide_reports)]


@pytest.mark.parametrize("start, read", JOBS, ids=["top", "counts", "reports"])
@pytest.mark.parametrize("most_deltas", [1, 32])
def test_trends_are_right_after_every_batch_and_stop(spark, tmp_path, monkeypatch, capsys, start, read, most_deltas):
    monkeypatch.setattr(parts, "MOST_DELTAS", most_deltas)
    folder, report = str(tmp_path / "trends"), tmp_path / "report.txt"
    more = {} if start is trending.start_window_counts else {"report_file": str(report)}
    assert read(spark, folder).count() == 0
    for i, batch in enumerate(BATCHES):
        feed(spark, tmp_path / "topic", batch, schemas.MESSAGES, f"b{i}")
        run = lambda: finish(start(read_topic_stream(spark, f"{tmp_path}/topic/b*/*.parquet"), folder, str(tmp_path / "checkpoint"), trigger=ONCE, **more))
        with monkeypatch.context() as patch:
            calls = break_once(patch, parts.PartTable, "replace")  # after the counts are stored, before their result
            try:
                run()
            except Exception as stopped:  # the stream wraps the error
                assert calls and "stopped for the test" in str(stopped)
        run()
        tags = H.explode_hashtags(H.message_texts(spark.createDataFrame(sum(BATCHES[:i + 1], []), schemas.MESSAGES)), keep=["arrival_ts"])
        counts, padded = H.sliding_hashtag_counts(tags), slides.padded_top(H.slice_hashtag_counts(tags))
        want = {"read_top": H.top_hashtags(counts, by=["window_end"]), "read_window_counts": counts, "read_slide_reports": H.render_trend_report(padded)}[read.__name__]
        same(read(spark, folder), want)
        if more:
            last = H.render_trend_report(padded if read is trending.read_slide_reports else want).orderBy("window_end").collect()[-1]
            assert report.read_text() == last.report + "\n"
            assert capsys.readouterr().out.count("Top 10") >= (i != 3)


def test_slides_follow_the_clock_in_silence(spark, tmp_path):
    feed(spark, tmp_path / "topic", BATCHES[0], schemas.MESSAGES, "b0")
    feed(spark, tmp_path / "ticks", [(NOON + dt.timedelta(minutes=5),)], "timestamp timestamp", "t0")
    run = lambda: finish(trending.start_slide_reports(
        read_topic_stream(spark, f"{tmp_path}/topic/b*/*.parquet"), str(tmp_path / "trends"), str(tmp_path / "checkpoint"), console=False, trigger=ONCE,
        ticks=spark.readStream.schema("timestamp timestamp").parquet(f"{tmp_path}/ticks/t*/*.parquet")))
    run()
    assert trending.read_slide_reports(spark, str(tmp_path / "trends")).count() == 13
    feed(spark, tmp_path / "ticks", [(NOON + dt.timedelta(minutes=90, seconds=30),)], "timestamp timestamp", "t1")
    run()
    found = {row.window_end: row.report for row in trending.read_slide_reports(spark, str(tmp_path / "trends")).collect()}
    assert sorted(found) == [NOON + dt.timedelta(minutes=i) for i in range(1, 91)]
    assert found[max(found)] == "\nTop 10 hashtags:\n(0,#m)\n(0,#n)\n"


USERS = [("ann", "Ann", ["bob", "bob", "ann", None]), ("bob", None, ["ann"]), ("bob", "Bob", ["gone"]), ("cy", "Cy", ["bob", "gone"]), (None, "x", ["bob"]), ("dee", "Dee", None)]
POSTS = [[(1, "bob", "#a hi", NOON), (2, "gone", "#a", NOON), (3, None, "#a", NOON)], [(4, "bob", "#a hi", NOON), (5, "ann", None, NOON), (6, "Bob", "#b", NOON)], [(7, "dee", "#c", NOON)]]


def test_text_files_are_replaced(spark, tmp_path):
    path = tmp_path / "new" / "report.txt"
    for text in ["\na\n", "é\r\n", ""]:
        replace_text_file(spark, str(path), text)
        assert path.read_bytes() == text.encode() and [file.name for file in path.parent.iterdir()] == ["report.txt"]


def test_parts_get_few_files_and_reports_one_lookup(spark, tmp_path, monkeypatch):
    lookups = []
    monkeypatch.setattr(trending, "text_file_replacer", lambda *args: lookups.append(args) or text_file_replacer(*args))
    tags = spark.range(2000).select(F.timestamp_seconds(F.lit(1_711_900_000) + F.col("id") * 5).alias("arrival_ts"), F.concat(F.lit("#"), F.col("id") % 97).alias("tag"))
    trending.Trends(spark, str(tmp_path)).update(tags.repartition(8), 0, str(tmp_path / "report.txt"))
    for kind in ("slices", "top"):
        folders = [file.parent for file in (tmp_path / kind).rglob("*.parquet")]
        assert folders and max(map(folders.count, folders)) <= parts.FILES
    assert len(lookups) == 1 and (tmp_path / "report.txt").read_text().startswith("\nTop 10")


@pytest.mark.parametrize("broken", ["add", "replace"])
def test_follow_updates_rewrite_only_what_changes(spark, tmp_path, monkeypatch, broken):
    monkeypatch.setattr(parts, "MOST_DELTAS", 1)
    users = spark.createDataFrame([(f"u{i}", f"U{i}", [f"u{i + 1}"], None, None, None) for i in range(300)] + [(None, "x", ["u1"], [], None, None), ("u7", "Twice", [], [], None, None)], schemas.USERS)
    batches = [[(5, "follow", "u1", "u7", NOON), (1, "unfollow", "u3", "u4", NOON), (9, "follow", "u3", None, NOON)],
               [(4, "unfollow", "u1", "u7", NOON), (2, "follow", "u3", "u4", NOON), (5, "follow", "u1", "u7", NOON), (6, "follow", "u2", "u3", NOON)],
               [(7, "unfollow", "u7", "u8", NOON), (3, "follow", "gone", "u7", NOON)]]
    live = follow_stream.LiveUsers(users, str(tmp_path / "users"))
    for i, rows in enumerate(batches):
        feed(spark, tmp_path / "log", rows, schemas.FOLLOW_LOG, f"b{i}")
        before = {path: path.stat().st_mtime_ns for path in (tmp_path / "users").rglob("*/part=*/*.parquet")}
        run = lambda: finish(follow_stream.start_follow_stream(spark.readStream.schema(schemas.FOLLOW_LOG).parquet(f"{tmp_path}/log/b*/*.parquet"),
                                                               live, str(tmp_path / "checkpoint"), trigger=ONCE))
        with monkeypatch.context() as patch:
            break_once(patch, parts.PartLog if broken == "add" else parts.PartTable, broken)
            with pytest.raises(Exception, match="stopped for the test"):
                run()
        run()
        log = spark.createDataFrame(sum(batches[:i + 1], []), schemas.FOLLOW_LOG)
        got = sorted(map(str, live.read().collect()))
        assert got == sorted(map(str, follows.apply_follow_log(users, log).select(*schemas.USERS.fieldNames()).collect()))
        same_files = [path for path, at in before.items() if path.exists() and path.stat().st_mtime_ns == at]
        named = [{handle for _, _, *pair, _ in own if None not in pair for handle in pair} for own in batches[:i + 1]]  # each account has one part
        assert len(before) - len(same_files) <= len(named[-1]) and len(live.now.parts()) <= len(set().union(*named))
