"""Brute-force models: commands replayed one at a time in Python."""

from __future__ import annotations


def replay_follow_log(users: list[dict], commands: list[dict], ops=("follow", "unfollow")) -> list[dict]:
    rows = [dict(u, following=None if u["following"] is None else list(u["following"]),
                 followers=None if u["followers"] is None else list(u["followers"])) for u in users]
    seen = set()
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        if c["op"] not in ops or c["actor"] is None or c["target"] is None:
            continue
        a, b = c["actor"], c["target"]
        mine = [r for r in rows if r["username"] == a]
        theirs = [r for r in rows if r["username"] == b]
        if c["op"] == "follow":
            if any(b in (r["following"] or []) for r in mine) or any(a in (r["followers"] or []) for r in theirs):
                continue
            for r in mine:
                r["following"] = (r["following"] or []) + [b]
            for r in theirs:
                r["followers"] = (r["followers"] or []) + [a]
        else:
            for r in mine:
                if r["following"] is not None:
                    r["following"] = [x for x in r["following"] if x != b]
            for r in theirs:
                if r["followers"] is not None:
                    r["followers"] = [x for x in r["followers"] if x != a]
    return rows
