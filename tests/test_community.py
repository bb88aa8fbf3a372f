"""Community reports on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fernlake.operators import community
from fernlake.plans import chat
from fernlake.session import new_work_dir

MESSAGES = ("id string, author struct<id:string,username:string>, mentions array<string>, "
            "referenced_message struct<id:string>")


def chat_folder(spark, rows):
    folder = new_work_dir(spark, "test-community")
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{folder}/chat_messages.parquet")
    return folder


def ranks(people, weights):
    """PageRank by plain iteration, links given as {(source, target): weight}."""
    rank = dict.fromkeys(people, 1 / len(people))
    out = {p: sum(w for (s, _), w in weights.items() if s == p) for p in people}
    for _ in range(300):
        idle = sum(rank[p] for p in people if not out[p])
        new = dict.fromkeys(people, 0.15 / len(people) + 0.85 * idle / len(people))
        for (s, t), w in weights.items():
            new[t] += 0.85 * rank[s] * w / out[s]
        rank = new
    return rank


def test_influence_matches_plain_iteration(spark):
    pick = random.Random(5)
    people = [f"p{i}" for i in range(30)]
    rows, linked = [], {}
    for i in range(200):
        # Most messages turn to one person, as in a community with a host.
        author, target = pick.choice(people[:25]), pick.choice([people[0]] * 5 + people)
        rows.append((f"m{i}", (author, None), [f'{{"id": "{target}"}}', "no json", None], None))
        if author != target:
            linked.setdefault((author, target), set()).add(f"m{i}")
    rows += [(f"only{p}", (p, None), None, None) for p in people]
    got = {r["author_id"]: r for r in chat.chat_influence(spark, chat_folder(spark, rows * 2)).collect()}
    expected = ranks(people, {pair: len(ids) for pair, ids in linked.items()})
    assert set(got) == set(people)
    for person, rank in expected.items():
        assert got[person]["influence"] == pytest.approx(rank, rel=0.001)
        assert got[person]["linked_by"] == sum(t == person for _, t in linked)
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)


def test_answers_go_to_every_author_of_differing_copies(spark):
    rows = [("1", ("a", None), None, None), ("1", ("b", None), None, None), ("1", (None, None), None, None),
            ("2", ("c", None), ['{"id": "a"}', '{"id": "stranger"}', '{"id": "c"}'], ("1",)),
            ("3", ("", None), ['{"id": "a"}'], ("1",)), ("4", None, None, ("missing",))]
    got = {r["author_id"]: r["linked_by"] for r in chat.chat_influence(spark, chat_folder(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_influence_of_nobody(spark):
    assert chat.chat_influence(spark, chat_folder(spark, [])).collect() == []


def test_folders_of_odd_paths(spark):
    paths = {"a.py": [""], "src/a/b.py": ["", "src", "src/a"], "/a": [""], "a//b": ["", "a", "a/"], "a/": ["", "a"]}
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select(
        "path", community.folders_of(F.col("path")).alias("folders")).collect()
    assert {r["path"]: r["folders"] for r in rows} == paths


def test_shared_audience_with_many_equal_audiences(spark):
    pick = random.Random(3)
    fans = {f"solo{i:02}": {"bot"} for i in range(30)}
    fans |= {f"repo{i:02}": set(pick.sample("abcdefgh", pick.randint(1, 4))) for i in range(30)}
    fans |= {"mixed1": {"bot", "a"}, "mixed2": {"bot", "a"}, "alone": {"nobody else"}}
    events = spark.createDataFrame(
        [(repo, login, "WatchEvent") for repo, logins in fans.items() for login in logins] * 2
        + [("alone", "bot", "PushEvent")], "repo_name string, actor_login string, type string")
    expected = set()
    for repo, logins in fans.items():
        near = sorted((-len(logins & o) / len(logins | o), name, len(logins & o))
                      for name, o in fans.items() if name != repo and logins & o)
        expected |= {(repo, rank, name, shared, -similarity)
                     for rank, (similarity, name, shared) in zip(itertools.count(1), near[:10])}
    assert {tuple(r) for r in community.shared_audience(events).collect()} == expected
