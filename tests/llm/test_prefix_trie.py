"""The prefix trie against one built in plain Python. All chat turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kibble.llm import prefix_trie
from kibble.llm.prefix_trie import prefix_trie as build


def expected(rows, splices):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, ts in turns.items():
        base, head = splices.get(c, (c, 0))
        rebuilt = turns.get(base, ())[:head] + ts[head:]
        ends[rebuilt].append(c)
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, ms in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += children[p] == 0
            saved[p[:depth]] += (len(ms) - 1) * len(p[-1][1].split()) if p else 0
    return {(min(ms), len(p), min(members[p[:-1]]) if p else None, len(ms), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, ms in members.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "what now"]))
            for c in range(40) for t in range(rng.randint(1, 6))]
    made += [(50, t, "user", "again and again") for t in range(300)]  # one conversation has most turns
    made += [(c, t, "user", f"step {t}") for c in range(60, 70) for t in range(c - 59)]  # each hangs on the one before
    return made + [(7, None, None, None), (7, None, "user", "x"), (7, 1, "user", "hi"), (7, 1, "user", "hi"), (None, 1, "user", "lost"),
                   (80, 0, "", None), (81, 0, None, "")]


def test_nodes_equal_a_plain_trie(spark, rows):
    splices = {c: ((c * 7) % 45, c % 5) for c in range(0, 40, 2)} | {50: (3, 2), 60: (99, 2), 61: (50, 4)}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x")).repartition(5)
    parts = spark.createDataFrame([(c, b, h) for c, (b, h) in splices.items()], "conv_id long, base_id long, head int")
    for given, wanted in ((parts, splices), (None, {})):
        found = build(turns, given).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, wanted)
    assert build(turns.where("false")).count() == 0


def test_equal_fingerprints_of_different_turns_stop_the_job(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "FIELDS", [(2, 1)] * 3)
    turns = spark.createDataFrame(rows[:60], "conv_id long, turn long, role string, text string")
    with pytest.raises(Exception, match="different turns have one fingerprint"):
        build(turns).collect()
