"""Block-split order operators: tiny blocks force one key across many blocks,
as a hot key would be at scale; results must equal the plain definition."""

import random

from pyspark.sql import functions as F

from tidelog.operators.ordered import offset_block, previous_values, prior_max, running_count


def sample(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    offsets = {}
    for _ in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        part = {"hot": 0, "a": 1, "b": 1}[key]
        offsets[part] = offsets.get(part, 0) + rnd.randint(1, 4)
        data.append((key, part, offsets[part], rnd.randint(0, 1000), rnd.choice(["x", "y", None])))
    rnd.shuffle(data)
    return data, spark.createDataFrame(data, "key STRING, partition INT, offset BIGINT, t BIGINT, v STRING")


def by_key(data):
    out = {}
    for row in sorted(data, key=lambda r: (r[2], r[1])):
        out.setdefault(row[0], []).append(row)
    return out


def test_running_count_across_blocks(spark):
    data, df = sample(spark)
    got = {(r.key, r.offset): r.n for r in
           running_count(df, ["key"], ["offset", "partition"], offset_block("offset", 5), "n").collect()}
    want = {(k, row[2]): i for k, rows in by_key(data).items() for i, row in enumerate(rows, 1)}
    assert got == want


def test_previous_values_across_blocks(spark):
    data, df = sample(spark)
    got = {(r.key, r.offset): r.prev_v for r in
           previous_values(df, ["key"], ["offset", "partition"], offset_block("offset", 3), ["v"]).collect()}
    want = {}
    for k, rows in by_key(data).items():
        for i, row in enumerate(rows):
            want[(k, row[2])] = rows[i - 1][4] if i else None
    assert got == want


def test_prior_max_across_blocks(spark):
    data, df = sample(spark)
    got = {(r.partition, r.offset): r.m for r in
           prior_max(df, ["partition"], ["offset"], offset_block("offset", 4), "t", "m").collect()}
    want = {}
    for part in {r[1] for r in data}:
        best = None
        for row in sorted((r for r in data if r[1] == part), key=lambda r: r[2]):
            want[(part, row[2])] = best
            best = row[3] if best is None else max(best, row[3])
    assert got == want
    assert df.select(F.count("*")).first()[0] == len(got)
