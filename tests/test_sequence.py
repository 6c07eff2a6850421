"""Runs of equal values along a sequence, against a plain loop."""

import random

from pyspark.sql import functions as F

from orderstar.operators.sequence import runs


def test_runs_go_on_across_buckets_and_move_rows_once(spark):
    choice = random.Random(5).choice
    rows = [(key, at, choice(["a", "a", None]), choice([0.0, -0.0, 0.0, 1.5])) for key in range(4) for at in range(60)]
    expected, last, version = {}, None, 0
    for key, at, *values in rows:
        version = 1 if at == 0 else version + (values != last)
        last, expected[key, at] = values, version
    frame = spark.createDataFrame(rows, "key int, at int, text string, number double").repartition(5)
    found = runs(frame, "key", [F.col("at")], F.floor(F.col("at") / 7), ["text", "number"])
    assert {(r.key, r.at): r.version for r in found.collect()} == expected
    # Rows are joined with what their buckets add, not with one another.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
