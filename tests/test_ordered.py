"""The previous-row operator against a plain window, with one hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reportcut.operators.ordered import with_previous
from tests.compare import rows_of_spark


@pytest.mark.parametrize("partitions", ["1", "4", "13"])
def test_previous_matches_window(spark, partitions):
    rnd = random.Random(3)
    # One group holds about a third of the rows.
    rows = [(("HOT" if rnd.random() < 0.34 else f"G{rnd.randint(1, 30)}"), i, rnd.randint(0, 999)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = rows_of_spark(with_previous(df, ["g"], ["k"], ["k", "v"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    w = Window.partitionBy("g").orderBy("k")
    want = rows_of_spark(df.select("g", "k", "v", F.lag("k").over(w).alias("previous_k"), F.lag("v").over(w).alias("previous_v")))
    assert got == want
