"""Rows that no join needs are left out before it."""

from pyspark.sql import functions as F

from staywise.operators.sifting import sift


def test_all_wanted_rows_stay_with_few_others(spark):
    rows = spark.range(-50_000, 50_000).select(F.when(F.col("id") != 7, F.col("id")).alias("a"), (F.col("id") % 3).alias("b"), F.lit("x").alias("c"))
    wanted = rows.filter("a is null or a % 500 = 0").select("a", "b")
    found = sift(rows, wanted.union(wanted), "a", "b")
    assert found.columns == rows.columns
    kept = {(r.a, r.b) for r in found.collect()}
    needed = {(r.a, r.b) for r in wanted.collect()}
    assert needed <= kept and len(kept) == found.count() < len(needed) + 10_000
    assert sift(rows, wanted.limit(0), "a", "b").count() == 0
