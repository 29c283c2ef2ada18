"""Shuffle-light rank and numbering equal Spark's window functions (made-up rows)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.ranking import rank_desc, sequence_number


def _rows(spark):
    # One hot group (NULL) with most of the rows, a mid-size one and singletons.
    hot = spark.range(3000).select(F.lit(None).cast("string").alias("g"), (F.col("id") * 7 % 1013).alias("v"), "id")
    mid = spark.range(300).select(F.lit("mid").alias("g"), (F.col("id") % 17).alias("v"), "id")
    few = spark.range(5).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("g"), F.lit(1).cast("bigint").alias("v"), "id")
    return hot.unionByName(mid).unionByName(few)


def _sorted(df, *cols):
    return sorted((("" if r[0] is None else r[0]),) + tuple(r[1:]) for r in df.select(*cols).collect())


def test_sequence_number_splits_a_hot_group(spark):
    df = _rows(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sequence_number(df, ["g"], order, "n", partitions=8)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert _sorted(got, "g", "id", "n") == _sorted(expected, "g", "id", "n")


def test_rank_desc_equals_rank(spark):
    df = _rows(spark).withColumn("w", F.col("id") % 3)
    got = rank_desc(df, ["v", "w"], partition_cols=["g"], name="r")
    window = Window.partitionBy("g").orderBy(F.desc("v"), F.desc("w"))
    expected = df.withColumn("r", F.rank().over(window))
    assert _sorted(got, "g", "id", "r") == _sorted(expected, "g", "id", "r")
