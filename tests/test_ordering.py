"""Row positions within groups, on rows wide and many enough for several range partitions."""

from pyspark.sql import functions as F

from engagekit.operators.ordering import group_positions


def test_positions_run_from_one_to_n_whatever_the_partitioning(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("x"), F.repeat(F.lit("wide "), 40).alias("text"), "id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            placed = group_positions(rows, ["g"], [F.col("x").asc(), F.col("id").asc()])
            wrong = placed.groupBy("g").agg(
                F.count("*").alias("n"), F.countDistinct("pos").alias("distinct"),
                F.min("pos").alias("low"), F.max("pos").alias("high")).filter(
                "distinct != n OR low != 1 OR high != n")
            assert wrong.count() == 0 and placed.count() == 60_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
