"""Connected groups: things that share a value, directly or through others.

Each round gives every thing in a link a random rank, merges it into the lowest
of itself and its neighbours, and goes on with the links between what is left.
Random ranks shrink every group by about a third or more a round, so even a
chain of a million links needs only a few dozen rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.columns import named_column
from jobloom.session import scratch_path


def shared_value_links(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids sharing a value, one for each id and value at most.

    Every id is linked with the lowest id of its value instead of with all
    others, so a value that very many ids share costs no more than others.
    """
    pairs = df.select(named_column(df, id_col).alias("a"), named_column(df, value_col).alias("value")).where("a IS NOT NULL AND value IS NOT NULL").distinct()
    lowest = pairs.groupBy("value").agg(F.min("a").alias("b"))
    return pairs.join(lowest, "value").where("a <> b").select("a", "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the lowest id that links lead to, for every id in ``links``.

    ``links`` has two columns of one type; their direction does not matter, and
    rows with a null end are ignored.  Each round is written to the session's
    scratch folder, so a lost executor costs no more than the round at work.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "connected_groups")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    left = written(links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL"), "links")
    merged = written(left.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("into")), "merged")
    step = 0
    while not (left := left.where("a <> b")).isEmpty():
        step += 1
        both = left.union(left.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("id"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        moves = written(lowest.select("a", F.least("near", rank("a"))["id"].alias("to")), f"moves{step}")
        merged = merged.join(moves.withColumnRenamed("a", "into"), "into", "left").select("id", F.coalesce("to", "into").alias("into"))
        merged = written(merged, f"merged{step}")
        left = left.join(moves, "a").select(F.col("b"), F.col("to").alias("c"))
        left = left.join(moves.withColumnRenamed("a", "b"), "b").select(F.col("c").alias("a"), F.col("to").alias("b"))
        left = written(left.where("a <> b").distinct(), f"links{step}")
    groups = merged.groupBy("into").agg(F.min("id").alias("group_id"))
    return merged.join(groups, "into").select("id", "group_id")
