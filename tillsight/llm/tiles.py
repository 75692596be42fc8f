"""Partition pairwise comparisons within arbitrarily large groups into bounded-size tiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.joins import broadcast_if_small
from tillsight.runtime import materialize_parquet


def replicate_to_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate rows with ``group``, ``node`` and ``resident`` to tiles for pairwise comparison.

    Each ``resident`` row is paired with every other row in its group, and each pair occurs in
    exactly one tile. Non-resident rows are not paired with each other. A tile has a ``left`` block
    of resident rows and a ``right`` block, each of about ``block_rows`` rows; in a diagonal tile,
    one block is both. Each output partition is sorted by ``tile``, with the left block first.
    """
    block_counts = df.groupBy("group").agg(
        F.ceil(F.count_if("resident") / block_rows).alias("home_blocks"),
        F.ceil(F.count_if(~F.col("resident")) / block_rows).alias("other_blocks"),
    )
    n_resident_blocks = F.col("home_blocks")
    n_other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block_counts = broadcast_if_small(
        materialize_parquet(block_counts.filter(n_resident_blocks > 0), "block-counts")
    )
    block_id = F.when(
        F.col("resident"), F.pmod(node_hash, n_resident_blocks)
    ).otherwise(n_resident_blocks + F.pmod(node_hash, n_other_blocks))
    partner_block_ids = F.sequence(
        F.lit(0),
        F.when(F.col("resident"), n_resident_blocks + n_other_blocks).otherwise(
            n_resident_blocks
        )
        - 1,
    )
    tile_id = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.join(block_counts, "group")
        .select(
            *df.columns,
            block_id.alias("block"),
            F.explode(partner_block_ids).alias("partner"),
        )
        .select(
            *df.drop("group").columns,
            tile_id.alias("tile"),
            (F.col("block") <= F.col("partner")).alias("left"),
            (F.col("block") >= F.col("partner")).alias("right"),
        )
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "right")
    )
