"""Pairwise comparison of the rows in each cell, tiled to bound task size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.session import materialize

Comparison = Callable[[pa.Table, pa.Table], pa.Table]


def compare_within_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    compare: Comparison,
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply `compare` so that each pair of rows in a cell is compared exactly once.

    ``node`` must be unique within a cell. A small cell is a single chunk, and the same table object
    is passed as both arguments. An oversized cell is split into chunks of about `chunk_rows` rows,
    and each pair of chunks, including a chunk with itself, is processed as a separate tile.
    """
    chunk_counts = df.groupBy(*cell_cols).agg(
        F.ceil(F.count("*") / chunk_rows).alias("chunks")
    )
    oversized_cells = broadcast_if_small(
        materialize(chunk_counts.filter(F.col("chunks") > 1))
    )
    num_chunks = F.coalesce("chunks", F.lit(1))
    tiles = (
        df.join(oversized_cells, list(cell_cols), "left")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), num_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .drop("chunks", "other")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_low = pc.equal(tile["chunk"], tile["low"])
        return compare(tile.filter(is_low), tile.filter(pc.invert(is_low)))

    return tiles.groupBy(*cell_cols, "low", "high").applyInArrow(compare_tile, schema)
