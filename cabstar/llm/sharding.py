"""Shard rows using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring. A row maps to the first node clockwise from the
hash of its key. A shard accepts rows up to its capacity, and the overflow moves clockwise to the
next shard with free capacity. No shard exceeds its capacity, regardless of key skew, and adding a
shard moves few rows beyond those assigned to it.

Each pass assigns as many rows as possible and fills at least one shard. Only DataFrame operations
are used, and only row counts are collected to the driver.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import nest_with_row_id, unnest_row, text_or_empty
from cabstar.llm.salting import salted_join
from cabstar.llm.sweeps import literal_table, with_prefix_sum
from cabstar.operators.joins import broadcast_if_small, union_all
from cabstar.session import materialize

SHARDS = 8
VIRTUAL_NODES = 1024

_RING_BITS = 62
_RING_SIZE = 1 << _RING_BITS

# Assign the most frequent keys first, so that any key split by a full shard is a small one.
_ADMISSION_ORDER = ("priority", "lot", "tie_break", "row_id")


def assign_shards(
    rows: DataFrame,
    key: Column,
    shards: int = SHARDS,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based index in that shard.

    A shard holds at most ``1 + slack`` times its even share of the rows. With zero slack, shard
    sizes differ by at most one; with more slack, fewer rows move when the data or shard count
    changes. Rows with the same key are colocated unless their shard fills up partway through the
    key, which is unavoidable for a key that exceeds the shard capacity.

    Null is treated as a regular key. Ties are broken by ``doc_id``, which may be null or
    non-unique. Duplicate rows each get a slot, and empty input gives empty output. Existing
    ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "it takes a shard and a virtual node at least, and no negative slack"
        )
    nested = materialize(
        nest_with_row_id(rows, position=_ring_position(key), tie_break=F.col("doc_id"))
    )
    key_counts = materialize(
        nested.groupBy("position").agg(F.count("*").alias("copies"))
    )
    priorities = key_counts.selectExpr(
        "position", "-copies AS priority", "xxhash64(position) AS lot"
    )
    pending = salted_join(
        nested.drop("row"), priorities, "position", key_counts, spread="row_id"
    )
    num_rows = nested.count()
    base_capacity, remainder = divmod(math.ceil(num_rows * (1 + slack)), shards)
    capacity = {shard: base_capacity + (shard < remainder) for shard in range(shards)}
    load = dict.fromkeys(capacity, 0)

    assignments = [nested.selectExpr("row_id", "0 AS shard", "0L AS slot").limit(0)]
    while sum(load.values()) < num_rows:
        routed = _with_next_available_shard(pending, load, capacity, virtual_nodes)
        ranked, routed_counts = with_prefix_sum(
            routed, F.col("shard"), _ADMISSION_ORDER
        )
        ranked = ranked.withColumn("slot", F.col("load") + F.col("before"))
        assignments.append(
            ranked.filter("slot < capacity").select("row_id", "shard", "slot")
        )
        pending = ranked.filter("slot >= capacity").select(pending.columns)
        load = {
            shard: min(load[shard] + routed_counts[shard], capacity[shard])
            for shard in load
        }
    return unnest_row(nested.join(union_all(assignments), "row_id"), "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet folder partitioned by shard, with file name order matching slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a corpus into eight shards with equal row counts, colocating identical texts."""
    content = text_or_empty().cast("binary")
    docs = tables.documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    return assign_shards(docs, F.col("text_hash")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _ring_position(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _RING_BITS)


def _with_next_available_shard(
    pending: DataFrame,
    load: Mapping[int, int],
    capacity: Mapping[int, int],
    virtual_nodes: int,
) -> DataFrame:
    """Add the first non-full shard clockwise from each ``position``, with its load and capacity.

    The ring is split into roughly one sector per virtual node, and each arc between adjacent nodes
    is exploded into the sectors it overlaps. This turns the range lookup into an equi-join.
    """
    available = [
        (shard, load[shard], capacity[shard])
        for shard in load
        if load[shard] < capacity[shard]
    ]
    schema = {"shard": "int", "load": "bigint", "capacity": "bigint"}
    sector_bits = (len(available) * virtual_nodes).bit_length()

    def to_sector(position_col: str) -> Column:
        return F.shiftright(position_col, _RING_BITS - sector_bits)

    ring_order = Window.orderBy("point", "shard")
    prev_point = F.coalesce(
        F.lag("point").over(ring_order), F.expr("max(point) OVER ()") - _RING_SIZE
    )
    arcs = (
        literal_table(pending.sparkSession, available, schema)
        .withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
        .withColumn("point", _ring_position("shard", "node"))
        .withColumn("previous", prev_point)
        .withColumn(
            "sector", F.explode(F.sequence(to_sector("previous"), to_sector("point")))
        )
    )
    # The first arc starts below zero, so wrap its negative part around to the end of the ring.
    wraps = (F.col("sector") < 0).cast("long")
    wrap_sizes = {
        "previous": _RING_SIZE,
        "point": _RING_SIZE,
        "sector": 1 << sector_bits,
    }
    arcs = arcs.withColumns(
        {name: F.col(name) + wraps * size for name, size in wrap_sizes.items()}
    )
    in_sector = to_sector("position") == F.col("sector")
    on_arc = F.expr("position > previous AND position <= point")
    routed = pending.join(broadcast_if_small(materialize(arcs)), in_sector & on_arc)
    return routed.select(*pending.columns, *schema)
