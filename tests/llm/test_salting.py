import pytest
from pyspark.sql import functions as F

from cabstar.llm import embedding_dedup, secret_scan, sharding, simhash
from cabstar.llm.components import with_components
from cabstar.llm.salting import ROWS_PER_SALT, salted_join
from cabstar.session import session_settings, create_work_folder
from tests.support import values

HOT_KEY_ROW_COUNT = 2 * ROWS_PER_SALT + 1

# Disable AQE and auto-broadcast, which would otherwise mask join skew at this data size.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_rows_by_key(df):
    return df.groupBy("key").agg(F.count("*").alias("copies"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [0, 30, 3000])
def test_salted_join_matches_unsalted_join(spark, how, size):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN NULL WHEN 2 THEN 7 ELSE id END AS key"
    )
    df = spark.range(size).selectExpr(key_expr, "nullif(id % 500, 0) AS salt")
    lookup_df = spark.range(0, 3000, 3).selectExpr("id AS key", "-id AS copies")
    joined_df = salted_join(
        df, lookup_df, "key", count_rows_by_key(df), "salt", how, rows_per_salt=50
    )
    assert joined_df.columns == ["key", "salt", "copies"]
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with session_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = salted_join(
            df,
            count_rows_by_key(df),
            "key",
            count_rows_by_key(df),
            "id",
            rows_per_salt=50,
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2 * 9000 / 16


def test_star_graph_centered_on_max_node_is_one_component(spark):
    nodes_df = spark.range(HOT_KEY_ROW_COUNT + 1).selectExpr(
        "id AS node", "id + 5 AS first_id"
    )
    edges_df = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "id AS node", f"{HOT_KEY_ROW_COUNT}L AS neighbour"
    )
    component_sizes_df = (
        with_components(nodes_df, edges_df).groupBy("root", "component_id").count()
    )
    assert values(component_sizes_df) == [(0, 5, HOT_KEY_ROW_COUNT + 1)]


def test_grouping_and_sharding_preserve_all_rows_with_skewed_text(spark):
    docs_df = spark.range(HOT_KEY_ROW_COUNT + 1).selectExpr(
        "id AS doc_id", "if(id = 0, 'one', 'many') AS text"
    )
    group_sizes_df = simhash.near_copy_groups(docs_df).groupBy("component_id").count()
    assert values(group_sizes_df) == [(0, 1), (1, HOT_KEY_ROW_COUNT)]
    by_shard = sharding.assign_shards(docs_df, F.col("text"), shards=2).groupBy("shard")
    rows_per_shard = (HOT_KEY_ROW_COUNT + 1) // 2
    assert values(by_shard.agg(F.count_distinct("doc_id"))) == [
        (0, rows_per_shard),
        (1, rows_per_shard),
    ]


def test_heavily_duplicated_vectors_are_grouped_regardless_of_signed_zeros(spark):
    vector_expr = "array(1F, float(if(id % 2 = 0, '0.0', '-0.0'))) AS embedding"
    groups_df = embedding_dedup.group_near_duplicates(
        spark.range(HOT_KEY_ROW_COUNT).selectExpr("id AS vec_id", vector_expr)
    )
    assert values(groups_df.groupBy("component_id", "n_links").count()) == [
        (0, HOT_KEY_ROW_COUNT - 1, HOT_KEY_ROW_COUNT)
    ]


def test_findings_above_broadcast_threshold_join_to_every_path_of_hot_blob(
    spark, monkeypatch
):
    monkeypatch.setattr(secret_scan, "BROADCAST_BYTES", -1)
    # The password is fake.
    text_expr = "if(id % 2 = 0, 'password=abcdefgh', NULL) AS text"
    versions_df = spark.range(2 * HOT_KEY_ROW_COUNT).selectExpr(
        "string(id) AS path", "map(1, 2) AS tags", text_expr
    )
    scanned_df = secret_scan.scan_versions(
        versions_df, secret_scan.BlobLedger(create_work_folder(spark))
    )
    assert values(scanned_df.groupBy(F.size("secrets")).count()) == [
        (0, HOT_KEY_ROW_COUNT),
        (1, HOT_KEY_ROW_COUNT),
    ]
