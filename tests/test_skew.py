"""Test that salted joins match unsalted joins and distribute a hot key holding a third of the rows."""

import pytest

from chromaloom.utils import sizing
from chromaloom.utils.skew import SALT, salt_hot_keys, left_join_lookup
from tests.support import rows, session_settings


def crowded(spark, n_rows):
    """Build a skewed DataFrame in which a third of the rows have key 7 and a few have a null key."""
    return spark.range(n_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 500 > 1 THEN id END AS key"
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    lookup_df = spark.range(60_000).toDF("key")
    with session_settings(spark, partitions=40):
        salted_df, replicated_df = salt_hot_keys(
            crowded(spark, 60_000), lookup_df, ["key"], "id"
        )
    partition_ids_df = salted_df.repartition(40, "key", SALT).selectExpr(
        "spark_partition_id() AS part"
    )
    assert (
        max(n for _, n in rows(partition_ids_df.groupBy("part").count()))
        < 1.6 * 60_000 / 40
    )
    assert replicated_df.count() < 3 * lookup_df.count()


@pytest.mark.parametrize("n_facts, n_keys", [(900, 300), (0, 300), (900, 0)])
@pytest.mark.parametrize("limit", [sizing.MAX_BROADCAST_ROWS, -1])
def test_lookup_matches_left_join_with_duplicate_keys_and_mismatched_key_types(
    spark, monkeypatch, limit, n_facts, n_keys
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", limit)
    facts_df = crowded(spark, n_facts)
    lookup_df = spark.range(2 * n_keys).selectExpr(
        "int(id div 2) AS key", "id AS value"
    )
    assert rows(left_join_lookup(facts_df, lookup_df, ["key"], "id")) == rows(
        facts_df.join(lookup_df, "key", "left")
    )
