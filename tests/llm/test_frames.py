from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import collect_sorted_tuples
from tickmood.llm.frames import salted_join, scratch_tables, materialize
from tickmood.session import get_shared_dir


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("int(id % 40) AS key", "id AS value")
    assert collect_sorted_tuples(
        salted_join(skewed_df, lookup_df, ["key"], by="id", how=how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr("id div 19000 AS key", "id")
    lookup_df = spark.range(2).toDF("key")
    partition_counts_df = (
        salted_join(skewed_df, lookup_df, ["key"], by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in collect_sorted_tuples(partition_counts_df)) < 6000


def test_tables_are_written_to_shared_dir_and_scratch_tables_are_removed(spark):
    with scratch_tables(spark) as checkpoint:
        scratch_df = checkpoint(spark.range(3))
        materialized_df = materialize(scratch_df)
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
    assert files and all(
        file.is_relative_to(get_shared_dir(spark)) and not file.exists()
        for file in files
    )
    assert materialized_df.count() == 3
