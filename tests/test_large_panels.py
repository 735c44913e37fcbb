"""Test that partition sizes stay bounded as the panel grows."""

from pyspark.sql.functions import add_months, col, floor, lit, spark_partition_id

from demandloom.sources.tables import Tables


def test_deduplication_keeps_partition_sizes_bounded(spark, tmp_path, plan_of):
    # Write a synthetic panel to a single small file, with 10% of its rows duplicated.
    record_id = col("id") % 1_000_000
    panel_df = spark.range(0, 1_100_000, numPartitions=1).select(
        add_months(lit("2020-01-01"), (record_id % 50).cast("int")).alias("date"),
        lit("brand").alias("brand"),
        floor(record_id / 50).cast("string").alias("region"),
        lit(3).cast("bigint").alias("sales"),
    )
    panel_df.write.parquet(f"{tmp_path}/monthly_demand.parquet")
    for columns in (["sales"], []):
        history_df = Tables(spark, str(tmp_path)).history(*columns)
        plan = plan_of(history_df).split("\n\n")[0]
        assert (
            plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
        )
        partition_sizes = [
            size
            for _, size in history_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) <= 500_000
