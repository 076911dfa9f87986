from tradecast.operators.models import MAX_ROWS_PER_FIT_PARTITION, sized_for_fitting


def test_rows_of_one_large_split_are_dealt_out(spark):
    n = 3 * MAX_ROWS_PER_FIT_PARTITION
    sizes = sized_for_fitting(spark.range(0, n, 1, 1), n).rdd.mapPartitions(lambda p: [sum(1 for _ in p)]).collect()
    assert sum(sizes) == n
    assert max(sizes) <= 1.01 * MAX_ROWS_PER_FIT_PARTITION


def test_small_partitions_are_joined(spark):
    assert sized_for_fitting(spark.range(0, 1000, 1, 8), 1000).rdd.getNumPartitions() == 1
