from tradecast.functions.vectors import cosine


def test_cosine_of_a_vector_with_itself_stays_within_one(spark):
    rows = [([0.1 * i, 0.7, 1.3 / i],) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "v array<double>")
    assert df.select(cosine("v", "v").alias("c")).where("c > 1 OR c IS NULL").count() == 0
