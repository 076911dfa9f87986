"""Which stored records the dense report uses."""

from datetime import datetime

from tradecast.plans.model_jobs import records_from_raw_lines
from tradecast.plans.outputs import RunFolder


def test_report_leaves_out_records_without_label_or_finite_numbers(spark, tmp_path):
    # Made-up delivered lines: the second has no label, the third an infinite number.
    good = ["1", "5", "1;2", "7", "3", "4", "5", "6", "7", "8", "11", "1", "1003", "2003", "3005", "12", "1785542572",
            "4014", "1:2", "13", "16", "0.97", "5017", "0.91", "0.99", "0.93", "0"]
    lines = [good, ["2", *good[1:-1], "-1"], ["3", *good[1:21], "Infinity", *good[22:]], ["4", *good[1:-1], "1"]]
    spark.createDataFrame([("f", i, datetime(2026, 8, 1), " ".join(v)) for i, v in enumerate(lines)],
                          "file_name string, line_no long, received_at timestamp_ntz, line string"
                          ).write.parquet(str(tmp_path / "ad_raw_lines.parquet"))
    spark.createDataFrame([], "row_key string, family string, qualifier string, value string, version long"
                          ).write.parquet(str(tmp_path / "ad_cells.parquet"))
    run = RunFolder(spark, "test-unlabelled")
    assert sorted(r.instance_id for r in records_from_raw_lines(spark, str(tmp_path), run).collect()) == [1, 4]
    reasons = sorted(r.reason for r in spark.read.parquet(run.child("rejected_records")).collect())
    assert reasons == ["no label", "not a number: shop_review_positive_rate"]
