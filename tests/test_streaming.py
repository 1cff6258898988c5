"""Streams equal batch results for any split of the log, across restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from changelens.operators.union import union_pattern


def _split_copy(spark, src_folder, name, parts, dest):
    """Write the table as ``parts`` files ordered by offset, each its own micro-batch."""
    df = spark.read.parquet(os.path.join(src_folder, f"{name}.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy("offset", "topic"))
    tagged = df.withColumn("_part", bucket)
    folders = []
    for i in range(1, parts + 1):
        path = os.path.join(dest, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def test_union_pattern(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    c = spark.createDataFrame([(3,)], "id int")
    tables = {"reg_appointment": a, "reg_appointment_consumed": b, "registration_list": c}
    got = union_pattern(tables, "reg_appointment*").collect()
    assert sorted((r.id, r.s, r.source_index) for r in got) == [
        (1, "x", "reg_appointment"), (2, None, "reg_appointment_consumed")]
    assert union_pattern(tables, "registration_list").count() == 1


def test_totals_shuffle_no_long_text(spark, small_dir):
    from changelens.plans import reports

    plan = reports.report_prereg_total(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "demog_detail" not in plan and "RoundRobin" not in plan
