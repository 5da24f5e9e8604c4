from pyspark.sql import functions as F

from tillshare.llm.ordering import ends_with_next, with_next


def test_every_row_meets_the_next_one_across_tasks(spark):
    for rows in (0, 1, 2, 500):
        table = spark.range(rows).select("id", F.concat(F.lit("t"), "id").alias("text"), F.lit(1).alias("first_word"))
        paired = with_next(table.repartitionByRange(7, F.desc("id")).sortWithinPartitions(F.desc("id"))).persist()
        last = F.col("next").isNull()
        ends = paired.where(F.col("first") | last).select("stretch", "first", last.alias("last"), F.struct("id", "text").alias("row"))
        found = paired.where(~last).select("id", "next.id", "next.text").union(ends_with_next(ends, "row").select("row.id", "next.id", "next.text"))
        assert sorted(map(tuple, found.collect())) == [(i, (i - 1) % rows, f"t{(i - 1) % rows}") for i in range(rows)]
        assert rows < 500 or paired.select("stretch").distinct().count() > 1
