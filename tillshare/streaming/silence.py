"""Registers that stay silent for longer than they ever did before, reported while they are silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillshare.session import checkpointed
from tillshare.sources.batches import BatchedTable, newest, write_batch
from tillshare.streaming.source import receipt_line_stream, run_available, start_batches

# A register's usual pauses are known from this many deliveries on.
KNOWN_AFTER = 11
# Deliveries of a register are put in order one day at a time.
_DAY = 86_400_000_000
_STATE = "kkt_number string, part long, first long, last long, deliveries long, longest long, records array<struct<before: long, pause: long, place: long>>, reported boolean"


def _registers(root: str) -> BatchedTable:
    return BatchedTable(f"{root}/registers", ["kkt_number"], dict.fromkeys(("last", "deliveries", "longest", "reported"), newest))


def _clock(root: str) -> BatchedTable:
    return BatchedTable(f"{root}/clock", [], {"clock": F.max})


def _days(deliveries: DataFrame) -> DataFrame:
    """Per register and day of deliveries: first, last, number, longest pause, and pauses longer than all before them that day."""
    day = Window.partitionBy("kkt_number", "part").orderBy("at")
    pauses = deliveries.withColumn("part", F.expr(f"at DIV {_DAY}")).withColumn("before", F.lag("at").over(day)).withColumn("place", F.row_number().over(day) - 1)
    pauses = pauses.withColumn("pause", F.col("at") - F.col("before"))
    record = F.col("pause") > F.coalesce(F.max("pause").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    pauses = pauses.withColumn("record", F.when(record, F.struct("before", "pause", F.col("place").cast("long").alias("place"))))
    return pauses.groupBy("kkt_number", "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("deliveries"), F.max("pause").alias("longest"), F.collect_list("record").alias("records"), F.lit(False).alias("reported")
    )


def silences(known: DataFrame | None, lines: DataFrame, clock: int) -> tuple[DataFrame, DataFrame]:
    """Silences not reported yet, and the registers whose state changed.

    ``known`` holds each register's state before ``lines``: last delivery, number of deliveries, longest
    pause, and whether its present silence was reported.  ``clock`` is the latest arrival so far.  Times are in
    microseconds.

    A register falls silent when a pause outgrows all earlier ones, so only record pauses matter.  Each day of
    a register is ordered by itself and keeps its own records; the days, few per register, are then put
    in order after the state.  So a busy register is spread over its days.
    """
    spark = lines.sparkSession
    arrived = lines.where("kkt_number IS NOT NULL").select("kkt_number", F.unix_micros("received_at").alias("at")).distinct()
    if known is None:
        known = spark.createDataFrame([], _STATE)
    else:
        last = known.select("kkt_number", F.col("last").alias("_last"))
        arrived = arrived.join(last, "kkt_number", "left").where("_last IS NULL OR at > _last").drop("_last")
        known = known.selectExpr("kkt_number", "-9223372036854775808 AS part", "CAST(NULL AS BIGINT) AS first", "last", "deliveries", "longest", "CAST(array() AS array<struct<before: bigint, pause: bigint, place: bigint>>) AS records", "reported")
    order = Window.partitionBy("kkt_number").orderBy("part")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = known.unionByName(_days(arrived))
    parts = parts.withColumn("before", F.lag("last").over(order)).withColumn("border", F.col("first") - F.col("before"))
    parts = parts.withColumn("told", F.coalesce(F.lag("reported").over(order), F.lit(False)))
    parts = parts.withColumn("count", F.coalesce(F.sum("deliveries").over(earlier), F.lit(0)))
    parts = parts.withColumn("usual", F.max(F.greatest("longest", "border")).over(earlier))
    parts = parts.withColumn("newest", F.lead("part").over(order).isNull())
    parts = checkpointed(parts)

    ended = parts.where((F.col("count") >= KNOWN_AFTER) & (F.col("border") > F.col("usual")) & ~F.col("told")).select("kkt_number", "before", "usual")
    inside = parts.select("kkt_number", "count", F.greatest("usual", "border").alias("level"), F.posexplode("records").alias("i", "record"), "records")
    longest_before = F.greatest("level", F.when(F.col("i") > 0, F.col("records")[F.greatest(F.col("i") - 1, F.lit(0))]["pause"]))
    inside = inside.withColumn("usual", longest_before).where((F.col("count") + F.col("record.place") >= KNOWN_AFTER) & (F.col("record.pause") > F.col("usual")))
    now = parts.where("newest").select("kkt_number", "last", (F.col("count") + F.col("deliveries")).alias("deliveries"), F.greatest("usual", "border", "longest").alias("longest"), "reported", "part")
    silent = (F.col("deliveries") >= KNOWN_AFTER) & (F.col("last") + F.col("longest") < clock)
    begun = now.where(silent & ~F.col("reported")).select("kkt_number", "last", "longest")
    found = ended.union(inside.select("kkt_number", "record.before", "usual")).union(begun).toDF("kkt_number", "last", "pause")
    found = found.select("kkt_number", F.timestamp_micros("last").alias("last_delivery"), F.timestamp_micros(F.col("last") + F.col("pause")).alias("due_at"))
    changed = now.where((F.col("part") > F.lit(-(1 << 63))) | (silent & ~F.col("reported")))
    return found, changed.select("kkt_number", "last", "deliveries", "longest", F.coalesce(silent, F.lit(False)).alias("reported"))


def start_silence_watch(spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files: int | None = None):
    """Start the query that adds each new silence to ``<root>/silences``, read in the order of arrival.

    Every micro-batch checks all registers against the latest arrival, so a silence is reported while it lasts.
    The state before a batch is read from earlier batches only, so repeating a batch reports the same silences
    in the same place.  ``trigger`` and ``max_files`` limit micro-batches as in the other streams.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.select("kkt_number", "received_at").persist()
        _clock(root).write(batch.select(F.unix_micros("received_at").alias("clock")), epoch)
        clock = _clock(root).read(spark).first()["clock"]
        if clock is not None:
            found, changed = silences(_registers(root).read(spark, before=epoch), batch, clock)
            write_batch(found, f"{root}/silences", epoch)
            _registers(root).write(changed, epoch)
        batch.unpersist()

    return start_batches(receipt_line_stream(spark, source, max_files), write, f"{root}/_checkpoints/silence", trigger)


def silent_registers(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the watch over the files available now and return all silences reported so far."""
    run_available(start_silence_watch(spark, source, root, max_files=max_files))
    return spark.read.parquet(f"{root}/silences").select("kkt_number", "last_delivery", "due_at")
