"""Monthly debit, credit and net totals kept current while ledger records
arrive, late loads included.

The running sums per month live in the stream's checkpointed state; no
watermark drops anything, so a record loaded many months after its date
still reaches its month (state holds one row per month, a small bounded
set).  Each micro-batch publishes the months it changed to a results table,
one folder per batch id, so a replayed batch rewrites its own output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from passbook.schema import MONEY

#: The ledger columns the totals need; the stream reads only these.
STREAM_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("debit", MONEY), T.StructField("credit", MONEY)]
)


def running_totals(records: DataFrame) -> DataFrame:
    return records.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit")
    )


def start(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    results: str,
    files_per_trigger: int = 64,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start the stream from the Parquet files at ``source`` (optionally
    only those whose name matches ``file_filter``)."""
    reader = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("net", F.col("credit") - F.col("debit"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{results}/batch_id={batch_id}")
        )

    writer = (
        running_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, results: str) -> DataFrame:
    """The latest published totals of every month."""
    published = spark.read.parquet(results)
    latest = published.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return published.join(latest, ["month", "batch_id"]).select("month", "debit", "credit", "net")
