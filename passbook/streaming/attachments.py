"""Statement attachments saved as mailbox messages arrive.

Each arriving message goes through the same selection, naming and decoding
as the batch intake.  A (mailbox, file name) is emitted once: the set of
emitted names is the stream's checkpointed de-duplication state, and names
the store already holds are removed by a join with the static file listing.
Each micro-batch writes its new files (never overwriting) and records the
emitted rows in a results table, one folder per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passbook.operators import intake as I
from passbook.sinks.files import write_files


def new_names(messages: DataFrame, routes: DataFrame, files: DataFrame, root: str) -> DataFrame:
    selected = I.select_statement_mails(messages, routes)
    cands = I.named_candidates(selected).withColumn("content", I.decode_payload(F.col("provider"), F.col("data")))
    cands = cands.where(F.col("content").isNotNull() & (F.length("content") > 0))
    fresh = I.not_stored(cands, files, root)
    return fresh.dropDuplicates(["mailbox", "file_name"]).select("mailbox", "file_name", "bank", "message_id", "content")


def start(
    spark: SparkSession,
    messages_source: str,
    message_schema,
    routes: DataFrame,
    files: DataFrame,
    store_root: str,
    checkpoint: str,
    results: str,
    files_out: str,
    files_per_trigger: int = 64,
    file_filter: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(message_schema).option("maxFilesPerTrigger", files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(messages_source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_files(batch, files_out, "mailbox", "file_name").count()
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{results}/batch_id={batch_id}"
        )
        batch.unpersist()

    return (
        new_names(stream, routes, files, store_root)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def emitted(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.parquet(results).select("mailbox", "file_name", "bank", "message_id", "content")
