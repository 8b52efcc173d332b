"""Running counts of distinct data requests per submission day and type.

Submissions are read as a stream in arrival order. Resent copies are
dropped by submission id with no time limit (the ids seen so far live in the
state store, which spills to RocksDB on large streams), and each request is
counted in the UTC day it was submitted, however late it arrives. The
complete, small result (days x types) replaces the output table each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import trim_ws
from statpanel.sources.sinks import path_exists

SUBMISSION_SCHEMA = ("submission_id bigint, submitted_at timestamp, received_at timestamp, request_type string, "
                     "offence_category string, lga string, start_year int, end_year int, output_format string")
COUNT_SCHEMA = "submitted_date date, request_type string, requests bigint"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_counts(stream: DataFrame) -> DataFrame:
    """Distinct submissions per UTC submission date and trimmed request type."""
    once = stream.dropDuplicates(["submission_id"])
    day = F.to_date(F.to_utc_timestamp(F.col("submitted_at"), F.current_timezone()))
    return (once.groupBy(day.alias("submitted_date"), trim_ws("request_type").alias("request_type"))
                .agg(F.count(F.lit(1)).alias("requests")))


def _replace(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def count_request_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, rocksdb: bool = True) -> DataFrame:
    """Process every landed submission file, then stop; returns the counts table.

    The checkpoint holds offsets and state, so a restart neither loses nor
    double-counts submissions.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if rocksdb:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        reader = spark.readStream.schema(SUBMISSION_SCHEMA).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        counts = request_counts(reader.load(landing))
        query = (counts.writeStream.outputMode("complete").foreachBatch(_replace(output))
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    if not path_exists(spark, output):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(output)
