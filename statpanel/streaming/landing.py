"""Exactly-once intake of landed workbook cells into a raw cell store.

Landed files are read as a file stream. Progress lives in the checkpoint, so
a restarted job resumes where it stopped. A landing is a folder: all files in
it that hold cells of a workbook belong together, even if they arrive in
several micro-batches. The first landing of a workbook counts; later landings
of the same workbook are left out.

A ledger beside the cells has a line for each workbook and batch, written
before the batch's cells. A batch looks up its own workbooks there. Only for a
workbook that an earlier or an interrupted batch has begun are stored cells
read, and only those of the batches named. So a replayed batch adds nothing
twice, stored cells are never rewritten, and a batch's cost doesn't grow with
the cells in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.session import ensure_checkpoint_dir
from statpanel.sources.sinks import path_exists

RAW_CELL_SCHEMA = "workbook string, sheet string, row int, col int, value string"
LEDGER_SCHEMA = "workbook string, landing string, batch bigint"
CELL_KEY = ["workbook", "sheet", "row", "col"]
# Spark skips names that begin with an underscore when it reads the store.
LEDGER = "_ledger"


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/{LEDGER}"
    return (spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], LEDGER_SCHEMA))


def _store_batch(spark: SparkSession, store: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("landing", F.regexp_replace("_file", "/[^/]*$", ""))
        offers = landed.groupBy("workbook", "landing").agg(F.min("_mtime").alias("_mtime"))
        ledger = _ledger(spark, store)
        held = ledger.groupBy("workbook").agg(F.first("landing").alias("_held"),
                                              F.collect_set("batch").alias("_batches"))
        offers = offers.join(held, "workbook", "left").where("_held IS NULL OR _held = landing")
        first = F.row_number().over(Window.partitionBy("workbook").orderBy("_mtime", "landing"))
        ensure_checkpoint_dir(spark)
        chosen = offers.withColumn("_k", first).where("_k = 1").select("workbook", "landing", "_batches").checkpoint()
        begun = [r[0] for r in chosen.select(F.explode("_batches")).distinct().collect()]
        named = chosen.where(~F.array_contains(F.coalesce("_batches", F.array()), F.lit(batch_id)))
        (named.select("workbook", "landing", F.lit(batch_id).cast("bigint").alias("batch"))
         .coalesce(1).write.mode("append").parquet(f"{store}/{LEDGER}"))
        cells = landed.join(chosen, ["workbook", "landing"], "left_semi").select(*CELL_KEY, "value")
        cells = cells.dropDuplicates(CELL_KEY)
        earlier = [path for path in (f"{store}/batch={b}" for b in begun) if path_exists(spark, path)]
        if earlier:
            known = spark.read.schema(RAW_CELL_SCHEMA).option("basePath", store).parquet(*earlier)
            cells = cells.join(known.select(*CELL_KEY), CELL_KEY, "left_anti")
        # One task per workbook writes its cells, so each workbook lands as one file.
        (cells.repartition("workbook").write.mode("append").partitionBy("workbook")
         .parquet(f"{store}/batch={batch_id}"))
    return handle


def ingest_landed_cells(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every workbook landed under ``landing`` that the store lacks, then
    stop; returns the raw cell store."""
    reader = (spark.readStream.schema(RAW_CELL_SCHEMA).format("parquet")
                   .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing).select(*CELL_KEY, "value", F.col("_metadata.file_path").alias("_file"),
                                         F.col("_metadata.file_modification_time").alias("_mtime"))
    query = (stream.writeStream.foreachBatch(_store_batch(spark, store))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    if not path_exists(spark, f"{store}/{LEDGER}"):
        return spark.createDataFrame([], RAW_CELL_SCHEMA)
    return spark.read.schema(RAW_CELL_SCHEMA).parquet(store).select(*CELL_KEY, "value")
