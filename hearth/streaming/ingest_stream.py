"""The insert-only load as a file stream over the landing folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import ingest
from hearth.session import pin_utc
from hearth.sources.feed import RAW_LINES, as_landed


def landed_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of newly landed feed files without their headers, oldest file first, `files_per_batch` files at a time."""
    return as_landed(
        spark.readStream.format("csv")
        .schema("line string")
        .options(**RAW_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        # A file is new until it was read, however old it is.
        .option("maxFileAge", "36500d")
        .load(landing)
    )


def ingest_stream(spark: SparkSession, landing: str, lake_path: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Apply the insert-only load to every landed file not yet processed, one batch per file.

    Progress lives in `checkpoint`, so a restart resumes after the last finished
    batch.  Each batch writes to a load folder named by the stream's own id and its batch
    number and replaces it if the batch is replayed, so a replay never appends twice and
    streams with other checkpoints never touch each other's rows.  Runs until no
    unprocessed file remains and returns every row the stream's loads appended."""
    pin_utc(spark)

    def stream_id() -> str:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest(spark, batch, lake_path, load_id=f"{stream_id()}-{batch_id:08d}")

    query = (
        landed_line_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest.read_loads(spark, lake_path, stream_id())
