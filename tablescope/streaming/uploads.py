"""Ingesting uploads as they arrive.

Each micro-batch of uploads is decoded with the batch readers; its statuses,
its quarantined (unreadable) uploads and its cleaned tables are written under
the batch's own id, and each cleaned table goes to a folder of its own, put
in place by a rename. A replayed batch rewrites exactly what it wrote
before, and the checkpoint makes a restarted job resume after the last
committed batch, so every file is ingested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.operators import uploaded
from tablescope.operators import uploaded_cleaning as cleaning
from tablescope.session import Scratch
from tablescope.sources.published import publish_csv
from tablescope.streaming.sinks import per_batch, read_batches, write_batch

STATUS_SCHEMA = "file_id bigint, file_name string, reader string, status string, n_rows bigint, n_columns int"


def start_ingest(uploads: DataFrame, root: str, trigger_once: bool = False) -> StreamingQuery:
    root = root.rstrip("/")
    scratch = Scratch(uploads.sparkSession, "arrived-uploads")

    def ingest_batch(batch: DataFrame, bid: int) -> None:
        # Uploads that arrive in one file are dealt to many tasks. They are read back in the session that started
        # the stream, since a stream's own session plans without adaptive execution.
        u = uploaded.decode(scratch.keep(batch.repartition("file_id"), str(bid)))
        write_batch(u.files.select(*[c.split()[0] for c in STATUS_SCHEMA.split(", ")]), f"{root}/status", bid)
        write_batch(
            u.files.where(F.col("status") == "unreadable").select("file_id", "file_name", "reader", "problem"),
            f"{root}/quarantine", bid,
        )
        cleaned = cleaning.clean(u)
        publish_csv(cleaning.csv_lines(cleaned), cleaned.files.select("file_id", F.col("file_id").cast("string").alias("name")), f"{root}/cleaned")
        scratch.drop(str(bid))

    w = uploads.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(per_batch(ingest_batch))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """One row per ingested upload (the latest batch wins if a file id ever arrived twice)."""
    status = read_batches(spark, f"{root.rstrip('/')}/status", STATUS_SCHEMA)
    return status.groupBy("file_id").agg(F.max_by(F.struct(*STATUS_SCHEMA_COLUMNS[1:]), "batch_id").alias("s")).select(
        "file_id", "s.*"
    )


STATUS_SCHEMA_COLUMNS = [c.split()[0] for c in STATUS_SCHEMA.split(", ")]
