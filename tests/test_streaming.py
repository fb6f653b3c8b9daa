"""Streams stopped part-way and restarted give the same result as one pass and as the batch job."""

import datetime as dt
import os
import random
import tempfile

from tablescope.operators import charts
from tablescope.streaming import monthly, uploads

SCHEMA = "row_id bigint, order_date string, sales double, loaded_at timestamp_ntz"
# Invented lines; some are loaded long after their order month, one is repeated, one has no date.
ROWS = [
    (1, "2020-01-05", 10.0, dt.datetime(2020, 1, 6)),
    (2, "2020-03-01", 5.0, dt.datetime(2020, 3, 2)),
    (3, "2020-01-20", 2.5, dt.datetime(2021, 6, 1)),
    (3, "2020-01-20", 2.5, dt.datetime(2021, 6, 1)),
    (4, "2020-05-31", float("nan"), dt.datetime(2021, 6, 2)),
    (5, "unknown", 8.0, dt.datetime(2022, 1, 1)),
    (6, "2019-12-31", 1.0, dt.datetime(2022, 2, 1)),
]


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_totals_survive_a_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-monthly-")
    landing, sink, ckpt = (os.path.join(run, p) for p in ("landing", "sink", "ckpt"))
    land(spark, ROWS[:3], landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    monthly.start_monthly_totals(stream, "order_date", "sales", "yyyy-MM-dd", sink, ckpt, trigger_once=True).awaitTermination()
    land(spark, ROWS[3:5], landing)
    land(spark, ROWS[5:], landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    monthly.start_monthly_totals(stream, "order_date", "sales", "yyyy-MM-dd", sink, ckpt, trigger_once=True).awaitTermination()
    got = sorted(map(tuple, monthly.current_monthly_totals(spark, sink).collect()))
    batch = sorted(map(tuple, charts.monthly_sum(spark.createDataFrame(ROWS, SCHEMA), "order_date", "sales").collect()))
    assert got == batch
    assert got[0] == (dt.date(2019, 12, 31), 1.0) and got[1] == (dt.date(2020, 1, 31), 15.0)


def test_arrived_uploads_are_ingested_with_adaptive_plans(spark, monkeypatch):
    run, adaptive = tempfile.mkdtemp(prefix="stream-uploads-"), []
    schema = "file_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
    # Invented uploads; the second is empty.
    rows = [(1, "a.csv", dt.datetime(2024, 1, 1), bytearray(b"x,y\n1,2\n")), (2, "b.csv", dt.datetime(2024, 1, 2), bytearray())]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/landing")

    def decode(batch, _decode=uploads.uploaded.decode):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return _decode(batch)

    monkeypatch.setattr(uploads.uploaded, "decode", decode)
    uploads.start_ingest(spark.readStream.schema(schema).parquet(f"{run}/landing"), f"{run}/out", trigger_once=True).awaitTermination()
    found = uploads.ingested(spark, f"{run}/out").select("file_id", "status", "n_rows")
    assert sorted(map(tuple, found.collect())) == [(1, "ok", 1), (2, "unreadable", None)]
    assert adaptive == ["true"]
