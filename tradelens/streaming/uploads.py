"""Uploaded files ingested into the stored tables, all at once or as they arrive.

Every upload gets a receipt: rejected (unknown kind or not a ``.csv`` name),
failed (no header, a record longer than the header, or two headers with one
normalised name) or loaded.  All uploads are judged in one pass.  Each
dataset's table is then replaced by its newest loaded upload, newest by receive
time and then id, however far back that lies.

Receipts are appended and read once per upload id, and a table is only replaced
by a newer upload, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import path_exists
from tradelens.sources import ingest, store
from tradelens.sources.uploads import cells_of, parsed_uploads

RECEIPT_SCHEMA = ("upload_id long, file_name string, received_at timestamp, status string, target string, rows long, "
                  "column_names array<string>")


def _stored_names() -> Column:
    """Column names of the stored table: those of the header, and for campaigns the ones that are filled in."""
    absent = ["company", "campaign_goal", "acquisition_cost", "roi", "conversion_rate"]
    renamed = F.when(F.array_contains("names", "channel_used"), F.col("names")).otherwise(
        F.transform("names", lambda x: F.when(x == "channel", "channel_used").otherwise(x)))
    filled = F.concat(renamed, F.array_except(F.array(*map(F.lit, absent)), F.col("names")))
    return F.when(F.col("kind") == "campaigns", filled).otherwise(F.col("names"))


def upload_receipts(parsed: DataFrame) -> DataFrame:
    """One receipt per parsed upload."""
    targets = F.create_map(*(F.lit(x) for pair in ingest.KIND_TO_DATASET.items() for x in pair))
    accepted = F.coalesce(F.col("file_name").endswith(".csv") & F.col("kind").isin(*ingest.KIND_TO_DATASET), F.lit(False))
    sound = F.col("regular") & (F.size(F.array_distinct("names")) == F.size("names"))
    judged = parsed.withColumn("status", F.when(~accepted, "rejected").when(~sound, "failed").otherwise("loaded"))
    loaded = F.col("status") == "loaded"
    return judged.select(
        "upload_id", "file_name", "received_at", "status", F.when(loaded, F.try_element_at(targets, F.col("kind"))).alias("target"),
        F.when(loaded, F.size("records")).cast("long").alias("rows"), F.when(loaded, _stored_names()).alias("column_names"))


def _newer(upload, current) -> bool:
    if current is None or current["received_at"] is None:
        return True
    return (upload["received_at"], upload["upload_id"]) > (current["received_at"], current["upload_id"])


def ingest_batch(batch: DataFrame, state: str, on_loaded: Callable[[str], None] | None = None) -> None:
    """Store the receipts of these uploads and replace each dataset's table by its newest loaded one.

    ``on_loaded(dataset)`` runs after each replacement.
    """
    spark = batch.sparkSession
    receipts_path = f"{state}/receipts"
    parsed = parsed_uploads(batch)
    receipts = upload_receipts(parsed)
    # At most one row per dataset.
    newest = receipts.where("status = 'loaded'").groupBy("target").agg(
        F.max(F.struct("received_at", "upload_id")).alias("at")).select("target", "at.*").collect()
    for upload in newest:
        if not _newer(upload, store.current_version(spark, f"{state}/tables", upload["target"])):
            continue
        one = parsed.where(F.col("upload_id") == upload["upload_id"])
        names = one.select("names").first()[0]
        ingest.load_dataset(ingest.cells_to_frame(cells_of(one), names), upload["target"], f"{state}/tables", upload=True,
                            source={"upload_id": upload["upload_id"], "received_at": upload["received_at"]})
        if on_loaded is not None:
            on_loaded(upload["target"])
    receipts.write.mode("append").parquet(receipts_path)


def stored_receipts(spark: SparkSession, state: str) -> DataFrame:
    """All receipts so far, with ``is_current`` for the last loaded upload of each target."""
    path = f"{state}/receipts"
    rows = spark.read.schema(RECEIPT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RECEIPT_SCHEMA)
    rows = rows.dropDuplicates(["upload_id"])
    last = rows.where("status = 'loaded'").groupBy("target").agg(F.max(F.struct("received_at", "upload_id"))["upload_id"].alias("_last"))
    return rows.join(F.broadcast(last), "target", "left").withColumn("is_current", F.coalesce(F.col("upload_id") == F.col("_last"), F.lit(False)))


def ingest_upload(uploads: DataFrame, state: str, on_loaded: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest a whole table of uploads and return the receipts."""
    ingest_batch(uploads, state, on_loaded)
    return stored_receipts(uploads.sparkSession, state).select(
        "upload_id", "file_name", "status", "target", "rows", "column_names", "is_current")


def upload_stream_ingest(spark: SparkSession, uploads_stream: DataFrame, state: str,
                         on_loaded: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest every upload available now; per target, the upload its table comes from and the number of loads."""
    query = (uploads_stream.writeStream.foreachBatch(lambda df, _: ingest_batch(df, state, on_loaded))
             .option("checkpointLocation", f"{state}/checkpoints/ingest").trigger(availableNow=True).start())
    query.awaitTermination()
    receipts = stored_receipts(spark, state).where("status = 'loaded'")
    return receipts.groupBy("target").agg(
        F.max(F.when(F.col("is_current"), F.col("upload_id"))).alias("upload_id"),
        F.max(F.when(F.col("is_current"), F.col("rows"))).alias("rows"), F.count("*").alias("loads"))
