"""Structured Streaming over uploaded files as they land in a folder.

Each landed Parquet file holds the lines of one upload. A micro-batch takes
many uploads at once; each is still scored (or labelled) on its own, because
every step groups by file.

Exactly-once output without deleting anything: each micro-batch writes its
rows to a new attempt folder ``batch-<id>-<uuid>``. A batch that is re-run
after a restart produces the same rows again (same input files, same
batch id, deterministic work), so readers keep one row per key. Progress is
checkpointed by Spark in ``checkpoint_dir``; queries run with
``availableNow`` and stop when the landed files are processed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions import exact_sum
from creditlens.session import DEFAULT_CONF, materialize
from creditlens.sources import uploads
from creditlens.sources.breaks import VariableBins
from creditlens.sources.tables import UPLOAD_ROWS_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PREDICTION_KEY = ["file_id", "line_no"]
LABEL_KEY = ["file_id", "CustomerId"]


#: Bytes of landed files in one micro-batch, about. Every batch has the same fixed
#: cost, so their number follows the volume of the uploads, not how many there are.
BATCH_BYTES = 512 << 20


def upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploaded lines as a stream, oldest landed file first; a micro-batch takes
    ``files_per_batch`` uploads or, without it, as many as fit ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(UPLOAD_ROWS_SCHEMA)
                 .option(*limit)
                 .option("recursiveFileLookup", True)
                 .parquet(landing_dir))


def write_attempt(rows: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write one attempt at a batch to a folder of its own."""
    rows.write.parquet(os.path.join(output_dir, f"batch-{batch_id:09d}-{uuid.uuid4().hex}"))


def _attempt_writer(output_dir: str, transform: Callable[[DataFrame], DataFrame]):
    return lambda batch, batch_id: write_attempt(transform(batch), output_dir, batch_id)


def _run(stream: DataFrame, writer, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name)
                  .foreachBatch(writer)
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True)
                  .start())


def score_uploads(spark: SparkSession, landing_dir: str, bins: list[VariableBins], model_path: str,
                  output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Score each landed upload with the saved model, each upload on its own.

    Invalid lines go to ``output_dir/quarantine`` with their reason, written
    the same attempt-per-batch way as the predictions.
    """
    from creditlens.operators.models import load_model
    from creditlens.plans.scoring import score_lines

    model = load_model(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = materialize(uploads.checked_lines(batch), "stream_checked_lines")
        write_attempt(uploads.quarantine(checked), os.path.join(output_dir, "quarantine"), batch_id)
        write_attempt(score_lines(uploads.typed_lines(checked), bins, model), output_dir, batch_id)

    return _run(upload_stream(spark, landing_dir, files_per_batch), write, checkpoint_dir, "score_uploads")


def label_uploads(spark: SparkSession, landing_dir: str, output_dir: str,
                  checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Recompute RFMS labels of each landed upload's customers, per upload."""
    from creditlens.plans.scoring import file_labels

    def transform(batch: DataFrame) -> DataFrame:
        typed = uploads.typed_lines(uploads.checked_lines(batch))
        return file_labels(uploads.file_transactions(typed))

    return _run(upload_stream(spark, landing_dir, files_per_batch), _attempt_writer(output_dir, transform),
                checkpoint_dir, "label_uploads")


def customer_totals(spark: SparkSession, landing_dir: str, output_dir: str,
                    checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running per-customer totals over all valid uploaded lines.

    A TransactionId counts once across all batches (re-uploads and repeated
    deliveries included): the stream drops repeated ids with state kept in
    the checkpoint, then aggregates per customer. Late lines still count, so
    no watermark discards them; the state grows with the distinct ids, so a
    RocksDB state store keeps it on disk. Every batch writes only the customers
    it changed (update mode); a customer's newest row is the answer.
    """
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    lines = upload_stream(spark, landing_dir, files_per_batch)
    typed = uploads.typed_lines(lines.withColumn("reason", uploads.rejection_reason()))
    totals = (typed.dropDuplicates(["TransactionId"])
                   .groupBy("CustomerId")
                   .agg(F.count(F.lit(1)).alias("n_transactions"),
                        exact_sum("Amount").alias("total_amount"),
                        F.max("start_time").alias("last_time")))
    return (totals.writeStream.queryName("customer_totals")
                  .outputMode("update")
                  .foreachBatch(_attempt_writer(output_dir, lambda df: df))
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True)
                  .start())


def read_once_per_key(spark: SparkSession, output_dir: str, key: list[str]) -> DataFrame:
    """All attempts written under ``output_dir``, one row per key."""
    return spark.read.parquet(os.path.join(output_dir, "batch-*")).dropDuplicates(key)


def read_latest(spark: SparkSession, output_dir: str, key: list[str]) -> DataFrame:
    """The newest row of every key (the result of an update-mode query); the
    batch id is read from each file's folder name."""
    rows = spark.read.parquet(os.path.join(output_dir, "batch-*"))
    batch = F.regexp_extract(F.input_file_name(), r"batch-([0-9]+)-", 1).cast("long")
    newest = rows.withColumn("_batch", batch).groupBy(*key).agg(F.max_by(F.struct(*rows.columns), "_batch").alias("_row"))
    return newest.select("_row.*")
