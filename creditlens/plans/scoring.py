"""Scoring uploaded transaction files.

The scoring service builds an upload's model features from that upload
alone: RFMS ranks, labels and weights of evidence are refitted on each file
(grouped by ``file_id``), with the supplied break list for binning. The
logistic model trained on the history is then applied to every valid line.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import recode_pricing
from creditlens.operators import binning, frozen, models, woe
from creditlens.operators import rfms as rfms_ops
from creditlens.plans import modelling
from creditlens.plans.common import LABELLED_INPUT, load_transactions
from creditlens.plans.scorecard import MODEL_FEATURES, TARGET, supplied_bins
from creditlens.session import fresh_dir, list_names, materialize
from creditlens.sources import uploads
from creditlens.sources.breaks import VariableBins
from creditlens.sources.tables import read_table
from creditlens.functions.timeparse import UTC_TIME_DUCKDB

LINE_KEYS = ["file_id", "line_no", "TransactionId", "CustomerId"]


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.checked_lines(read_table(spark, data_dir, "upload_rows"))


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that scoring rejects, with the first failing check."""
    return uploads.quarantine(_checked(spark, data_dir))


_LINES_SQL = """lines AS (SELECT DISTINCT * FROM upload_rows),
checked AS (
  SELECT *, """ + UTC_TIME_DUCKDB.format(c="TransactionStartTime") + """ AS start_time,
         CASE WHEN CustomerId IS NULL THEN 'CustomerId'
              WHEN NOT coalesce(regexp_full_match(trim(Amount), '-?[0-9]+(\\.[0-9]+)?'), false) THEN 'Amount'
              WHEN """ + UTC_TIME_DUCKDB.format(c="TransactionStartTime") + """ IS NULL THEN 'TransactionStartTime'
         END AS reason
  FROM lines)"""

UPLOAD_QUARANTINE_SQL = "WITH " + _LINES_SQL + """
SELECT file_id, line_no, TransactionId, Amount, TransactionStartTime, reason FROM checked WHERE reason IS NOT NULL"""


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: line counts, invalid lines, customers, time range and re-uploads."""
    return uploads.file_summary(read_table(spark, data_dir, "upload_files"),
                                read_table(spark, data_dir, "upload_rows"))


UPLOAD_FILE_SUMMARY_SQL = "WITH " + _LINES_SQL + """,
per AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
               count(DISTINCT CustomerId) FILTER (WHERE reason IS NULL) AS n_customers,
               min(start_time) FILTER (WHERE reason IS NULL) AS first_time,
               max(start_time) FILTER (WHERE reason IS NULL) AS last_time
        FROM checked GROUP BY file_id),
stored AS (SELECT file_id, count(*) AS s FROM upload_rows GROUP BY file_id),
ids AS (SELECT DISTINCT file_id, TransactionId FROM checked),
sets AS (SELECT file_id, list_sort(list(TransactionId)) AS tids FROM ids GROUP BY file_id),
f AS (SELECT f.file_id, f.file_name, f.received_at, s.tids FROM upload_files f LEFT JOIN sets s USING (file_id)),
re AS (SELECT a.file_id, min_by(b.file_id, (b.received_at, b.file_id)) AS reupload_of
       FROM f a JOIN f b ON a.tids = b.tids AND b.received_at < a.received_at AND a.file_id <> b.file_id
       GROUP BY a.file_id)
SELECT f.file_id, f.file_name, f.received_at, coalesce(n_lines, 0) AS n_lines,
       coalesce(s, 0) - coalesce(n_lines, 0) AS n_repeated, coalesce(n_invalid, 0) AS n_invalid,
       coalesce(n_customers, 0) AS n_customers, first_time, last_time, reupload_of
FROM f LEFT JOIN per USING (file_id) LEFT JOIN stored USING (file_id) LEFT JOIN re USING (file_id)"""


def _file_transactions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    typed = uploads.typed_lines(_checked(spark, data_dir))
    return typed, uploads.file_transactions(typed)


def file_labels(tx: DataFrame) -> DataFrame:
    """RFMS values, RiskScore and RiskLabel per (file, customer), each file on its own."""
    return rfms_ops.customer_labels(tx, groups=["file_id"], few_groups=False)


def upload_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFMS values, risk score and label of each upload's customers, per file."""
    _, tx = _file_transactions(spark, data_dir)
    return file_labels(tx)


UPLOAD_RISK_LABELS_SQL = "WITH " + _LINES_SQL + """,
valid AS (SELECT * REPLACE (CAST(trim(Amount) AS DOUBLE) AS Amount) FROM checked WHERE reason IS NULL),
tx AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY file_id, TransactionId ORDER BY line_no) = 1),
latest AS (SELECT file_id, max(start_time) AS as_of FROM tx GROUP BY file_id),
cust AS (
  SELECT file_id, CustomerId,
         CAST(floor((epoch(any_value(as_of)) - epoch(max(start_time))) / 86400) AS BIGINT) AS Recency,
         count(*) AS Frequency,
         CAST(sum(CAST(Amount AS DECIMAL(38,10))) AS DOUBLE) AS Monetary,
         round(coalesce(stddev_samp(Amount), 0), 4) AS Stability
  FROM tx JOIN latest USING (file_id) GROUP BY file_id, CustomerId),
ranked AS (
  SELECT file_id, CustomerId,
   (rank() OVER (PARTITION BY file_id ORDER BY Recency) + (count(*) OVER (PARTITION BY file_id, Recency) - 1) / 2.0)
 + (rank() OVER (PARTITION BY file_id ORDER BY Frequency DESC) + (count(*) OVER (PARTITION BY file_id, Frequency) - 1) / 2.0)
 + (rank() OVER (PARTITION BY file_id ORDER BY Monetary DESC) + (count(*) OVER (PARTITION BY file_id, Monetary) - 1) / 2.0)
 + (rank() OVER (PARTITION BY file_id ORDER BY Stability DESC) + (count(*) OVER (PARTITION BY file_id, Stability) - 1) / 2.0)
   AS RiskScore
  FROM cust),
med AS (SELECT file_id, quantile_cont(RiskScore, 0.5) AS m FROM ranked GROUP BY file_id)
SELECT c.file_id, c.CustomerId, c.Recency, c.Frequency, c.Monetary, c.Stability, CAST(r.RiskScore AS DOUBLE) AS RiskScore,
       CAST(CASE WHEN r.RiskScore > med.m THEN 1 ELSE 0 END AS INT) AS RiskLabel
FROM cust c JOIN ranked r USING (file_id, CustomerId) JOIN med USING (file_id)"""


# Features whose WoE enters the model, and so whose breaks a per-file refit fits.
REFIT_NUMERIC = ["Amount", "Recency", "Frequency"]
REFIT_CATEGORICAL = ["ProviderId", "ProductId", "PricingStrategy"]


def upload_matrix(typed: DataFrame, bins: list[VariableBins] | None = None) -> DataFrame:
    """The twelve model features of every valid line, refitted per file.

    Labels come from the file's own customers; WoE values are fitted on the
    file's lines and joined back per (file, bin). Bins are the given break
    list, or, without one, monotone and categorical breaks fitted on each
    file's own lines.
    """
    tx = uploads.file_transactions(typed)
    labels = file_labels(tx)
    lines = materialize(
        typed.withColumn("PricingStrategy", recode_pricing("PricingStrategy"))
             .join(labels, ["file_id", "CustomerId"]), "upload_labelled_lines")
    if bins is None:
        numeric = materialize(binning.monotonic_breaks(lines, REFIT_NUMERIC, groups=["file_id"]),
                              "upload_numeric_bins")
        grouped = materialize(binning.categorical_breaks(lines, REFIT_CATEGORICAL, groups=["file_id"]),
                              "upload_level_groups")
        variables = [*REFIT_NUMERIC, *REFIT_CATEGORICAL]
        labelled = materialize(woe.fitted_bin_labels(lines, numeric, grouped, REFIT_NUMERIC, REFIT_CATEGORICAL,
                                                     keep=["line_no", "RiskLabel"], groups=["file_id"]),
                               "upload_bin_labels")
        table = woe.woe_table_of_labels(labelled, variables, groups=["file_id"])
        encoded = lines.join(woe.woe_apply_labels_by_join(labelled, variables, table, keep=["line_no"], groups=["file_id"]),
                             ["file_id", "line_no"])
    else:
        bins = [b for b in bins if f"{b.variable}_woe" in MODEL_FEATURES]
        table = woe.woe_table(lines, bins, groups=["file_id"])
        encoded = woe.woe_apply_by_join(lines, bins, table, keep=[c for c in lines.columns if c != "file_id"], groups=["file_id"])
    matrix = encoded.select(*LINE_KEYS, *MODEL_FEATURES, F.col("RiskLabel").alias(TARGET))
    return models.model_input(matrix, MODEL_FEATURES)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every valid uploaded line, with ranks, labels, breaks
    and weights of evidence all refitted on the line's own file."""
    typed = uploads.typed_lines(_checked(spark, data_dir))
    return upload_matrix(typed)


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """The saved logistic model for this history (trained and saved if missing)."""
    return modelling.saved_logistic_model(spark, data_dir)


def score_lines(typed: DataFrame, bins: list[VariableBins], model) -> DataFrame:
    """Class-1 probability and prediction for every valid line, from a fitted
    pipeline or the path of a saved one."""
    if isinstance(model, str):
        model = models.load_model(model)
    return models.predict(model, upload_matrix(typed, bins), LINE_KEYS)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid line of the uploaded files with the saved logistic
    model; write keyed predictions and the quarantine; return the predictions."""
    path = trained_model_path(spark, data_dir)
    checked = _checked(spark, data_dir)
    out = fresh_dir(spark, "batch_score")
    preds = score_lines(uploads.typed_lines(checked), supplied_bins(spark, data_dir), path)
    preds.write.parquet(os.path.join(out, "predictions"))
    uploads.quarantine(checked).write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "predictions"))


def prediction_reply(files: DataFrame, preds: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per file: its predictions in line order and its rejected line count.

    The list is one file's reply, so each file's predictions are gathered in
    one place by design; nothing else is grouped that way.
    """
    lists = preds.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "prediction"))).alias("_p"))
    bad = rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (files.select("file_id", "file_name").join(lists, "file_id", "left").join(bad, "file_id", "left")
                 .select("file_id", "file_name",
                         F.coalesce(F.transform("_p", lambda x: x.getField("prediction")),
                                    F.array().cast("array<int>")).alias("predictions"),
                         F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected")))


def upload_predictions_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's reply per uploaded file: predictions in line order."""
    path = trained_model_path(spark, data_dir)
    checked = _checked(spark, data_dir)
    preds = score_lines(uploads.typed_lines(checked), supplied_bins(spark, data_dir), path)
    return prediction_reply(read_table(spark, data_dir, "upload_files"), preds, uploads.quarantine(checked))


FROZEN_PREFIX = "frozen_scoring_model"


def train_frozen_pipeline(spark: SparkSession, data_dir: str) -> str:
    """Save all that scoring needs from the history as one pipeline: how its
    customers were ranked, its weights of evidence and the logistic model."""
    tx = materialize(load_transactions(spark, data_dir, LABELLED_INPUT), "transactions")
    labeller = frozen.RiskLabeller().fit(tx)
    labelled = rfms_ops.labelled_transactions(tx, labeller.labels)
    encoder = frozen.ScorecardEncoder(supplied_bins(spark, data_dir), MODEL_FEATURES).fit(labelled)
    model = models.load_model(trained_model_path(spark, data_dir))
    return models.save_model(PipelineModel([labeller, encoder, model]), os.path.join(modelling.models_dir(spark, data_dir), "frozen"), FROZEN_PREFIX)


def frozen_pipeline_path(spark: SparkSession, data_dir: str) -> str:
    """The newest frozen scoring pipeline of this data folder (trained and saved if missing)."""
    folder = os.path.join(modelling.models_dir(spark, data_dir), "frozen")
    name = models.newest_model(list_names(spark, folder), FROZEN_PREFIX)
    return os.path.join(folder, name) if name else train_frozen_pipeline(spark, data_dir)


def score_with_frozen_pipeline(path: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Score typed lines with a saved pipeline alone, as of the time their files were received."""
    received = files.select("file_id", F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz")).alias("as_of"))
    return models.predict(models.load_model(path, lines.sparkSession), lines.join(received, "file_id"), LINE_KEYS)


def frozen_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded lines against the history instead of against their file.

    Each customer's RFMS measures come from its own file, as of the moment the
    file was received, but ranks, the label threshold and weights of evidence are
    the history's, so a line's score does not depend on the other customers of
    its upload. All of that comes from one saved pipeline, so the cost follows
    the uploads, not the history.
    """
    path = frozen_pipeline_path(spark, data_dir)
    return score_with_frozen_pipeline(path, uploads.typed_lines(_checked(spark, data_dir)), read_table(spark, data_dir, "upload_files"))
