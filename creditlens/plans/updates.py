"""Jobs that bring uploads and history together: merged data, fresh labels and drift."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import is_plain_decimal, recode_pricing, trimmed
from creditlens.operators import drift
from creditlens.operators import rfms as rfms_ops
from creditlens.plans.common import LABELS_SQL, RFMS_INPUT, load_transactions
from creditlens.plans.scorecard import supplied_bins
from creditlens.plans.scoring import _LINES_SQL
from creditlens.session import fresh_dir, materialize
from creditlens.sources import transactions, uploads
from creditlens.sources.tables import TRANSACTION_COLUMNS, read_table


def refresh_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's label before and after the uploaded transactions.

    The history is aggregated once, into a state per customer. New transactions
    are merged into that state, so the work of a refresh follows the uploads.
    """
    state = materialize(rfms_ops.customer_state(load_transactions(spark, data_dir, RFMS_INPUT)), "customer_state")
    lines = uploads.typed_lines(uploads.checked_lines(read_table(spark, data_dir, "upload_rows")))
    added = materialize(rfms_ops.customer_state(uploads.new_transactions(lines, read_table(spark, data_dir, "txn_history"))), "added_state")
    merged = materialize(rfms_ops.merge_states(state, added), "merged_state")
    old, new = (rfms_ops.label_measures(rfms_ops.state_measures(s)) for s in (state, merged))
    return rfms_ops.label_changes(old, new, added)


_ADDED_SQL = _LINES_SQL + """,
added AS (SELECT * FROM checked WHERE reason IS NULL AND TransactionId NOT IN (SELECT TransactionId FROM txn_history)
          QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY file_id, line_no) = 1)"""

REFRESH_RISK_LABELS_SQL = (
    "WITH old AS (WITH " + LABELS_SQL + " SELECT * FROM labels),\n" + _ADDED_SQL + ",\nnew AS (WITH "
    + LABELS_SQL.replace("latest AS", """both_tx AS (SELECT CustomerId, Amount, start_time FROM tx UNION ALL
SELECT CustomerId, CAST(trim(Amount) AS DOUBLE), start_time FROM added),
latest AS""", 1).replace("FROM tx)", "FROM both_tx)").replace("FROM tx, latest", "FROM both_tx, latest") + """ SELECT * FROM labels)
SELECT n.CustomerId, (SELECT count(*) FROM added a WHERE a.CustomerId = n.CustomerId) AS n_added, o.RiskScore AS old_score, o.RiskLabel AS old_label,
       n.RiskScore AS new_score, n.RiskLabel AS new_label,
       CASE WHEN o.RiskLabel IS NULL THEN 'new' WHEN o.RiskLabel < n.RiskLabel THEN 'raised' WHEN o.RiskLabel > n.RiskLabel THEN 'lowered' ELSE 'same' END AS change
FROM new n LEFT JOIN old o USING (CustomerId)""")


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table with all uploaded transactions merged in, written anew.

    Every transaction id occurs once, so merging files again, or in another
    order, gives the same table. Invalid lines are written beside it with the
    reason.
    """
    history = read_table(spark, data_dir, "txn_history")
    checked = materialize(uploads.checked_lines(read_table(spark, data_dir, "upload_rows")), "checked_lines")
    out = fresh_dir(spark, "merged_transactions")
    uploads.merged_transactions(checked, history, transactions.clean_table(transactions.checked_transactions(history))).write.parquet(os.path.join(out, "clean"))
    uploads.quarantine(checked).write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each uploaded file's valid lines differ from the history, per binned variable."""
    columns = [n for n, _ in TRANSACTION_COLUMNS]
    bins = [b for b in supplied_bins(spark, data_dir) if b.variable in columns]
    history = transactions.clean_table(transactions.checked_transactions(read_table(spark, data_dir, "txn_history")))
    lines = uploads.checked_lines(read_table(spark, data_dir, "upload_rows")).where("reason is null")
    for b in bins:
        if b.variable == "PricingStrategy":
            lines = lines.withColumn(b.variable, recode_pricing(trimmed(b.variable).try_cast("int")))
            history = history.withColumn(b.variable, recode_pricing(b.variable))
        elif b.kind == "numeric":
            lines = lines.withColumn(b.variable, F.when(is_plain_decimal(b.variable), trimmed(b.variable)).try_cast("double"))
    known = materialize(drift.bin_counts(history, bins), "history_bins")
    return drift.stability_index(drift.bin_counts(lines, bins, ["file_id"]), known, "file_id").select("file_id", "variable", "n_lines", "psi")
