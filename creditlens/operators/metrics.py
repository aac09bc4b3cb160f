"""Model quality: KS, ROC curve and AUC, accuracy, per-class report, confusion matrix.

Every curve is evaluated only at distinct scores, so the order of tied rows
cannot matter. Positive and negative counts per (split, score) are totalled
with the exact distributed ordering of :mod:`creditlens.operators.ordered`,
never with a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ordered import cumulative_counts

METRIC_NAMES = ["ks", "roc_auc", "accuracy", "balanced_accuracy", "precision", "recall", "f1"]


def score_counts(preds: DataFrame, split: str = "split", label: str = "vd",
                 score: str = "probability") -> DataFrame:
    """Per (split, distinct score): positives, negatives and how many of each
    lie below the score, with the split totals (``pos_total``, ``neg_total``)."""
    counts = preds.groupBy(split, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return cumulative_counts(counts, score, ["pos", "neg"], [split])


def ks_statistic(preds: DataFrame, split: str = "split", label: str = "vd",
                 score: str = "probability") -> DataFrame:
    """Largest gap between the cumulative shares of positives and negatives,
    and the smallest score reaching it, per split."""
    c = score_counts(preds, split, label, score)
    f1 = F.try_divide(F.col("pos_before") + F.col("pos"), F.col("pos_total"))
    f0 = F.try_divide(F.col("neg_before") + F.col("neg"), F.col("neg_total"))
    gaps = c.select(split, score, F.abs(f1 - f0).alias("gap"))
    best = gaps.groupBy(split).agg(F.max("gap").alias("ks"))
    return (gaps.join(best, split).where(F.col("gap") == F.col("ks"))
                .groupBy(split).agg(F.first("ks").alias("ks"), F.min(score).alias("ks_threshold")))


def roc_curve(preds: DataFrame, split: str = "split", label: str = "vd",
              score: str = "probability") -> DataFrame:
    """One ROC point per distinct score t: shares of positives and negatives at or above t."""
    c = score_counts(preds, split, label, score)
    tpr = F.try_divide(F.col("pos_total") - F.col("pos_before"), F.col("pos_total"))
    fpr = F.try_divide(F.col("neg_total") - F.col("neg_before"), F.col("neg_total"))
    return c.select(split, F.col(score).alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def roc_auc(preds: DataFrame, split: str = "split", label: str = "vd",
            score: str = "probability") -> DataFrame:
    """Area under the ROC curve (ties count one half) and Gini, per split."""
    c = score_counts(preds, split, label, score)
    wins = F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))
    auc = c.groupBy(split).agg(
        F.try_divide(F.sum(wins), F.first("pos_total").cast("double") * F.first("neg_total")).alias("auc"))
    return auc.select(split, "auc", (2 * F.col("auc") - 1).alias("gini"))


def confusion_counts(preds: DataFrame, label: str = "vd", prediction: str = "prediction") -> DataFrame:
    """One row with tp, tn, fp and fn (1 is the positive class)."""
    y, p = F.col(label), F.col(prediction)
    return preds.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p != 1)).alias("tn"),
                     F.count_if((y != 1) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p != 1)).alias("fn"))


def _safe(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def accuracy_auc(preds: DataFrame, label: str = "vd", prediction: str = "prediction") -> DataFrame:
    """Accuracy and the AUC of hard 0/1 predictions (balanced accuracy)."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    return confusion_counts(preds, label, prediction).select(
        _safe(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ((_safe(tp, tp + fn) + _safe(tn, tn + fp)) / 2).alias("hard_auc"))


def confusion_matrix(preds: DataFrame, label: str = "vd", prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) for 0 and 1, zero cells included."""
    cells = preds.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                               "actual int, predicted int")
    counts = preds.groupBy(F.col(label).cast("int").alias("actual"),
                           F.col(prediction).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def classification_report(preds: DataFrame, label: str = "vd", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    c = confusion_counts(preds, label, prediction)
    tp, tn, fp, fn = (F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn"))

    def row(name, correct, predicted, actual):
        precision = _safe(correct, predicted)
        recall = _safe(correct, actual)
        f1 = _safe(2 * precision * recall, precision + recall)
        return F.struct(F.lit(name).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), actual.cast("bigint").alias("support"))

    classes = c.select(F.explode(F.array(row("0", tn, tn + fn, tn + fp), row("1", tp, tp + fp, tp + fn)))
                       .alias("r")).select("r.*")
    total = F.sum("support")
    means = classes.agg(
        F.struct(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                 F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support")).alias("m"),
        F.struct(F.lit("weighted avg").alias("label"),
                 _safe(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                 _safe(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                 _safe(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
                 total.alias("support")).alias("w"))
    extra = means.select(F.explode(F.array("m", "w")).alias("r")).select("r.*")
    return classes.unionByName(extra)


def quality_report(preds: DataFrame, split: str = "split", label: str = "vd",
                   score: str = "probability", prediction: str = "prediction") -> DataFrame:
    """Long (split, metric, value) table: KS, ROC AUC, accuracy, balanced
    accuracy, and precision, recall and F1 of class 1, per split."""
    ks = ks_statistic(preds, split, label, score).select(split, F.lit("ks").alias("metric"),
                                                         F.col("ks").alias("value"))
    auc = roc_auc(preds, split, label, score).select(split, F.lit("roc_auc").alias("metric"),
                                                     F.col("auc").alias("value"))
    y, p = F.col(label), F.col(prediction)
    c = preds.groupBy(split).agg(
        F.count_if((y == 1) & (p == 1)).cast("double").alias("tp"),
        F.count_if((y != 1) & (p != 1)).cast("double").alias("tn"),
        F.count_if((y != 1) & (p == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (p != 1)).cast("double").alias("fn"))
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    precision, recall = _safe(tp, tp + fp), _safe(tp, tp + fn)
    values = {
        "accuracy": _safe(tp + tn, tp + tn + fp + fn),
        "balanced_accuracy": (recall + _safe(tn, tn + fp)) / 2,
        "precision": precision,
        "recall": recall,
        "f1": _safe(2 * precision * recall, precision + recall),
    }
    rest = c.select(split, F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value"))
                                               for k, v in values.items()])).alias("r")).select(split, "r.*")
    return ks.unionByName(auc).unionByName(rest)
