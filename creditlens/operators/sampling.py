"""Reproducible stratified sampling: train/test splits and cross-validation folds.

Each row's place in its class is decided by ``md5(seed:key)``, ties broken by
the key, so the assignment depends only on the key and the seed, never on
row order or partitioning, and class sizes are exact (``randomSplit`` and
``sampleBy`` only approximate them). A split needs no order of all rows: it
looks for the one hash per class that parts train from test, and each row is
then compared with it. Folds take their positions from the exact distributed
ordering of :mod:`creditlens.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.ordered import cumulative_counts
from creditlens.session import materialize


def seeded_order(key: str, seed: int):
    """Sort key of a row: the md5 of ``seed:key`` with the key as tie-breaker."""
    return F.struct(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))).alias("h"), F.col(key).alias("k"))


def train_ends(df: DataFrame, key: str, label: str, train_share: float, seed: int) -> DataFrame:
    """Per class, the seeded order (``_end``) of its last training row; none when no row trains.

    Rows are counted by the first four digits of their hash. Only those that
    share them with the last training row, one in 65,536, are then ordered.
    """
    hashed = df.select(F.col(label).alias("_label"), seeded_order(key, seed).alias("_order")).withColumn("_start", F.substring("_order.h", 1, 4))
    in_class = Window.partitionBy("_label")
    counted = hashed.groupBy("_label", "_start").agg(F.count(F.lit(1)).alias("_n")).select(
        "_label", "_start", "_n", F.sum("_n").over(in_class.orderBy("_start")).alias("_upto"),
        F.bround(F.sum("_n").over(in_class).cast("double") * F.lit(train_share), 0).alias("_n_train"))
    last = counted.where((F.col("_upto") >= F.col("_n_train")) & (F.col("_upto") - F.col("_n") < F.col("_n_train"))).select(
        F.col("_label").alias("_class"), F.col("_start").alias("_last"), (F.col("_n_train") - F.col("_upto") + F.col("_n")).alias("_place"))
    near = hashed.join(F.broadcast(last), F.col("_label").eqNullSafe(F.col("_class")) & F.col("_start").eqNullSafe(F.col("_last")))
    placed = near.withColumn("_position", F.row_number().over(in_class.orderBy("_order")))
    return placed.where(F.col("_position") == F.col("_place")).select(F.col("_label").alias("_class"), F.col("_order").alias("_end"))


def with_split(df: DataFrame, key: str = "TransactionId", label: str = "RiskLabel",
               train_share: float = 0.7, seed: int = 999) -> DataFrame:
    """Add ``split``: 'train' or 'test', with exact class proportions.

    Exactly ``round(train_share * n)`` rows of each class of n rows (halves
    to even, in double precision) go to train; rows with the same key stay
    together. ``df`` is read three times, so it should be a written table.
    """
    ends = materialize(train_ends(df, key, label, train_share, seed), "train_ends")
    split = F.when(seeded_order(key, seed) <= F.col("_end"), "train").otherwise("test")
    return df.join(F.broadcast(ends), F.col(label).eqNullSafe(F.col("_class")), "left").withColumn("split", split).drop("_class", "_end")


def stratified_split(df: DataFrame, key: str = "TransactionId", label: str = "RiskLabel",
                     train_share: float = 0.7, seed: int = 999) -> DataFrame:
    """The key, label and split of each row (:func:`with_split`)."""
    return with_split(df, key, label, train_share, seed).select(key, label, "split")


def fold_assignment(df: DataFrame, key: str = "TransactionId", label: str = "vd",
                    folds: int = 5, seed: int = 42, keep: Sequence[str] = ()) -> DataFrame:
    """Assign rows to ``folds`` folds whose sizes differ by at most one per class.

    Columns named in ``keep`` travel with their rows.
    """
    ordered = df.select(key, label, *keep, seeded_order(key, seed).alias("_order"), F.lit(1).alias("_one"))
    placed = cumulative_counts(ordered, "_order", "_one", [label])
    return placed.select(key, label, *keep, (F.col("_one_before") % folds).cast("int").alias("fold"))


def grouped_split(df: DataFrame, group: str = "CustomerId", label: str = "RiskLabel",
                  key: str = "TransactionId", train_share: float = 0.7, seed: int = 999) -> DataFrame:
    """Split whole groups (for example customers): every row of a group lands
    in the same split, so a customer's identical measures never sit in both.

    Groups are positioned within their label class by ``md5(seed:group)``
    and exactly ``round(train_share * groups in the class)`` go to train; the
    assignment is joined back to the rows.
    """
    groups = materialize(df.select(group, label).where(F.col(group).isNotNull()).distinct(), "split_groups")
    assigned = stratified_split(groups, key=group, label=label, train_share=train_share, seed=seed)
    return df.select(key, group, label).join(assigned.select(group, "split"), group)
