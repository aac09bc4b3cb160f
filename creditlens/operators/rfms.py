"""Recency, Frequency, Monetary and Stability per customer, and the risk label.

The label is a proxy for default risk: customers are ranked on the four
measures (recent, frequent, high-spending, steady customers rank as safer),
the ranks are summed into ``RiskScore``, and customers strictly above the
median score are labelled high risk (1).

Per-customer aggregation is one shuffle on ``CustomerId`` with map-side
partial aggregation, so a customer holding a large share of all rows is
reduced inside each task before the shuffle. Ranking and the median use the
exact distributed ordering of :mod:`creditlens.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact_sum, recode_pricing, sample_std_or_zero
from creditlens.functions.columns import MONEY
from creditlens.operators.ordered import average_ranks, cumulative_counts, exact_quantiles
from creditlens.session import materialize
from creditlens.sources.transactions import START_TIME

RFMS_COLUMNS = ["Recency", "Frequency", "Monetary", "Stability"]
# Rank direction per measure: True ranks the smallest value first.
RANK_ASCENDING = {"Recency": True, "Frequency": False, "Monetary": False, "Stability": False}
STABILITY_DECIMALS = 4


def rfms(tx: DataFrame, customer: str = "CustomerId", time: str = START_TIME,
         amount: str = "Amount", groups: Sequence[str] = (),
         as_of: DataFrame | None = None) -> DataFrame:
    """One row per (groups, customer): Recency, Frequency, Monetary, Stability.

    ``tx`` has one row per transaction. ``as_of`` (default: the latest start
    time of all rows, per group) is the time measured from; Recency counts whole
    24-hour periods from the customer's latest start time to it. Monetary is
    the exact signed sum; Stability the sample standard deviation, 0 below two
    amounts. Rows without a customer are ignored.
    """
    groups = list(groups)
    if as_of is None:
        as_of = tx.groupBy(*groups).agg(F.max(time).alias("as_of"))
    per_customer = (tx.where(F.col(customer).isNotNull())
                      .groupBy(*groups, customer)
                      .agg(F.max(time).alias("_last"),
                           F.count(F.lit(1)).alias("Frequency"),
                           exact_sum(amount).alias("Monetary"),
                           sample_std_or_zero(amount).alias("Stability")))
    joined = (per_customer.crossJoin(F.broadcast(as_of)) if not groups
              else per_customer.join(as_of, groups))
    return joined.select(
        *groups, customer,
        F.timestamp_diff("DAY", F.col("_last"), F.col("as_of")).alias("Recency"),
        "Frequency", "Monetary", "Stability")


def risk_scores(measures: DataFrame, customer: str = "CustomerId",
                groups: Sequence[str] = (), few_groups: bool = True) -> DataFrame:
    """Sum of average ranks over customers with a Recency, per group.

    Returns (groups, customer, RiskScore). Customers without a Recency are not
    ranked and get no row.
    """
    ranked = measures.where(F.col("Recency").isNotNull())
    ranks = average_ranks(ranked, [customer], RANK_ASCENDING, groups, few_groups=few_groups)
    return ranks.groupBy(*groups, customer).agg(F.sum("rank").alias("RiskScore"))


def label_above(scores: DataFrame, threshold: DataFrame, groups: Sequence[str] = (),
                few_groups: bool = True) -> DataFrame:
    """RiskLabel = 1 where RiskScore is strictly above the group's threshold."""
    groups = list(groups)
    if groups:
        t = threshold.select(*groups, F.col("quantile").alias("_threshold"))
        joined = scores.join(F.broadcast(t) if few_groups else t, groups, "left")
    else:
        # A global aggregate always has one row, so customers are kept (and
        # labelled 0) even when there is no score to take a quantile of.
        t = threshold.agg(F.max("quantile").alias("_threshold"))
        joined = scores.crossJoin(F.broadcast(t))
    label = F.when(F.col("RiskScore") > F.col("_threshold"), 1).otherwise(0).cast("int")
    return joined.withColumn("RiskLabel", label).drop("_threshold")


def label_measures(measures: DataFrame, customer: str = "CustomerId", groups: Sequence[str] = (),
                   quantile: float = 0.5, few_groups: bool = True) -> DataFrame:
    """RiskScore and RiskLabel of customers whose measures are known.

    Stability is rounded to four decimals before ranking, so that summation
    order can never split a tie. The label threshold is the exact
    ``quantile`` (the median by default) of the customers' scores.
    """
    groups = list(groups)
    measures = materialize(measures.withColumn("Stability", F.round("Stability", STABILITY_DECIMALS)), "customer_measures")
    scores = materialize(risk_scores(measures, customer, groups, few_groups), "customer_scores")
    threshold = exact_quantiles(scores, "RiskScore", [quantile], groups, few_groups=few_groups)
    scored = measures.join(scores, [*groups, customer], "left")
    return label_above(scored, threshold, groups, few_groups).select(
        *groups, customer, *RFMS_COLUMNS, "RiskScore", "RiskLabel")


def customer_labels(tx: DataFrame, customer: str = "CustomerId", groups: Sequence[str] = (),
                    quantile: float = 0.5, few_groups: bool = True) -> DataFrame:
    """RFMS measures, RiskScore and RiskLabel for every customer of ``tx``."""
    return label_measures(rfms(tx, customer, groups=groups), customer, groups, quantile, few_groups)


def customer_state(tx: DataFrame, customer: str = "CustomerId", time: str = START_TIME, amount: str = "Amount") -> DataFrame:
    """What later transactions can be merged into: one row per customer, and one for rows without.

    Holds the latest time, the numbers of rows and of amounts, the exact sum of
    the amounts, and the sum of their squared distances from their mean.
    """
    return tx.groupBy(customer).agg(
        F.max(time).alias("last_time"), F.count(F.lit(1)).alias("n_rows"), F.count(amount).alias("n_amounts"),
        F.coalesce(F.sum(F.col(amount).cast(MONEY)), F.lit(0).cast(MONEY)).alias("total"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("spread"))


def merge_states(one: DataFrame, other: DataFrame, customer: str = "CustomerId") -> DataFrame:
    """The state of both states' transactions together; they must not share any."""
    a, b = one.alias("a"), other.alias("b")
    both = a.join(b, F.col(f"a.{customer}").eqNullSafe(F.col(f"b.{customer}")), "full")
    n, m = (F.coalesce(f"{side}.n_amounts", F.lit(0)) for side in "ab")
    added = lambda c: F.coalesce(f"a.{c}", F.lit(0)) + F.coalesce(f"b.{c}", F.lit(0))
    mean = lambda side: F.col(f"{side}.total").cast("double") / F.col(f"{side}.n_amounts")
    between = F.when((n > 0) & (m > 0), F.pow(mean("a") - mean("b"), 2) * n * m / (n + m)).otherwise(0.0)
    return both.select(
        F.coalesce(f"a.{customer}", f"b.{customer}").alias(customer), F.greatest("a.last_time", "b.last_time").alias("last_time"),
        added("n_rows").alias("n_rows"), (n + m).alias("n_amounts"), added("total").cast(MONEY).alias("total"), (added("spread") + between).alias("spread"))


def state_measures(state: DataFrame, customer: str = "CustomerId") -> DataFrame:
    """The measures of :func:`rfms` from a state, as of its latest time."""
    as_of = state.agg(F.max("last_time").alias("as_of"))
    return state.where(F.col(customer).isNotNull()).crossJoin(F.broadcast(as_of)).select(
        customer, F.timestamp_diff("DAY", F.col("last_time"), F.col("as_of")).alias("Recency"), F.col("n_rows").alias("Frequency"),
        F.col("total").cast("double").alias("Monetary"),
        F.when(F.col("n_amounts") > 1, F.sqrt(F.col("spread") / (F.col("n_amounts") - 1))).otherwise(0.0).alias("Stability"))


def label_changes(old: DataFrame, new: DataFrame, added: DataFrame, customer: str = "CustomerId") -> DataFrame:
    """Each customer's label before and after, and whether it is new, raised, lowered or the same.

    ``added`` has a customer's number of new transactions, ``n_rows``.
    """
    before = old.select(customer, F.col("RiskScore").alias("old_score"), F.col("RiskLabel").alias("old_label"))
    after = new.select(customer, F.col("RiskScore").alias("new_score"), F.col("RiskLabel").alias("new_label"))
    change = (F.when(F.col("old_label").isNull(), "new").when(F.col("old_label") < F.col("new_label"), "raised")
              .when(F.col("old_label") > F.col("new_label"), "lowered").otherwise("same"))
    return (after.join(before, customer, "left").join(added.select(customer, F.col("n_rows").alias("n_added")), customer, "left")
            .select(customer, F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"), "old_score", "old_label", "new_score", "new_label",
                    change.alias("change")))


def relabel_at_quantile(labels: DataFrame, quantile: float) -> DataFrame:
    """Labels from an existing RiskScore, cut at an exact quantile of the scores."""
    threshold = exact_quantiles(labels, "RiskScore", [quantile])
    return label_above(labels.drop("RiskLabel"), threshold)


def relabel_approximately(labels: DataFrame, quantile: float = 0.5,
                          accuracy: int = 10_000) -> DataFrame:
    """Labels cut at an approximate quantile of the scores (one aggregation pass).

    The rank error of the cut is at most 1/accuracy of the customers, so only
    scores that close to the exact quantile can be labelled differently.
    """
    threshold = labels.agg(F.percentile_approx("RiskScore", quantile, accuracy).alias("quantile"))
    return label_above(labels.drop("RiskLabel"), threshold)


def rfms_space(measures: DataFrame, cells: int = 10) -> DataFrame:
    """Customers counted in a cells^3 grid of Recency, Frequency and Monetary.

    Each axis is cut into equal-width bins between its minimum and maximum
    (the maximum falls in the last bin; a constant axis is all bin 1). One row
    per non-empty cell with the customer count and mean Stability.
    """
    axes = {"Recency": "recency_bin", "Frequency": "frequency_bin", "Monetary": "monetary_bin"}
    pop = measures.where(F.col("Recency").isNotNull())
    ranges = pop.agg(*[F.min(c).cast("double").alias(f"{c}_lo") for c in axes],
                     *[F.max(c).cast("double").alias(f"{c}_hi") for c in axes])
    binned = pop.crossJoin(F.broadcast(ranges))
    for c, name in axes.items():
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        width = (hi - lo) / cells
        b = F.least(F.floor(F.try_divide(F.col(c) - lo, width)) + 1, F.lit(cells))
        binned = binned.withColumn(name, F.when(hi == lo, 1).otherwise(b).cast("int"))
    return (binned.groupBy(*axes.values())
                  .agg(F.count(F.lit(1)).alias("n_customers"),
                       F.avg("Stability").alias("avg_stability")))


def top_scores(labels: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest RiskScores, ties by CustomerId; a top-k report.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    top = (labels.where(F.col("RiskScore").isNotNull())
                 .orderBy(F.col("RiskScore").desc(), F.col("CustomerId").asc())
                 .limit(n))
    # The limited result has at most n rows, so one window over it is small.
    order = Window.orderBy(F.col("RiskScore").desc(), F.col("CustomerId").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "CustomerId", "RiskScore", *RFMS_COLUMNS)


def labelled_transactions(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Transactions with their customer's RFMS values and label; pricing recoded.

    The customer table is joined on ``CustomerId``. Adaptive execution picks
    the strategy at run time and splits the partitions of very active
    customers on the transaction side.
    """
    keep = tx.select("TransactionId", "CustomerId", "ProviderId", "ProductId", "ProductCategory",
                     "ChannelId", "Amount", recode_pricing("PricingStrategy").alias("PricingStrategy"),
                     "FraudResult")
    return keep.join(labels, "CustomerId", "inner").select(
        "TransactionId", "CustomerId", "ProviderId", "ProductId", "ProductCategory", "ChannelId",
        "Amount", "PricingStrategy", "FraudResult", *RFMS_COLUMNS, "RiskScore", "RiskLabel")


def rank_distribution(measures: DataFrame) -> DataFrame:
    """Frozen rank distribution: (metric, value, n) over ranked customers.

    Saved with a model, it lets new customers be ranked against the training
    population instead of against each other.
    """
    ranked = measures.where(F.col("Recency").isNotNull())
    long = ranked.unpivot([], [F.col(c).cast("double").alias(c) for c in RANK_ASCENDING], "metric", "value")
    return long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))


def frozen_risk_scores(measures: DataFrame, population: DataFrame, customer: str = "CustomerId",
                       groups: Sequence[str] = ()) -> DataFrame:
    """RiskScore of each customer ranked against a frozen population.

    A value's ascending rank is the frozen rows below it plus (ties + 1)/2,
    ties being frozen rows with the same value; descending is the mirror
    image. The new values are merged into the frozen counts with zero
    weight and ordered with the distributed running counts, so no range join
    is needed.
    """
    groups = list(groups)
    ranked = measures.where(F.col("Recency").isNotNull())
    long = ranked.unpivot([*groups, customer], [F.col(c).cast("double").alias(c) for c in RANK_ASCENDING],
                          "metric", "value")
    merged = (population.select("metric", "value", "n")
                       .unionByName(long.select("metric", "value", F.lit(0).cast("bigint").alias("n")))
                       .groupBy("metric", "value").agg(F.sum("n").alias("n")))
    cum = cumulative_counts(merged, "value", "n", ["metric"])
    rank_asc = F.col("n_before") + (F.col("n") + 1) / 2.0
    ascending = [c for c, asc in RANK_ASCENDING.items() if asc]
    rank = F.when(F.col("metric").isin(*ascending), rank_asc).otherwise(F.col("group_n") + 1 - rank_asc)
    ranks = cum.select("metric", "value", rank.alias("rank"))
    return (long.join(ranks, ["metric", "value"])
                .groupBy(*groups, customer).agg(F.sum("rank").alias("RiskScore")))
