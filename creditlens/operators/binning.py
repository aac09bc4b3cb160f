"""Supervised binning: monotone numeric breaks and grouped categorical levels.

Monotone breaks (numeric variables)
    1. Spark counts rows ``n`` and high-risk rows ``e`` per distinct value.
    2. Adjacent values are pooled until the rate ``e/n`` strictly rises with
       the value (pool-adjacent-violators). Pooling each range bucket of
       values and then pooling the surviving blocks gives the same blocks as
       one pass, so buckets are pooled in parallel (``applyInPandas``), then
       neighbouring buckets together, and only the blocks that are left in the
       end reach the per-variable step.
    3. Per variable, adjacent bins are merged while the most similar pair is
       not significantly different: ``p = 1 - Phi(z)`` of a two-sample test of
       their rates, plus 1 when either bin has under 50 rows or under 10
       events; the pair with the largest ``p`` merges while ``p > 0.35``.

Categorical grouping
    Levels are ordered by event rate; levels lacking one class are folded
    into a neighbour; then the split that most raises the information value
    is added, as long as every bin keeps 5% of the rows, up to 8 bins or
    until a split adds under 10%. The table per variable has one row per
    level, bounded by the category domain.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.ordered import range_buckets
from creditlens.operators.woe import woe_from_counts
from creditlens.session import materialize

# The grouped-map functions below run in Python workers, which need not have
# this package installed: ship this module's code with the functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC_VARIABLES = ["Amount", "FraudResult", "Recency", "Frequency", "Monetary", "Stability", "RiskScore"]
CATEGORICAL_VARIABLES = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]

# Neighbouring buckets whose blocks one task pools.
POOLED_TOGETHER = 16

BLOCK_SCHEMA = "lo double, hi double, n long, e long"
BIN_SCHEMA = "bin_no int, min_value double, max_value double, n long, n_events long"
GROUP_SCHEMA = ("bin_no int, levels array<string>, n long, n_events long, "
                "event_rate double, total_iv double")


# ---------------------------------------------------------------- pooling

def pool_violators(blocks: list[list]) -> list[list]:
    """Pool adjacent [lo, hi, n, e] blocks (sorted by value) until e/n strictly rises.

    Rates are compared as integer cross products, so no rounding can decide a merge.
    """
    stack: list[list] = []
    for b in blocks:
        stack.append(list(b))
        while len(stack) > 1 and stack[-2][3] * stack[-1][2] >= stack[-1][3] * stack[-2][2]:
            hi = stack.pop()
            lo = stack[-1]
            stack[-1] = [lo[0], hi[1], lo[2] + hi[2], lo[3] + hi[3]]
    return stack


def _as_frame(pdf: pd.DataFrame, keys: list[str], columns: dict) -> pd.DataFrame:
    """A result for one group: its keys, then ``columns``."""
    return pd.DataFrame({**{k: pdf[k].iloc[0] for k in keys}, **columns}, index=range(len(next(iter(columns.values())))))


def _pool_bucket(keys: list[str]):
    """Grouped-map function pooling neighbouring blocks of one variable."""
    def pool(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lo")
        blocks = pool_violators(list(zip(pdf["lo"], pdf["hi"], pdf["n"].tolist(), pdf["e"].tolist())))
        return _as_frame(pdf, keys, {name: [b[i] for b in blocks] for i, name in enumerate(["lo", "hi", "n", "e"])} | {"_bucket": [pdf["_bucket"].iloc[0]] * len(blocks)})
    return pool


def merge_p_value(lo: list, hi: list, min_rows: int = 50, min_events: int = 10) -> float:
    """p of the pair (lo, hi) for the significance merge; larger means more alike."""
    def var(n, e):
        return e * (n - e) / (n * (n - 1)) if n > 1 else 0.0

    n_lo, e_lo, n_hi, e_hi = lo[2], lo[3], hi[2], hi[3]
    dof = n_hi + n_lo - 2
    s2 = (n_hi * var(n_hi, e_hi) + n_lo * var(n_lo, e_lo)) / dof if dof > 0 else None
    if not s2:
        p = 0.0
    else:
        z = (e_hi / n_hi - e_lo / n_lo) / math.sqrt(s2 * (1 / n_hi + 1 / n_lo))
        p = 0.5 * math.erfc(z / math.sqrt(2))
    if min(n_lo, n_hi) < min_rows or min(e_lo, e_hi) < min_events:
        p += 1.0
    return p


def merge_similar(bins: list[list], p_threshold: float = 0.35, min_rows: int = 50,
                  min_events: int = 10) -> list[list]:
    """Merge the most alike adjacent pair while its p exceeds ``p_threshold``
    (the lowest pair on ties).

    The pairs wait in a priority queue. A merged bin keeps its lower place, and
    pairs whose bins have changed since they were queued are passed over.
    """
    bins = [list(b) for b in bins]
    end = len(bins)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    changes, queue = [0] * end, []

    def ask(i: int) -> None:
        changes[i] += 1
        if after[i] < end:
            heapq.heappush(queue, (-merge_p_value(bins[i], bins[after[i]], min_rows, min_events), i, changes[i]))

    for i in range(end):
        ask(i)
    while queue:
        p, i, change = heapq.heappop(queue)
        if change != changes[i]:
            continue
        if -p <= p_threshold:
            break
        gone = after[i]
        a, b = bins[i], bins[gone]
        bins[i], bins[gone] = [a[0], b[1], a[2] + b[2], a[3] + b[3]], None
        changes[gone] = -1
        after[i] = after[gone]
        if after[i] < end:
            before[after[i]] = i
        ask(i)
        if before[i] >= 0:
            ask(before[i])
    return [b for b in bins if b]


def _finish_variable(keys: list[str]):
    """Grouped-map function pooling and merging all blocks of one variable."""
    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lo")
        bins = merge_similar(pool_violators(list(zip(pdf["lo"], pdf["hi"], pdf["n"].tolist(), pdf["e"].tolist()))))
        return _as_frame(pdf, keys, {"bin_no": range(1, len(bins) + 1), **{name: [b[i] for b in bins] for i, name in enumerate(["min_value", "max_value", "n", "n_events"])}})
    return finish


def _key_fields(df: DataFrame, groups: Sequence[str]) -> str:
    types = dict(df.dtypes)
    return "".join(f"{g} {types[g]}, " for g in groups)


def _value_counts(df: DataFrame, variables: Sequence[str], label: str, event: int, groups: list[str]) -> DataFrame:
    long = (df.unpivot([*groups, label], [F.col(v).cast("double").alias(v) for v in variables],
                       "variable", "value")
              .where(F.col("value").isNotNull()))
    return long.groupBy(*groups, "variable", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == event).alias("e"))


def _rising_bins(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Bins with a strictly rising event rate for each combination of ``keys``."""
    ranged = materialize(range_buckets(counts, [*keys, "value"]), "binning_buckets")
    prefix = _key_fields(counts, keys)
    blocks = ranged.select(*keys, F.col("value").alias("lo"), F.col("value").alias("hi"), "n", "e", F.col("_bucket").cast("int").alias("_bucket"))
    buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        blocks = blocks.groupBy(*keys, "_bucket").applyInPandas(_pool_bucket(keys), f"{prefix}{BLOCK_SCHEMA}, _bucket int")
        if buckets <= POOLED_TOGETHER:
            return blocks.groupBy(*keys).applyInPandas(_finish_variable(keys), prefix + BIN_SCHEMA)
        buckets = -(-buckets // POOLED_TOGETHER)
        blocks = blocks.withColumn("_bucket", F.floor(F.col("_bucket") / POOLED_TOGETHER).cast("int"))


def monotonic_breaks(df: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES,
                     label: str = "RiskLabel", event: int = 1, groups: Sequence[str] = ()) -> DataFrame:
    """Supervised bins with a strictly rising event rate, per numeric variable
    (and per group, for example per uploaded file)."""
    groups = list(groups)
    return _rising_bins(_value_counts(df, variables, label, event, groups), [*groups, "variable"])


def directional_breaks(df: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES, label: str = "RiskLabel") -> DataFrame:
    """Monotone bins of each variable in the direction that tells more.

    Bins are also found on the values with their sign turned, so that the rate
    falls as the value rises. The direction with the higher information value
    stays; equal ones count as increasing.
    """
    counts = _value_counts(df, variables, label, 1, [])
    ways = F.explode(F.array(F.struct(F.lit("increasing").alias("direction"), F.lit(1.0).alias("sign")), F.struct(F.lit("decreasing").alias("direction"), F.lit(-1.0).alias("sign"))))
    both = counts.select("*", ways.alias("way")).select("variable", "way.direction", (F.col("value") * F.col("way.sign")).alias("value"), "n", "e")
    keys = ["variable", "direction"]
    bins = materialize(_rising_bins(both, keys), "directed_bins")
    told = woe_from_counts(bins.select(*keys, F.col("bin_no").alias("bin"), F.col("n").alias("count"), (F.col("n") - F.col("n_events")).alias("good"), F.col("n_events").alias("bad")),
                           "bad", "good", keys).groupBy("variable").pivot("direction", ["increasing", "decreasing"]).agg(F.first("total_iv"))
    kept = told.select("variable", F.when(F.col("decreasing") > F.col("increasing") + 1e-9, "decreasing").otherwise("increasing").alias("direction"))
    falling, last = F.col("direction") == "decreasing", F.max("bin_no").over(Window.partitionBy(*keys))
    turned = lambda own, other: F.when(falling, -F.col(other)).otherwise(F.col(own))
    return bins.join(kept, keys).select(
        "variable", F.when(falling, last + 1 - F.col("bin_no")).otherwise(F.col("bin_no")).cast("int").alias("bin_no"), "direction",
        turned("min_value", "max_value").alias("min_value"), turned("max_value", "min_value").alias("max_value"), "n", "n_events")


def breaks_from_bins(bins: DataFrame) -> DataFrame:
    """Turn fitted monotone bins into a break list (cut points between bins).

    Each cut is the smallest value of the next bin, so the bins read as
    [lo, hi) intervals that hold exactly the fitted values.
    """
    return (bins.where(F.col("bin_no") > 1)
                .groupBy("variable")
                .agg(F.array_sort(F.collect_list("min_value")).alias("cut_points"))
                .select("variable", F.lit("numeric").alias("kind"), "cut_points",
                        F.lit(None).cast("array<string>").alias("level_groups")))


# ---------------------------------------------------------------- categories

def _iv(groups: list[tuple[int, int]], total_n: int, total_e: int) -> float:
    te = sum(e or 0.9 for _, e in groups)
    tg = sum((n - e) or 0.9 for n, e in groups)
    iv = 0.0
    for n, e in groups:
        pe, pg = (e or 0.9) / te, ((n - e) or 0.9) / tg
        iv += (pe - pg) * math.log(pe / pg)
    return iv


def group_levels(levels: list[tuple[str, int, int]], max_bins: int = 8, min_share: float = 0.05,
                 min_gain: float = 0.1) -> list[list[str]]:
    """Group (level, n, e) into bins of similar event rate by greedy IV splits."""
    ordered = sorted(levels, key=lambda t: (t[2] / t[1], t[0]))
    # A run of levels that lacks one class joins the next level, or the previous one at the end.
    units: list[list] = []
    waiting = None
    for level, n, e in ordered:
        unit = waiting or [[], 0, 0]
        unit[0].append(level)
        unit[1:] = unit[1] + n, unit[2] + e
        waiting = unit if unit[2] in (0, unit[1]) else None
        if not waiting:
            units.append(unit)
    if waiting and units:
        units[-1] = [units[-1][0] + waiting[0], units[-1][1] + waiting[1], units[-1][2] + waiting[2]]
    elif waiting:
        units.append(waiting)

    # Counts up to each unit give those of any bin; every bin has both classes now.
    rows = np.concatenate([[0], np.cumsum([u[1] for u in units])])
    events = np.concatenate([[0], np.cumsum([u[2] for u in units])])
    total_n, total_e = int(rows[-1]), int(events[-1])
    cuts: list[int] = []

    def values(first, last):
        e = events[last] - events[first]
        pe, pg = e / total_e, (rows[last] - rows[first] - e) / (total_n - total_e)
        return (pe - pg) * np.log(pe / pg)

    current = 0.0
    while len(cuts) + 1 < max_bins and len(units) > 1:
        bounds = np.array([0, *cuts, len(units)])
        places = np.setdiff1d(np.arange(1, len(units)), cuts)
        first = np.searchsorted(bounds, places, "right") - 1
        low, high = bounds[first], bounds[first + 1]
        fits = (np.minimum(rows[places] - rows[low], rows[high] - rows[places]) >= min_share * total_n)
        places, low, high = places[fits], low[fits], high[fits]
        if not len(places):
            break
        gains = values(low, places) + values(places, high) - values(low, high)
        best = int(np.argmax(gains > gains.max() - 1e-12))
        if cuts and gains[best] < min_gain * current:
            break
        current += float(gains[best])
        cuts = sorted([*cuts, int(places[best])])
    bounds = [0, *cuts, len(units)]
    return [[level for u in units[a:b] for level in u[0]] for a, b in zip(bounds, bounds[1:])]


def _group_variable(keys: list[str]):
    """Grouped-map function grouping the levels of one variable."""
    def group(pdf: pd.DataFrame) -> pd.DataFrame:
        levels = list(zip(pdf["level"], pdf["n"].astype(int), pdf["e"].astype(int)))
        counts = {lvl: (n, e) for lvl, n, e in levels}
        groups = group_levels(levels)
        sizes = [(sum(counts[x][0] for x in g), sum(counts[x][1] for x in g)) for g in groups]
        total_iv = _iv(sizes, sum(n for n, _ in sizes), sum(e for _, e in sizes))
        return _as_frame(pdf, keys, {"bin_no": range(1, len(groups) + 1), "levels": groups, "n": [x[0] for x in sizes], "n_events": [x[1] for x in sizes],
                                     "event_rate": [x[1] / x[0] for x in sizes], "total_iv": [total_iv] * len(groups)})
    return group


def categorical_breaks(df: DataFrame, variables: Sequence[str] = CATEGORICAL_VARIABLES,
                       label: str = "RiskLabel", event: int = 1, groups: Sequence[str] = ()) -> DataFrame:
    """Groups of levels with similar event rates, per categorical variable
    (and per group, for example per uploaded file)."""
    groups = list(groups)
    keys = [*groups, "variable"]
    long = (df.unpivot([*groups, label], [F.col(v).cast("string").alias(v) for v in variables],
                       "variable", "level")
              .where(F.col("level").isNotNull()))
    counts = long.groupBy(*keys, "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == event).alias("e"))
    return counts.groupBy(*keys).applyInPandas(_group_variable(keys), _key_fields(counts, keys) + GROUP_SCHEMA)


# ---------------------------------------------------------------- pre-binning

def quantile_cut_points(df: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES, parts: int = 20,
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate equal-frequency cut points (k/parts quantiles) per variable.

    One pass with mergeable quantile summaries; rank error about 1/accuracy.
    """
    probs = [k / parts for k in range(1, parts)]
    long = (df.unpivot([], [F.col(v).cast("double").alias(v) for v in variables], "variable", "value")
              .where(F.col("value").isNotNull()))
    q = long.groupBy("variable").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    return q.select("variable", F.posexplode("_q").alias("_i", "cut_point")).select(
        "variable", (F.col("_i") + 1).cast("int").alias("k"), "cut_point")
