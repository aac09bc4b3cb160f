"""How far new rows differ from those that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.woe import ZERO_COUNT, bin_label
from creditlens.sources.breaks import VariableBins


def bin_counts(df: DataFrame, bins: Sequence[VariableBins], groups: Sequence[str] = ()) -> DataFrame:
    """Rows per (groups, variable, bin); ``df`` has each variable as the bins expect it."""
    labelled = df.select(*groups, *[bin_label(vb, F.col(vb.variable)).alias(vb.variable) for vb in bins])
    return labelled.unpivot(list(groups), [vb.variable for vb in bins], "variable", "bin").groupBy(*groups, "variable", "bin").agg(F.count(F.lit(1)).alias("n"))


def stability_index(counts: DataFrame, reference: DataFrame, group: str) -> DataFrame:
    """Population stability index of each group and variable against a reference.

    Both tables come from :func:`bin_counts`. Over the bins that either side has,
    a count of 0 becomes 0.9 and the index sums ``(pu - ph) * ln(pu / ph)`` over
    the shares. The reference has a few rows per variable, as many as its bins,
    and joins by variable; no group is paired with another.
    """
    entries = lambda df, keys, name: df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(name))
    own = entries(counts, [group, "variable"], "own").join(F.broadcast(entries(reference, ["variable"], "known")), "variable", "left")
    known = F.coalesce("known", F.create_map().cast("map<string,bigint>"))
    size = lambda found, b: F.coalesce(F.try_element_at(found, b), F.lit(ZERO_COUNT)).cast("double")
    pairs = F.transform(F.array_union(F.map_keys("own"), F.map_keys(known)), lambda b: F.struct(size(F.col("own"), b).alias("u"), size(known, b).alias("h")))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def term(pair: Column) -> Column:
        u, h = pair["u"] / F.col("all_u"), pair["h"] / F.col("all_h")
        return (u - h) * F.ln(u / h)

    shares = own.select(group, "variable", F.aggregate(F.map_values("own"), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_lines"), pairs.alias("pairs")).withColumns(
        {"all_u": total(F.transform("pairs", lambda p: p["u"])), "all_h": total(F.transform("pairs", lambda p: p["h"]))})
    return shares.select(group, "variable", "n_lines", F.greatest(total(F.transform("pairs", term)), F.lit(0.0)).alias("psi"))
