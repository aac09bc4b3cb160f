"""Break lists: the saved bins of each variable, as a reusable table.

A break list names, per variable, either ascending inner cut points (numeric)
or groups of levels, each group one string with its levels joined by ``%,%``
(categorical). It is a fitted parameter of a fixed size, not data that grows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Separator between the levels of one group in a saved break list.
LEVEL_SEPARATOR = "%,%"

BINS_SCHEMA = "variable string, kind string, bin_id int, lo double, hi double, levels array<string>"


def bins_table(breaks: DataFrame) -> DataFrame:
    """One row per bin: numeric bins as [lo, hi), categorical bins as level lists.

    Numeric: k cut points give k+1 bins, the first without ``lo`` and the last
    without ``hi``. Categorical: one bin per group, in list order, its levels
    split on the separator with order and text kept exactly.
    """
    cuts = F.coalesce(F.col("cut_points"), F.array().cast("array<double>"))
    numeric = (breaks.where(F.col("kind") == "numeric")
                     .withColumn("_i", F.explode(F.sequence(F.lit(0), F.size(cuts))))
                     .select("variable", "kind", (F.col("_i") + 1).cast("int").alias("bin_id"),
                             F.when(F.col("_i") > 0, F.try_element_at(cuts, F.col("_i"))).alias("lo"),
                             F.try_element_at(cuts, F.col("_i") + 1).alias("hi"),
                             F.lit(None).cast("array<string>").alias("levels")))
    categorical = (breaks.where(F.col("kind") == "categorical")
                         .select("variable", "kind", F.posexplode("level_groups").alias("_i", "_g"))
                         .select("variable", "kind", (F.col("_i") + 1).cast("int").alias("bin_id"),
                                 F.lit(None).cast("double").alias("lo"),
                                 F.lit(None).cast("double").alias("hi"),
                                 F.split(F.col("_g"), LEVEL_SEPARATOR, -1).alias("levels")))
    return numeric.unionByName(categorical)


@dataclass
class VariableBins:
    """Fitted bins of one variable, kept on the driver to build expressions."""

    variable: str
    kind: str
    cut_points: list[float] = field(default_factory=list)
    groups: list[list[str]] = field(default_factory=list)


def load_bins(breaks: DataFrame) -> list[VariableBins]:
    """Collect a break list (fixed size) into per-variable bin definitions."""
    out = []
    for r in breaks.orderBy("variable").collect():
        if r.kind == "numeric":
            out.append(VariableBins(r.variable, "numeric", cut_points=list(r.cut_points or [])))
        else:
            groups = [g.split(LEVEL_SEPARATOR) for g in (r.level_groups or [])]
            out.append(VariableBins(r.variable, "categorical", groups=groups))
    return out


def bins_to_breaks(spark, bins: list[VariableBins]) -> DataFrame:
    """Bin definitions back as a break list with the saved-list schema."""
    rows = [(b.variable, b.kind, b.cut_points if b.kind == "numeric" else None,
             [LEVEL_SEPARATOR.join(g) for g in b.groups] if b.kind != "numeric" else None) for b in bins]
    return spark.createDataFrame(rows, "variable string, kind string, cut_points array<double>, "
                                       "level_groups array<string>")


def save_bins(spark, bins: list[VariableBins], woe: dict[str, dict[str, float]], path: str) -> str:
    """Write fitted bins (as a break list) and their WoE values next to a model."""
    bins_to_breaks(spark, bins).write.parquet(f"{path}/breaks")
    rows = [(v, b, float(w)) for v, table in woe.items() for b, w in table.items()]
    spark.createDataFrame(rows, "variable string, bin string, woe double").write.parquet(f"{path}/woe")
    return path


def load_saved_bins(spark, path: str) -> tuple[list[VariableBins], dict[str, dict[str, float]]]:
    """Read bins and WoE values written by :func:`save_bins`."""
    bins = load_bins(spark.read.parquet(f"{path}/breaks"))
    woe: dict[str, dict[str, float]] = {}
    for r in spark.read.parquet(f"{path}/woe").collect():
        woe.setdefault(r.variable, {})[r.bin] = r.woe
    return bins, woe
