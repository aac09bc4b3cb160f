"""Scorecard jobs: SQL statements for exact results, fixtures and laws for the rest."""

from __future__ import annotations

import math
import random

import pytest

from creditlens.operators import binning, woe
from creditlens.plans import scorecard
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("stratified_split", scorecard.STRATIFIED_SPLIT_SQL, 1e-9),
    ("breaks_table", scorecard.BREAKS_TABLE_SQL, 1e-9),
    ("woe_table", scorecard.WOE_TABLE_SQL, 1e-9),
    ("woe_trend", scorecard.WOE_TREND_SQL, 1e-9),
    ("woe_apply", scorecard.WOE_APPLY_SQL, 1e-9),
    ("select_features", scorecard.SELECT_FEATURES_SQL, 1e-9),
    ("information_value", scorecard.INFORMATION_VALUE_SQL, 1e-9),
    ("iv_strength", scorecard.IV_STRENGTH_SQL, 1e-9),
    ("variable_filter", scorecard.VARIABLE_FILTER_SQL, 1e-9),
    ("level_risk_rates", scorecard.LEVEL_RISK_RATES_SQL, 1e-9),
    ("segment_risk_rates", scorecard.SEGMENT_RISK_RATES_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql, rel):
    assert_matches_sql(getattr(scorecard, name)(spark, small_dir), sql, small_dir, rel)


def test_woe_table_on_odd_rows(spark, odd_dir):
    assert_matches_sql(scorecard.woe_table(spark, odd_dir), scorecard.WOE_TABLE_SQL, odd_dir)


def test_monotone_pooling_fixture():
    blocks = [[v, v, 100, e] for v, e in zip([1, 2, 3, 4, 5], [10, 30, 20, 60, 62])]
    pooled = binning.pool_violators(blocks)
    assert [(b[0], b[1], b[3]) for b in pooled] == [(1, 1, 10), (2, 3, 50), (4, 4, 60), (5, 5, 62)]
    merged = binning.merge_similar(pooled)
    assert [b[1] for b in merged] == [1, 3, 5]


def test_pooling_in_chunks_equals_one_pass():
    import random

    rng = random.Random(7)
    for _ in range(200):
        vals = [[i, i, rng.randint(1, 20), 0] for i in range(rng.randint(1, 30))]
        for v in vals:
            v[3] = rng.randint(0, v[2])
        whole = binning.pool_violators(vals)
        cut = rng.randint(0, len(vals))
        parts = binning.pool_violators(binning.pool_violators(vals[:cut]) + binning.pool_violators(vals[cut:]))
        assert whole == parts


def test_monotonic_breaks_rates_rise(spark, small_dir):
    rows = scorecard.monotonic_breaks(spark, small_dir).collect()
    by_var = {}
    for r in rows:
        by_var.setdefault(r.variable, []).append(r)
    assert set(by_var) == set(binning.NUMERIC_VARIABLES)
    n_rows = duck_for(small_dir).sql(
        "SELECT count(DISTINCT TransactionId) FROM txn_history WHERE CustomerId IS NOT NULL").fetchall()[0][0]
    for v, bins in by_var.items():
        bins.sort(key=lambda r: r.bin_no)
        rates = [r.n_events / r.n for r in bins]
        assert all(a < b for a, b in zip(rates, rates[1:])), v
        assert all(a.max_value < b.min_value for a, b in zip(bins, bins[1:]))
        assert sum(r.n for r in bins) <= n_rows


def test_categorical_breaks_cover_levels(spark, small_dir):
    rows = scorecard.categorical_breaks(spark, small_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.variable, []).extend(r.levels)
    assert set(per) == set(binning.CATEGORICAL_VARIABLES)
    for v, levels in per.items():
        assert len(levels) == len(set(levels))
    counts = {}
    for r in rows:
        counts[r.variable] = counts.get(r.variable, 0) + 1
    assert all(1 <= c <= 8 for c in counts.values())


def test_quantile_prebinning_bounds(spark, small_dir):
    rows = scorecard.quantile_prebinning(spark, small_dir).collect()
    assert len(rows) == 7 * 19
    per = {}
    for r in sorted(rows, key=lambda r: (r.variable, r.k)):
        per.setdefault(r.variable, []).append(r.cut_point)
    for cuts in per.values():
        assert cuts == sorted(cuts)


def test_split_is_exact_and_stable(spark, small_dir):
    a = scorecard.stratified_split(spark, small_dir)
    rows = a.collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r.RiskLabel, []).append(r.split)
    for splits in by_class.values():
        n = len(splits)
        assert splits.count("train") == round(n * 0.7)
    assert len({r.TransactionId for r in rows}) == len(rows)


def _bin_rows(rows):
    return sorted((r.bin_no, r.min_value, r.max_value, r.n, r.n_events) for r in rows)


def test_grouped_binning_equals_binning_each_group(spark):
    rows = []
    for g in (1, 2):
        for i in range(600):
            x = float((i * 7 + g) % 40)
            y = int((i * 13 + g * 5) % 100 < 20 + x * (1.5 if g == 1 else -0.3))
            rows.append((g, x, f"L{(i + g) % 6}", y))
    df = spark.createDataFrame(rows, "file_id long, x double, cat string, RiskLabel int")
    grouped = binning.monotonic_breaks(df, ["x"], groups=["file_id"]).collect()
    cats = binning.categorical_breaks(df, ["cat"], groups=["file_id"]).collect()
    for g in (1, 2):
        alone = binning.monotonic_breaks(df.where(f"file_id = {g}"), ["x"]).collect()
        mine = [r for r in grouped if r.file_id == g]
        assert _bin_rows(mine) == _bin_rows(alone)
        alone_c = binning.categorical_breaks(df.where(f"file_id = {g}"), ["cat"]).collect()
        assert sorted((r.bin_no, tuple(r.levels)) for r in cats if r.file_id == g) == \
            sorted((r.bin_no, tuple(r.levels)) for r in alone_c)


def test_segment_rates_on_odd_rows(spark, odd_dir):
    assert_matches_sql(scorecard.segment_risk_rates(spark, odd_dir), scorecard.SEGMENT_RISK_RATES_SQL, odd_dir)


def test_fitted_breaks_round_trip(spark, tmp_path):
    from creditlens.sources.breaks import VariableBins, bins_to_breaks, load_bins

    fitted = [VariableBins("Amount", "numeric", cut_points=[-100.0, 0.0, 2500.0]),
              VariableBins("ChannelId", "categorical", groups=[["ChannelId_3"], ["ChannelId_1", "ChannelId_2 "]])]
    path = str(tmp_path / "breaks")
    bins_to_breaks(spark, fitted).write.parquet(path)
    loaded = load_bins(spark.read.parquet(path))
    assert sorted(loaded, key=lambda b: b.variable) == fitted


def _plain_bins(rows, sign=1):
    counts = {}
    for value, label in rows:
        if value is not None:
            n, e = counts.get(value * sign, (0, 0))
            counts[value * sign] = (n + 1, e + label)
    bins = binning.merge_similar(binning.pool_violators([[v, v, n, e] for v, (n, e) in sorted(counts.items())]))
    shares = [(e or 0.9, n - e or 0.9) for _, _, n, e in bins]
    events, others = map(sum, zip(*shares))
    value = sum((e / events - g / others) * math.log(e / events / (g / others)) for e, g in shares)
    return value, bins if sign > 0 else [[-hi, -lo, n, e] for lo, hi, n, e in reversed(bins)]


def test_directional_breaks_take_the_way_that_tells_more(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        x = rng.randint(0, 60)
        rows.append((float(x) if i % 50 else None, float(-x), float(rng.randint(0, 9)), 5.0, int(rng.random() < 0.1 + x / 90)))
    df = spark.createDataFrame(rows, "up double, down double, noise double, flat double, RiskLabel int").repartition(5)
    found = {}
    for r in binning.directional_breaks(df, ["up", "down", "noise", "flat"]).orderBy("variable", "bin_no").collect():
        found.setdefault((r.variable, r.direction), []).append([r.min_value, r.max_value, r.n, r.n_events])
    expected = {}
    for i, name in enumerate(["up", "down", "noise", "flat"]):
        rising, falling = (_plain_bins([(r[i], r[4]) for r in rows], sign) for sign in (1, -1))
        way = "decreasing" if falling[0] > rising[0] + 1e-9 else "increasing"
        expected[name, way] = (falling if way == "decreasing" else rising)[1]
    assert found == expected
    assert {way for name, way in found if name in ("up", "down", "flat")} == {"increasing", "decreasing"} and ("down", "decreasing") in found


def test_pooling_in_rounds_equals_one_pass(spark, monkeypatch):
    monkeypatch.setattr(binning, "POOLED_TOGETHER", 2)
    rng = random.Random(2)
    rows = [(float(x), int(rng.random() < x / 800)) for x in range(800) for _ in range(4)]
    df = spark.createDataFrame(rows, "x double, RiskLabel int")
    found = [[r.min_value, r.max_value, r.n, r.n_events] for r in binning.monotonic_breaks(df, ["x"]).orderBy("bin_no").collect()]
    assert found == _plain_bins(rows)[1]


def test_many_blocks_and_levels_finish():
    assert binning.merge_similar([[i, i, 1_000_000 + i % 7, i + 1] for i in range(50_000)])
    levels = [(f"L{i}", 100, i % 100) for i in range(100_000)]
    groups = binning.group_levels(levels)
    assert sum(map(len, groups)) == len(levels) and 2 <= len(groups) <= 8


def test_value_counts_do_not_turn_every_transaction_into_many_rows(spark):
    rows = [("P1", float(i % 3), 1.0 if i % 2 else None, int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "ProviderId string, Recency double, Amount double, RiskLabel int")
    counts = {(r.variable, r.value): (r.n, r.e) for r in woe.value_counts(df, ["ProviderId", "Recency", "Amount"]).collect()}
    assert counts == {("ProviderId", "P1"): (60, 20), ("Recency", "0.0"): (20, 20), ("Recency", "1.0"): (20, 0), ("Recency", "2.0"): (20, 0),
                      ("Amount", "1.0"): (30, 10), ("Amount", None): (30, 10)}


def test_steps_between_equal_rates_are_reversals(spark):
    rates = {"a": [0.1, 0.1, 0.1, 0.2], "b": [0.1, 0.2, 0.1], "c": [0.3, 0.2], "d": [0.5]}
    table = spark.createDataFrame([(v, str(i), r) for v, column in rates.items() for i, r in enumerate(column, 1)], "variable string, bin string, badprob double")
    found = {r.variable: (r.n_bins, r.trend, r.n_reversals) for r in woe.woe_trend(table).collect()}
    assert found == {"a": (4, "mixed", 3), "b": (3, "mixed", 1), "c": (2, "decreasing", 0), "d": (1, "flat", 0)}
