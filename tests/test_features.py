"""Feature, ingest and export jobs against their SQL statement."""

from __future__ import annotations

import pytest

from creditlens.plans import features
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("customer_aggregates", features.CUSTOMER_AGGREGATES_SQL, 1e-9),
    ("customer_month_aggregates", features.CUSTOMER_MONTH_AGGREGATES_SQL, 1e-9),
    ("minmax_scale", features.MINMAX_SCALE_SQL, 1e-9),
    ("standardize", features.STANDARDIZE_SQL, 1e-7),
    ("recode_pricing", features.RECODE_PRICING_SQL, 1e-9),
    ("transactions_ingest", features.TRANSACTIONS_INGEST_SQL, 1e-9),
    ("transaction_quarantine", features.TRANSACTION_QUARANTINE_SQL, 1e-9),
    ("prepared_export", features.PREPARED_EXPORT_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, rel):
    assert_matches_sql(getattr(features, name)(spark, odd_dir), sql, odd_dir, rel)


def test_one_hot_drops_first_level_and_zeroes_nulls(spark):
    from creditlens.operators.features import fit_levels, one_hot

    df = spark.createDataFrame([("1", "P_1", 2), ("2", "P_10", 0), ("3", "P_2", 10), ("4", None, None)],
                               "TransactionId string, ProductId string, PricingStrategy int")
    levels = fit_levels(df, ["ProductId", "PricingStrategy"])
    assert levels == {"ProductId": ["P_1", "P_10", "P_2"], "PricingStrategy": [0, 2, 10]}
    out = {r.TransactionId: r for r in one_hot(df, levels).collect()}
    assert "ProductId_P_1" not in out["1"].asDict() and "PricingStrategy_0" not in out["1"].asDict()
    assert (out["1"].ProductId_P_10, out["1"].ProductId_P_2) == (0, 0)
    assert (out["2"].ProductId_P_10, out["3"].ProductId_P_2) == (1, 1)
    assert (out["4"].ProductId_P_10, out["4"].ProductId_P_2, out["4"].PricingStrategy_2) == (0, 0, 0)


def test_one_hot_job_columns(spark, small_dir):
    df = features.one_hot(spark, small_dir)
    cols = df.columns
    for c in ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]:
        assert c not in cols
        assert any(x.startswith(c + "_") for x in cols)
    assert dict(df.dtypes)["ProviderId_ProviderId_2"] == "int"


def test_ingest_and_quarantine_cover_all_ids(spark, odd_dir):
    clean = features.transactions_ingest(spark, odd_dir).select("TransactionId")
    bad = features.transaction_quarantine(spark, odd_dir).select("TransactionId")
    total = duck_for(odd_dir).sql("SELECT count(DISTINCT TransactionId) FROM txn_history").fetchall()[0][0]
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "TransactionId").count() == 0


def test_feature_engineering_export_reads_back(spark, small_dir):
    df = features.feature_engineering_export(spark, small_dir)
    n = duck_for(small_dir).sql("SELECT count(DISTINCT TransactionId) FROM txn_history").fetchall()[0][0]
    assert df.count() == n
    assert "TransactionHour" in df.columns and "Value" not in df.columns


def test_csv_read_round_trip(spark, tmp_path):
    from creditlens.sources.tables import read_transactions_csv

    # Made-up rows for the test: one with NA and empty cells.
    text = ("TransactionId,BatchId,AccountId,SubscriptionId,CustomerId,CurrencyCode,CountryCode,ProviderId,"
            "ProductId,ProductCategory,ChannelId,Amount,Value,TransactionStartTime,PricingStrategy,FraudResult\n"
            "T1,B1,A1,S1,C1,KES,254,ProviderId_1,ProductId_1,airtime,ChannelId_3,-500.5,500.5,"
            "2029-06-01T00:17:12Z,2,0\n"
            "T2,B2,A2,S2,,KES,NA,ProviderId_2,ProductId_2,tv,ChannelId_2,NA,,2029-06-01 01:00:00,NA,1\n")
    path = tmp_path / "tx.csv"
    path.write_text(text)
    rows = {r.TransactionId: r for r in read_transactions_csv(spark, str(path)).collect()}
    assert rows["T1"].Amount == -500.5 and rows["T1"].CountryCode == 254 and rows["T1"].PricingStrategy == 2
    assert rows["T2"].CustomerId is None and rows["T2"].Amount is None and rows["T2"].CountryCode is None
    assert rows["T2"].Value is None and rows["T2"].PricingStrategy is None and rows["T2"].FraudResult == 1
    assert rows["T2"].TransactionStartTime == "2029-06-01 01:00:00"
