"""The model jobs checked against their purpose: held-out accuracy, planted outliers, backtests."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.functions.keys import text_key
from ledgerhouse.plans import models
from ledgerhouse.plans.ledger import ledger_frame
from tests.conftest import data_dir


def test_imputation_beats_majority_class(spark):
    d = data_dir("sf0.01")
    lines = models._type_features(ledger_frame(spark, d, extra=["description"]))
    labelled = lines.where(F.col("clean_expense_type").isNotNull()).withColumn("type_key", text_key("clean_expense_type"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=7)
    keys, model = models.expense_type_model(train)
    pred = models.predict_types(keys, model, test)
    accuracy = pred.agg(F.avg((F.col("_tk") == F.col("type_key")).cast("double"))).first()[0]
    majority = test.groupBy("type_key").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_imputation_covers_every_untyped_line(spark):
    d = data_dir("sf0.001")
    out = models.expense_type_imputation(spark, d)
    missing = ledger_frame(spark, d).where(F.col("clean_expense_type").isNull()).count()
    assert out.count() == missing
    assert out.where(F.col("predicted_expense_type").isNull()).count() == 0


def test_planted_outlier_is_flagged(spark):
    # A made-up ledger: one supplier paid about 100 a time, then once a million.
    import datetime

    rows = [
        ("f", f"T{i}", None, None, None, None, "ACME", datetime.date(2015, 7, 1 + i % 28), Decimal(100 + i % 7), "ACME", "IT", "North")
        for i in range(200)
    ] + [("f", "BIG", None, None, None, None, "ACME", datetime.date(2015, 7, 6), Decimal(1_000_000), "ACME", "IT", "North")]
    schema = (
        "source_file string, transaction_number string, department string, entity string, date_of_payment string, "
        "amount string, supplier string, clean_date date, clean_amount decimal(18,2), clean_supplier string, "
        "clean_expense_type string, clean_expense_area string"
    )
    ledger = spark.createDataFrame(rows, schema)
    original = models.ledger_frame
    models.ledger_frame = lambda spark, data_dir, *a, **k: ledger
    try:
        flags = models.payment_anomaly_flags(spark, "unused")
    finally:
        models.ledger_frame = original
    big = flags.where(F.col("transaction_number") == "BIG").first()
    assert big.is_outlier and big.amount_supplier_z > 100
    assert flags.where(~F.col("weekend") & F.col("is_outlier")).count() == 1


def test_forecast_beats_naive_forecasts_on_backtest(spark):
    """Rolling three-month backtests: lower mean absolute error than a zero or all-history-mean forecast."""
    d = data_dir("sf0.01")
    series = models.area_month_series(ledger_frame(spark, d)).cache()
    last = series.agg(F.max("t")).first()[0]
    errors = {"model": [], "zero": [], "mean": []}
    for cut in [last - 3, last - 6, last - 9]:
        train = series.where(F.col("t") <= cut)
        actual = series.where((F.col("t") > cut) & (F.col("t") <= cut + 3))
        fc = models.forecast_series(train, 3).withColumn("t", F.col("year") * 12 + F.col("month") - 1)
        means = train.groupBy("_tk").agg(F.avg("spend").alias("m"))
        joined = actual.join(fc, ["_tk", "t"]).join(means, "_tk")
        row = joined.agg(
            F.avg(F.abs(F.col("spend") - F.col("forecast"))).alias("model"),
            F.avg(F.abs("spend")).alias("zero"),
            F.avg(F.abs(F.col("spend") - F.col("m"))).alias("mean"),
        ).first()
        for k in errors:
            errors[k].append(row[k])
    series.unpersist()
    model = sum(errors["model"])
    assert model < sum(errors["zero"]) and model < sum(errors["mean"]), errors
    out = models.monthly_spend_forecast(spark, d)
    assert out.where((F.col("lower_spend") > F.col("forecast_spend")) | (F.col("upper_spend") < F.col("forecast_spend"))).count() == 0
