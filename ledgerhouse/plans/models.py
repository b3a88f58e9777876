"""Models over the clean ledger: expense type imputation, payment anomaly
flags and the monthly spend forecast.

All three are fitted with distributed aggregations (or Spark ML, whose
Naive Bayes trainer is one aggregation pass), never by collecting lines.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import label, text_key
from ledgerhouse.operators.sizing import with_one_row
from ledgerhouse.operators.star import member_labels
from ledgerhouse.plans.ledger import ledger_frame
from ledgerhouse.sources.scratch import stored

# ---------------------------------------------------------------- expense type imputation

# Feature space of the hashed bag of supplier, area, amount band and description
# words.  Naive Bayes keeps one dense row of this width per expense type in
# every partial aggregate, so the width sets the training memory per task.
FEATURE_BUCKETS = 1 << 16


def _type_features(ledger: DataFrame) -> DataFrame:
    """A bag of tokens per line: supplier, area, amount band and description words."""
    words = F.split(F.lower(F.coalesce(F.col("description"), F.lit(""))), r"[^\p{L}\p{N}]+")
    band = F.when(F.col("clean_amount").isNull(), F.lit("none")).otherwise(
        F.floor(F.log10(F.greatest(F.abs(F.col("clean_amount").cast("double")), F.lit(1.0)))).cast("string")
    )
    tokens = F.array_union(
        F.array(
            F.concat(F.lit("s:"), F.coalesce(text_key("clean_supplier"), F.lit(""))),
            F.concat(F.lit("a:"), F.coalesce(text_key("clean_expense_area"), F.lit(""))),
            F.concat(F.lit("b:"), band, F.when(F.col("clean_amount") < 0, F.lit("-")).otherwise(F.lit("+"))),
        ),
        F.transform(F.filter(words, lambda w: F.length(w) > 0), lambda w: F.concat(F.lit("w:"), w)),
    )
    return ledger.withColumn("tokens", tokens)


def expense_type_model(labelled: DataFrame):
    """Fit a multinomial Naive Bayes on lines whose type is known.

    Returns ``(type keys, model)``; the model's prediction is an index into
    the type keys.  Training is one aggregation pass over the lines.
    """
    indexer = StringIndexer(inputCol="type_key", outputCol="label").fit(labelled)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURE_BUCKETS)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial")
    model = Pipeline(stages=[tf, nb]).fit(indexer.transform(labelled))
    return list(indexer.labels), model


def predict_types(type_keys, model, lines: DataFrame) -> DataFrame:
    """Add ``_tk`` (predicted type key) and ``confidence`` (its posterior probability)."""
    scored = IndexToString(inputCol="prediction", outputCol="_tk", labels=type_keys).transform(model.transform(lines))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def expense_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expense type of ledger lines that lack one.

    Trained on the lines whose type is known; the prediction is the label of
    a type-dimension member, with the model's posterior probability.
    """
    ledger = stored(_type_features(ledger_frame(spark, data_dir, extra=["description"])))
    labelled = ledger.where(F.col("clean_expense_type").isNotNull()).withColumn("type_key", text_key("clean_expense_type"))
    type_keys, model = expense_type_model(labelled)
    scored = predict_types(type_keys, model, ledger.where(F.col("clean_expense_type").isNull()))
    named = scored.join(member_labels(ledger, "clean_expense_type", "predicted_expense_type"), "_tk", "left")
    return named.select(
        "source_file",
        "transaction_number",
        "clean_date",
        "clean_supplier",
        "clean_expense_area",
        "clean_amount",
        "predicted_expense_type",
        "confidence",
    )


# ---------------------------------------------------------------- anomaly flags

# A robust z-score beyond this marks an outlier (Iglewicz and Hoaglin).
OUTLIER_Z = 3.5
# Distance between the quartiles of a normal distribution, in standard deviations.
_QUARTILES_APART = 1.349
# The least spread of amounts (as log10: about 7%) and of payments a day that counts
# as usual, for suppliers who are always paid the same.
_LEAST_AMOUNT_SPREAD = 0.03
_LEAST_DAY_SPREAD = 1.0
# Payments that make a history, and the weekend share below which a weekend payment is unusual.
_HISTORY = 20
_RARE_WEEKEND = 0.01


def _history(df: DataFrame, key: str, value: str, prefix: str, least: float) -> DataFrame:
    """Median and spread of ``value`` per ``key`` in one pass, from mergeable sketches."""
    quartiles = df.groupBy(key).agg(F.percentile_approx(value, [0.25, 0.5, 0.75], 1000).alias("_q"), F.count(value).alias(f"{prefix}_n"))
    spread = F.greatest((F.col("_q")[2] - F.col("_q")[0]) / _QUARTILES_APART, F.lit(least))
    return quartiles.select(key, F.col("_q")[1].alias(f"{prefix}_median"), spread.alias(f"{prefix}_spread"), f"{prefix}_n")


def _unusual(value, prefix: str):
    """How many spreads a value lies from its median; 0 without a value or a history."""
    distance = (F.col(value) - F.col(f"{prefix}_median")) / F.col(f"{prefix}_spread")
    return F.when(F.col(f"{prefix}_n") >= _HISTORY, F.coalesce(distance, F.lit(0.0))).otherwise(F.lit(0.0))


def payment_anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = OUTLIER_Z) -> DataFrame:
    """Score every priced payment against its supplier's and expense type's history.

    Amounts are compared by size (log10 of pounds, refunds below zero).
    amount_supplier_z and amount_type_z say how far the amount lies from what is usual for
    the supplier and for the type; timing_z how far the number of payments the supplier
    got that day does.  anomaly_score is the amount's distance from the supplier's
    history, or from the type's where the supplier has none, or the timing's if that is greater.
    ``weekend`` marks weekend payments of suppliers who are hardly ever paid at weekends.
    A payment without a date is scored on its amount, one without a supplier on its type.

    The statistics hold one row per supplier, type or day and come from single aggregations of the stored
    lines; joining them back leaves a supplier with very many lines free to be split over tasks.
    """
    amount = F.col("clean_amount").cast("double")
    spelling = label("clean_supplier")
    lines = stored(
        ledger_frame(spark, data_dir)
        .where(F.col("clean_amount").isNotNull())
        .select(
            "source_file",
            "transaction_number",
            "clean_date",
            "clean_amount",
            spelling.alias("_spelling"),
            text_key("clean_supplier").alias("_sk"),
            text_key("clean_expense_type").alias("_ek"),
            (F.signum(amount) * F.log10(1 + F.abs(amount))).alias("_size"),
        )
    )
    on_weekend = F.dayofweek("clean_date").isin(1, 7)
    paid = lines.where(F.col("_sk").isNotNull())
    habits = paid.groupBy("_sk").agg(
        F.min("_spelling").alias("supplier_name"), F.count("clean_date").alias("_dated"), F.count_if(on_weekend).alias("_weekends")
    )
    days = paid.where(F.col("clean_date").isNotNull()).groupBy("_sk", "clean_date").agg(F.count(F.lit(1)).cast("double").alias("_payments"))
    suppliers = habits.join(_history(paid, "_sk", "_size", "s", _LEAST_AMOUNT_SPREAD), "_sk").join(
        _history(days, "_sk", "_payments", "d", _LEAST_DAY_SPREAD), "_sk", "left"
    )
    types = _history(lines.where(F.col("_ek").isNotNull()), "_ek", "_size", "t", _LEAST_AMOUNT_SPREAD)
    scored = (
        lines.join(suppliers, "_sk", "left")
        .join(types, "_ek", "left")
        .join(days, ["_sk", "clean_date"], "left")
        .withColumns(
            {
                "amount_supplier_z": _unusual("_size", "s"),
                "amount_type_z": _unusual("_size", "t"),
                "timing_z": _unusual("_payments", "d"),
                "weekend": F.coalesce(on_weekend & (F.col("_dated") >= _HISTORY) & (F.col("_weekends") < _RARE_WEEKEND * F.col("_dated")), F.lit(False)),
            }
        )
    )
    by_amount = F.abs(F.when(F.col("s_n") >= _HISTORY, F.col("amount_supplier_z")).otherwise(F.col("amount_type_z")))
    flagged = scored.withColumn("anomaly_score", F.greatest(by_amount, F.col("timing_z")))
    return flagged.select(
        "source_file",
        "transaction_number",
        "supplier_name",
        "clean_date",
        "clean_amount",
        "amount_supplier_z",
        "amount_type_z",
        "timing_z",
        "weekend",
        "anomaly_score",
        ((F.col("anomaly_score") > threshold) | F.col("weekend")).alias("is_outlier"),
    )


# ---------------------------------------------------------------- spend forecast


def area_month_series(ledger: DataFrame) -> DataFrame:
    """Monthly spend per expense area (text key), from its first month to the ledger's last, 0 where there are no lines."""
    dated = ledger.where(F.col("clean_date").isNotNull() & F.col("clean_expense_area").isNotNull())
    per = dated.groupBy(
        text_key("clean_expense_area").alias("_tk"),
        (F.year("clean_date") * 12 + F.month("clean_date") - 1).alias("t"),
    ).agg(F.coalesce(F.sum("clean_amount"), F.lit(0)).cast("double").alias("spend"))
    span = with_one_row(per.groupBy("_tk").agg(F.min("t").alias("t0")), per.agg(F.max("t").alias("t1")))
    grid = span.select("_tk", F.explode(F.sequence("t0", "t1")).alias("t"))
    return grid.join(per, ["_tk", "t"], "left").fillna({"spend": 0.0})


def forecast_series(series: DataFrame, horizon: int) -> DataFrame:
    """Median of each area's months, held for ``horizon`` months after the last month of all areas.

    Monthly spend per area is heavy-tailed (year-end spikes, single large
    invoices), and in rolling backtests on the ledger the median of the whole history beat
    a linear trend with month-of-year effects, the mean, medians that favour recent
    months and the seasonal naive forecast.  The band is the 10th to 90th percentile.
    """
    dated = with_one_row(series, series.agg(F.max("t").alias("t_last")))
    level = dated.groupBy("_tk", "t_last").agg(
        F.percentile("spend", 0.5).alias("forecast"),
        F.percentile("spend", 0.1).alias("lower"),
        F.percentile("spend", 0.9).alias("upper"),
    )
    ahead = level.withColumn("t", F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)))
    return ahead.select(
        "_tk",
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        "forecast",
        "lower",
        "upper",
    )


def monthly_spend_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Spend forecast per expense area for the ``horizon`` months after the ledger's last month, with a band."""
    ledger = stored(ledger_frame(spark, data_dir).select("clean_date", "clean_expense_area", "clean_amount"))
    fc = forecast_series(area_month_series(ledger), horizon)
    named = fc.join(member_labels(ledger, "clean_expense_area", "expense_area"), "_tk")
    return named.select(
        "expense_area",
        "year",
        "month",
        F.round("forecast", 2).cast("decimal(38,2)").alias("forecast_spend"),
        F.round("lower", 2).cast("decimal(38,2)").alias("lower_spend"),
        F.round("upper", 2).cast("decimal(38,2)").alias("upper_spend"),
    )
