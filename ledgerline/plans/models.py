"""Learned and statistical scores: loan default risk, customer segments,
transaction anomalies.

Features are built with DataFrame aggregates (one row per loan, customer or
account, map-side partial aggregation), and models are fitted with Spark ML,
so training and scoring are distributed like every other job.
"""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalised_label
from ledgerline.plans.curate import cleaned
from ledgerline.sources.workspace import Workspace, shared_dir

# Payment statuses whose shares describe a loan's repayment history.
PAYMENT_STATUSES = ("completed", "late", "missed", "pending", "failed")
# Number of customer segments.
SEGMENTS = 4
# An amount this many standard deviations from its account's mean is flagged.
ANOMALY_Z = 4.0


def fit_and_store(pipeline: Pipeline, training: DataFrame, folder: str) -> PipelineModel:
    """Fit ``pipeline``, store the fitted model in ``folder`` (a new one), return it.

    Scoring uses the stored model, which carries no training summary, so
    scoring tasks never capture session state.
    """
    pipeline.fit(training).write().save(folder)
    return PipelineModel.load(folder)


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def loan_features(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per loan id with a status: label and features from terms and payments.

    The label is 1 when any row of the loan has status 'defaulted'.  No
    feature reads the loan's status.
    """
    status = normalised_label("status")
    per_loan = (loans.filter(F.col("status").isNotNull()).groupBy("loan_id")
                .agg(F.max((status == "defaulted").cast("int")).alias("label"),
                     F.coalesce(F.min(normalised_label("loan_type")), F.lit("none"))
                     .alias("loan_type"),
                     F.max(_finite(F.col("amount"))).alias("amount"),
                     F.avg(_finite(F.col("interest_rate"))).alias("rate"),
                     F.max(F.datediff("end_date", "start_date")).alias("term_days")))
    pay_status = normalised_label("status")
    history = (payments.groupBy("loan_id")
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.sum(_finite(F.col("amount"))).alias("paid"),
                    *[F.count_if(pay_status == s).alias(f"n_{s}") for s in PAYMENT_STATUSES]))
    out = per_loan.join(history, "loan_id", "left")
    n = F.coalesce(F.col("payments"), F.lit(0))
    shares = {f"share_{s}": F.when(n > 0, F.col(f"n_{s}") / n).otherwise(0.0)
              for s in PAYMENT_STATUSES}
    return out.select(
        "loan_id", "label", "loan_type",
        F.coalesce(F.log1p(F.greatest(F.col("amount"), F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.col("rate").isNull().cast("double").alias("rate_missing"),
        F.coalesce(F.col("term_days") / 365.0, F.lit(0.0)).alias("term_years"),
        F.col("term_days").isNull().cast("double").alias("term_missing"),
        F.log1p(n.cast("double")).alias("log_payments"),
        F.when(F.col("amount") > 0, F.coalesce(F.col("paid"), F.lit(0.0)) / F.col("amount"))
        .otherwise(0.0).alias("paid_share"),
        *[v.alias(k) for k, v in shares.items()])


def held_out(loan_id: Column) -> Column:
    """Loans whose id ends in 0 or 5 are kept out of training."""
    return F.substring(loan_id, -1, 1).isin("0", "5")


def loan_default_model(spark: SparkSession, source_dir: str,
                       workspace: Workspace | None = None) -> DataFrame:
    """Chance that each labelled loan defaults, from a logistic regression.

    Trained on loans not held out, unregularised so that the mean predicted
    chance on training loans equals their default rate.  The fitted model and
    the scores are stored in the workspace.
    """
    ws = workspace or Workspace.for_source(spark, source_dir)
    features = loan_features(cleaned(spark, source_dir, "loans"),
                             cleaned(spark, source_dir, "loan_payments"))
    # One row per loan, reused by every pass of the fit: kept for the job's duration.
    features = features.withColumn("held_out", held_out(F.col("loan_id"))).persist()
    numeric = ["log_amount", "rate", "rate_missing", "term_years", "term_missing",
               "log_payments", "paid_share", *[f"share_{s}" for s in PAYMENT_STATUSES]]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="loan_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"]),
        VectorAssembler(inputCols=[*numeric, "type_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    model = fit_and_store(pipeline, features.filter(~F.col("held_out")),
                          ws.fresh("models/loan_default"))
    path = ws.fresh("scores/loan_default")
    scores = model.transform(features).select(
        "loan_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("default_probability"), "held_out")
    scores.write.parquet(path)
    features.unpersist()
    return spark.read.schema(scores.schema).parquet(path)


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: balances, accounts, transaction activity and loans."""
    people = cleaned(spark, source_dir, "customers").select("customer_id").distinct()
    accounts = cleaned(spark, source_dir, "accounts")
    held = (accounts.groupBy("customer_id")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.sum(_finite(F.col("balance"))).alias("total_balance")))
    per_account = (cleaned(spark, source_dir, "transactions").groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum(_finite(F.col("amount"))).alias("_s")))
    activity = (accounts.select("account_id", "customer_id").distinct()
                .join(per_account, "account_id")
                .groupBy("customer_id").agg(F.sum("_n").alias("transactions"),
                                            F.sum("_s").alias("transaction_total")))
    owed = (cleaned(spark, source_dir, "loans").groupBy("customer_id")
            .agg(F.count_distinct("loan_id").alias("loans"),
                 F.sum(_finite(F.col("amount"))).alias("principal")))
    out = people.join(held, "customer_id", "left").join(activity, "customer_id", "left") \
        .join(owed, "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                                       for c in ("accounts", "total_balance", "transactions",
                                                 "transaction_total", "loans", "principal")])


def customer_segments(spark: SparkSession, source_dir: str, k: int = SEGMENTS,
                      seed: int = 7, workspace: Workspace | None = None) -> DataFrame:
    """Behavioural segments of customers by k-means over scaled, log-compressed features.

    The fitted model and the segments are stored in the workspace.
    """
    ws = workspace or Workspace.for_source(spark, source_dir)
    features = customer_features(spark, source_dir)
    names = ["accounts", "total_balance", "transactions", "transaction_total", "loans", "principal"]
    # One row per customer, reused by every k-means pass: kept for the job's duration.
    logged = features.select("customer_id", *names,
                             *[_signed_log(F.col(c)).alias(f"_l_{c}") for c in names]).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in names], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = fit_and_store(pipeline, logged, ws.fresh("models/customer_segments"))
    path = ws.fresh("scores/customer_segments")
    segments = model.transform(logged).select("customer_id", F.col("segment").cast("int"), *names)
    segments.write.parquet(path)
    logged.unpersist()
    return spark.read.schema(segments.schema).parquet(path)


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each transaction's amount is for its account (absolute z-score).

    Account statistics are partial aggregates.  They are stored before they are joined back
    to every transaction, so that both sides are plain shuffles and adaptive execution can
    split a busy account.  Where an account's amounts don't vary, the score is 0.
    """
    shared_dir(spark)
    rows = cleaned(spark, source_dir, "transactions")
    amount = _finite(F.col("amount"))
    stats = rows.groupBy("account_id").agg(
        F.count(amount).alias("account_rows"), F.avg(amount).alias("account_mean"),
        F.stddev_samp(amount).alias("account_std")).checkpoint()
    z = (F.col("amount") - F.col("account_mean")) / F.col("account_std")
    score = F.when(F.col("account_std") > 0, F.abs(z)).otherwise(0.0)
    return (rows.join(stats, "account_id")
            .select("transaction_id", "account_id", "transaction_date", "amount", "account_rows",
                    "account_mean", "account_std",
                    F.when(amount.isNotNull(), score).alias("anomaly_score"))
            .withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") >= ANOMALY_Z, F.lit(False))))
