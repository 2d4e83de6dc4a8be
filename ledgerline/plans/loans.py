"""Loan book reports: repayment, portfolio, cohorts, gaps, overdue loans, schedules.

Payments are always reduced to one row per loan (map-side partial sums)
before they meet the loans, and loans to one row per loan or customer
before they meet anything else, so every join is between one-row-per-key
tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_start
from ledgerline.functions.text import normalised_label
from ledgerline.plans.curate import (
    CLEAN_ACCOUNTS_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOAN_PAYMENTS_SQL,
    CLEAN_LOANS_SQL,
    cleaned,
)

# Reference day of the overdue report.
OVERDUE_ON = date(2026, 1, 1)
# Loan statuses that still carry open principal.
OPEN_STATUSES = ("active", "late")


def loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "loans")


def payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "loan_payments")


def paid_per_loan(payments_df: DataFrame) -> DataFrame:
    """Per loan id: payment rows, amount paid and last payment date."""
    return payments_df.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"),
        F.max("payment_date").alias("last_payment"))


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct accounts, balance, distinct loans, principal and payments received."""
    customers = cleaned(spark, source_dir, "customers").select("customer_id").distinct()
    acc = (cleaned(spark, source_dir, "accounts").groupBy("customer_id")
           .agg(F.count_distinct("account_id").alias("accounts"),
                F.sum("balance").alias("total_balance")))
    loan_rows = loans(spark, source_dir)
    lns = (loan_rows.groupBy("customer_id")
           .agg(F.count_distinct("loan_id").alias("loans"), F.sum("amount").alias("principal")))
    paid = (loan_rows.select("customer_id", "loan_id").distinct()
            .join(paid_per_loan(payments(spark, source_dir)).select("loan_id", "paid"),
                  "loan_id", "inner")
            .groupBy("customer_id").agg(F.sum("paid").alias("paid")))
    zero = F.lit(0).cast("bigint")
    return (customers.join(acc, "customer_id", "left").join(lns, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("accounts", zero).alias("accounts"),
                    F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"),
                    F.coalesce("loans", zero).alias("loans"),
                    F.coalesce("principal", F.lit(0.0)).alias("principal"),
                    F.coalesce("paid", F.lit(0.0)).alias("paid")))


def loan_repayment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: principal, payments received, amount paid, last payment, unpaid principal."""
    principal = loans(spark, source_dir).groupBy("loan_id").agg(F.max("amount").alias("principal"))
    paid = paid_per_loan(payments(spark, source_dir))
    out = principal.join(paid, "loan_id", "left")
    return out.select(
        "loan_id", "principal", F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"), "last_payment",
        (F.col("principal") - F.coalesce("paid", F.lit(0.0))).alias("unpaid"))


def loan_portfolio_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan book by normalised type and status: rows, principal, mean and weighted rate."""
    rate_ok = F.col("interest_rate").isNotNull() & ~F.isnan("interest_rate")
    weight = F.sum(F.when(rate_ok, F.col("amount")))
    return (loans(spark, source_dir)
            .groupBy(normalised_label("loan_type").alias("loan_type"),
                     normalised_label("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("loan_rows"), F.sum("amount").alias("principal"),
                 F.avg(F.when(rate_ok, F.col("interest_rate"))).alias("avg_rate"),
                 F.sum(F.when(rate_ok, F.col("amount") * F.col("interest_rate"))).alias("_wr"),
                 weight.alias("_w"))
            .withColumn("weighted_rate", F.when(F.col("_w") != 0, F.col("_wr") / F.col("_w")))
            .drop("_wr", "_w"))


def payment_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan payments per month and normalised status: count and total amount."""
    return (payments(spark, source_dir)
            .groupBy(month_start("payment_date").alias("month"),
                     normalised_label("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount")))


def loan_cohort_repayment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans by month of origination: count, principal, repaid amount, default share."""
    per_loan = (loans(spark, source_dir).groupBy("loan_id")
                .agg(month_start(F.min("start_date")).alias("cohort"),
                     F.max("amount").alias("principal"),
                     F.max((normalised_label("status") == "defaulted").cast("int"))
                     .alias("defaulted")))
    paid = paid_per_loan(payments(spark, source_dir)).select("loan_id", "paid")
    return (per_loan.join(paid, "loan_id", "left").groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("principal").alias("principal"),
                 F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
                 F.coalesce(F.sum("defaulted"), F.lit(0)).cast("bigint").alias("defaulted"))
            .withColumn("default_rate", F.col("defaulted") / F.col("loans")))


def payment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan with two or more distinct payment dates: the longest gap in days.

    Payments are first reduced to distinct (loan, day) pairs, so the window
    per loan holds at most one row per calendar day.
    """
    days = (payments(spark, source_dir).filter(F.col("payment_date").isNotNull())
            .select("loan_id", "payment_date").distinct())
    gap = F.datediff("payment_date", F.lag("payment_date").over(
        Window.partitionBy("loan_id").orderBy("payment_date")))
    return (days.withColumn("_gap", gap).groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("dates"), F.min("payment_date").alias("first_date"),
                 F.max("payment_date").alias("last_date"), F.max("_gap").alias("max_gap_days"))
            .filter(F.col("dates") >= 2))


def overdue_loans(spark: SparkSession, source_dir: str, on: date = OVERDUE_ON) -> DataFrame:
    """Loan rows past their end date on ``on`` and not closed, with the amount paid."""
    status = normalised_label("status")
    late = loans(spark, source_dir).filter(
        F.col("end_date").isNotNull() & (F.col("end_date") < F.lit(on))
        & (status.isNull() | (status != "closed")))
    paid = paid_per_loan(payments(spark, source_dir)).select("loan_id", "paid")
    return (late.join(paid, "loan_id", "left")
            .select("loan_id", "customer_id", "end_date", "status", "amount",
                    F.coalesce("paid", F.lit(0.0)).alias("paid")))


def debt_to_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer in accounts or loans: open loan principal against deposits held."""
    held = (cleaned(spark, source_dir, "accounts").groupBy("customer_id")
            .agg(F.sum("balance").alias("total_balance")))
    is_open = normalised_label("status").isin(*OPEN_STATUSES)
    owed = (loans(spark, source_dir).groupBy("customer_id")
            .agg(F.sum(F.when(is_open, F.col("amount"))).alias("open_principal")))
    both = held.join(owed, "customer_id", "full")
    total = F.coalesce("total_balance", F.lit(0.0))
    debt = F.coalesce("open_principal", F.lit(0.0))
    usable = (total > 0) & (total != float("inf"))
    return both.select("customer_id", total.alias("total_balance"), debt.alias("open_principal"),
                       F.when(usable, debt / total).alias("ratio"))


def amortization_schedule(loans_df: DataFrame) -> DataFrame:
    """Monthly fixed-rate repayment schedule of loans (loan_id, amount, rate %, term).

    With A the amount, n the term, r the monthly rate (annual percent / 1200)
    and P = A r / (1 - (1 + r)^-n) (A / n when r = 0), the balance after k
    payments is what the remaining ones are worth, P (1 - (1+r)^-(n-k)) / r, so each
    month is computed independently after ``sequence`` + ``explode`` spread
    the months of a loan over rows.
    """
    r = F.col("interest_rate") / 1200.0
    a, n = F.col("loan_amount"), F.col("loan_term")
    pay = F.when(r == 0, a / n).otherwise(a * r / (1 - F.pow(1 + r, -n)))
    base = loans_df.select("loan_id", a.alias("_a"), n.alias("_n"), r.alias("_r"), pay.alias("payment"))
    months = base.withColumn("month", F.explode(F.sequence(F.lit(1), F.col("_n"))))

    def remaining_after(k):
        worth = 1 - F.pow(1 + F.col("_r"), k - F.col("_n"))
        return F.when(F.col("_r") == 0, F.col("_a") - k * F.col("payment")).otherwise(
            F.col("payment") * worth / F.col("_r"))

    before = remaining_after(F.col("month") - 1)
    interest = before * F.col("_r")
    return months.select(
        "loan_id", F.col("month").cast("int").alias("month"), "payment",
        interest.alias("interest"), (F.col("payment") - interest).alias("principal"),
        remaining_after(F.col("month")).alias("remaining"))


def loan_amortization_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedules of the distinct basic-layout loans with a usable amount, rate and term."""
    usable = (cleaned(spark, source_dir, "loans", "basic").distinct()
              .filter((F.col("loan_amount") > 0) & (F.col("loan_term") > 0)
                      & (F.col("interest_rate") >= 0) & ~F.isnan("interest_rate")
                      & (F.col("interest_rate") != float("inf"))
                      & (F.col("loan_amount") != float("inf")) & ~F.isnan("loan_amount")))
    return amortization_schedule(usable)


# DuckDB statements of the reports over the raw tables.
_L = f"({CLEAN_LOANS_SQL})"
_P = f"({CLEAN_LOAN_PAYMENTS_SQL})"
_WS = "' \t\n\r\f\v'"


def _norm(c: str) -> str:
    return f"lower(trim({c}, {_WS}))"


CUSTOMER_OVERVIEW_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM ({CLEAN_CUSTOMERS_SQL})),
a AS (SELECT customer_id, count(DISTINCT account_id) AS accounts, sum(balance) AS total_balance
      FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY customer_id),
l AS (SELECT customer_id, count(DISTINCT loan_id) AS loans, sum(amount) AS principal
      FROM {_L} GROUP BY customer_id),
pl AS (SELECT loan_id, sum(amount) AS paid FROM {_P} GROUP BY loan_id),
p AS (SELECT x.customer_id, sum(pl.paid) AS paid
      FROM (SELECT DISTINCT customer_id, loan_id FROM {_L}) x JOIN pl ON x.loan_id = pl.loan_id
      GROUP BY x.customer_id)
SELECT c.customer_id, coalesce(a.accounts, 0) AS accounts, coalesce(a.total_balance, 0) AS total_balance,
       coalesce(l.loans, 0) AS loans, coalesce(l.principal, 0) AS principal, coalesce(p.paid, 0) AS paid
FROM c LEFT JOIN a USING (customer_id) LEFT JOIN l USING (customer_id) LEFT JOIN p USING (customer_id)
"""

LOAN_REPAYMENT_STATUS_SQL = f"""
WITH l AS (SELECT loan_id, max(amount) AS principal FROM {_L} GROUP BY loan_id),
p AS (SELECT loan_id, count(*) AS payments, sum(amount) AS paid, max(payment_date) AS last_payment
      FROM {_P} GROUP BY loan_id)
SELECT l.loan_id, l.principal, coalesce(p.payments, 0) AS payments, coalesce(p.paid, 0) AS paid,
       p.last_payment, l.principal - coalesce(p.paid, 0) AS unpaid
FROM l LEFT JOIN p USING (loan_id)
"""

LOAN_PORTFOLIO_BY_TYPE_SQL = f"""
SELECT {_norm('loan_type')} AS loan_type, {_norm('status')} AS status, count(*) AS loan_rows,
       sum(amount) AS principal,
       avg(interest_rate) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)) AS avg_rate,
       CASE WHEN sum(amount) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)) <> 0
            THEN sum(amount * interest_rate) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate))
                 / sum(amount) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)) END
         AS weighted_rate
FROM {_L} GROUP BY 1, 2
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, {_norm('status')} AS status,
       count(*) AS payments, sum(amount) AS total_amount
FROM {_P} GROUP BY 1, 2
"""

LOAN_COHORT_REPAYMENT_SQL = f"""
WITH l AS (SELECT loan_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort,
                  max(amount) AS principal,
                  max(CASE WHEN {_norm('status')} = 'defaulted' THEN 1 ELSE 0 END) AS defaulted
           FROM {_L} GROUP BY loan_id),
p AS (SELECT loan_id, sum(amount) AS paid FROM {_P} GROUP BY loan_id)
SELECT cohort, count(*) AS loans, sum(principal) AS principal, coalesce(sum(p.paid), 0) AS paid,
       sum(defaulted) AS defaulted, sum(defaulted) / count(*) AS default_rate
FROM l LEFT JOIN p USING (loan_id) GROUP BY cohort
"""

PAYMENT_GAPS_SQL = f"""
SELECT loan_id, count(*) AS dates, min(payment_date) AS first_date, max(payment_date) AS last_date,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT loan_id, payment_date,
             payment_date - lag(payment_date) OVER (PARTITION BY loan_id ORDER BY payment_date) AS gap
      FROM (SELECT DISTINCT loan_id, payment_date FROM {_P} WHERE payment_date IS NOT NULL))
GROUP BY loan_id HAVING count(*) >= 2
"""

OVERDUE_LOANS_SQL = f"""
WITH p AS (SELECT loan_id, sum(amount) AS paid FROM {_P} GROUP BY loan_id)
SELECT l.loan_id, l.customer_id, l.end_date, l.status, l.amount, coalesce(p.paid, 0) AS paid
FROM {_L} l LEFT JOIN p USING (loan_id)
WHERE l.end_date IS NOT NULL AND l.end_date < DATE '2026-01-01'
  AND (l.status IS NULL OR {_norm('l.status')} <> 'closed')
"""

DEBT_TO_BALANCE_SQL = f"""
WITH a AS (SELECT customer_id, sum(balance) AS b FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY customer_id),
l AS (SELECT customer_id, sum(amount) FILTER (WHERE {_norm('status')} IN ('active', 'late')) AS d
      FROM {_L} GROUP BY customer_id)
SELECT coalesce(a.customer_id, l.customer_id) AS customer_id, coalesce(a.b, 0) AS total_balance,
       coalesce(l.d, 0) AS open_principal,
       CASE WHEN coalesce(a.b, 0) > 0 AND coalesce(a.b, 0) <> 'infinity'::DOUBLE
            THEN coalesce(l.d, 0) / a.b END AS ratio
FROM a FULL OUTER JOIN l ON a.customer_id = l.customer_id
"""
