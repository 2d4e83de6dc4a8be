"""Customer reports: age bands, shared contacts, entity resolution, segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import email_key, normalised_label, phone_key
from ledgerline.operators.balances import customer_totals
from ledgerline.operators.graph import connected_components, star_edges
from ledgerline.plans.curate import CLEAN_ACCOUNTS_SQL, CLEAN_CUSTOMERS_SQL, cleaned

# Day on which ages are taken.
AGE_ON = date(2026, 1, 1)
# Age bands: (label, lowest age, highest age); the last band is open-ended.
AGE_BANDS = (("under_25", 0, 24), ("25_34", 25, 34), ("35_44", 35, 44), ("45_54", 45, 54),
             ("55_64", 55, 64), ("65_plus", 65, None))
# Deposits protected per person.
PROTECTED = 250000.0


def full_years(born, on: date):
    """Completed years of age on ``on`` (a birthday on that day counts)."""
    before_birthday = (F.lit(on.month) < F.month(born)) | (
        (F.lit(on.month) == F.month(born)) & (F.lit(on.day) < F.dayofmonth(born)))
    return F.lit(on.year) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age):
    band = F.when(age.isNull(), "unknown")
    for label, low, high in AGE_BANDS:
        band = band.when(age <= high, label) if high is not None else band.otherwise(label)
    return band


def customer_age_bands(spark: SparkSession, source_dir: str, on: date = AGE_ON) -> DataFrame:
    """Customers and their total balances by age band on ``on``."""
    people = (cleaned(spark, source_dir, "customers").groupBy("customer_id")
              .agg(F.min("dob").alias("born")))
    totals = customer_totals(cleaned(spark, source_dir, "accounts"))
    return (people.join(totals, "customer_id", "left")
            .groupBy(age_band(full_years(F.col("born"), on)).alias("band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("total_balance"), F.lit(0.0)).alias("total_balance")))


def shared_contact_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails (trimmed, lower case) held by two or more distinct customer ids."""
    keyed = (cleaned(spark, source_dir, "customers")
             .select(normalised_label("email").alias("email_key"), "customer_id").distinct())
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") >= 2))


def customer_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked through a shared email or phone, transitively.

    Each email or phone key links its customers to the key's smallest
    customer (a star, not all pairs); the clusters are the connected
    components, labelled by their smallest customer id.
    """
    customers = cleaned(spark, source_dir, "customers")
    keys = customers.select(
        "customer_id", F.explode(F.array(
            F.concat(F.lit("e:"), email_key("email")),
            F.concat(F.lit("p:"), phone_key("phone")))).alias("contact"))
    edges = star_edges(keys, "customer_id", "contact")
    nodes = customers.select(F.col("customer_id").alias("node"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


def single_customer_view(spark: SparkSession, source_dir: str, limit: float = PROTECTED) -> DataFrame:
    """What the bank holds for each person across all their customer ids, split at ``limit``.

    An account listed several times counts once per person, with its largest balance;
    overdrawn accounts add nothing.  The ids' clusters are stored before accounts are
    joined, so that adaptive execution can split a customer with very many accounts.
    """
    people = customer_entity_resolution(spark, source_dir).checkpoint()
    held = cleaned(spark, source_dir, "accounts").filter(F.abs("balance") < float("inf"))
    accounts = (held.select("customer_id", "account_id", "balance").join(people, "customer_id")
                .groupBy("cluster_id", "account_id")
                .agg(F.max("balance").alias("balance"), F.first("cluster_size").alias("customer_ids")))
    return (accounts.groupBy("cluster_id")
            .agg(F.first("customer_ids").alias("customer_ids"), F.count(F.lit(1)).alias("accounts"),
                 F.sum(F.greatest("balance", F.lit(0.0))).alias("deposits"))
            .withColumn("protected", F.least("deposits", F.lit(limit)))
            .withColumn("unprotected", F.col("deposits") - F.col("protected")))


_WS = "' \t\n\r\f\v'"

CUSTOMER_AGE_BANDS_SQL = f"""
WITH p AS (SELECT customer_id, min(dob) AS born FROM ({CLEAN_CUSTOMERS_SQL}) GROUP BY customer_id),
t AS (SELECT customer_id, sum(balance) AS total FROM ({CLEAN_ACCOUNTS_SQL}) GROUP BY customer_id),
a AS (SELECT p.customer_id, t.total,
             CASE WHEN born IS NULL THEN NULL
                  ELSE 2026 - year(born) - CASE WHEN month(born) > 1 OR day(born) > 1 THEN 1 ELSE 0 END
             END AS age
      FROM p LEFT JOIN t USING (customer_id))
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 24 THEN 'under_25'
            WHEN age <= 34 THEN '25_34' WHEN age <= 44 THEN '35_44' WHEN age <= 54 THEN '45_54'
            WHEN age <= 64 THEN '55_64' ELSE '65_plus' END AS band,
       count(*) AS customers, coalesce(sum(total), 0) AS total_balance
FROM a GROUP BY 1
"""

SHARED_CONTACT_CUSTOMERS_SQL = f"""
SELECT email_key, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT lower(trim(email, {_WS})) AS email_key, customer_id
      FROM ({CLEAN_CUSTOMERS_SQL}))
GROUP BY email_key HAVING count(*) >= 2
"""
