"""ledgerline: retail-banking data jobs on Apache Spark.

Raw customer, account, loan, payment and transaction extracts are cleaned
against declared layouts into curated Parquet tables, checked for quality,
rolled up into per-customer balance tables, and merged daily into a stored
balance table with validated upserts.  Every job is a composition of
DataFrame operations so that Catalyst and AQE plan it for the cluster.
"""

__version__ = "0.1.0"
