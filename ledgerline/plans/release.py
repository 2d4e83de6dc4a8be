"""Tables for analysts outside the bank, without any real id.

Ids are replaced by keyed digests (HMAC-SHA-256): equal ids have equal stand-ins in all tables,
and nobody without the key can tell which id a stand-in belongs to, not even by trying all ids.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.curate import cleaned
from ledgerline.plans.tracing import ACCOUNT_ID
from ledgerline.sources import fs
from ledgerline.sources.tables import read_table, write_table
from ledgerline.sources.workspace import Workspace


def stand_in(value: Column, key: bytes) -> Column:
    """Keyed digest of a text as 64 hexadecimal digits; null stays null.  ``key`` has up to 64 bytes."""
    def sha(mask: int, text: Column) -> Column:
        pad = bytes(b ^ mask for b in key.ljust(64, b"\0"))
        return F.sha2(F.concat(F.lit(bytearray(pad)), text), 256)

    return sha(0x5C, F.unhex(sha(0x36, value.cast("binary"))))


def without_ids(text: Column, key: bytes) -> Column:
    """``text`` with each account id in it replaced by its stand-in."""
    found = F.regexp_extract_all(text, F.lit(f"({ACCOUNT_ID})"))
    between = F.split(text, ACCOUNT_ID, -1)
    pieces = F.zip_with(between, F.transform(found, lambda i: stand_in(i, key)),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(ACCOUNT_ID), F.array_join(pieces, "")).otherwise(text)


def release_key(spark: SparkSession, ws: Workspace) -> bytes:
    """The workspace's secret key, made on first use and kept apart from all tables."""
    path = f"{ws.root}/secrets/release_key"
    fs.write_text_once(spark, path, secrets.token_hex(32))
    return bytes.fromhex(fs.read_text(spark, path))


def deidentified_release(spark: SparkSession, source_dir: str, workspace: Workspace | None = None,
                         key: bytes | None = None) -> DataFrame:
    """Cleaned transactions with stand-ins for account ids, also inside descriptions.

    Stores them, and cleaned accounts with the same stand-ins beside them.
    """
    ws = workspace or Workspace.for_source(spark, source_dir)
    key = key or release_key(spark, ws)
    account = stand_in(F.col("account_id"), key).alias("account_ref")
    accounts = cleaned(spark, source_dir, "accounts")
    write_table(accounts.select(account, stand_in(F.col("customer_id"), key).alias("customer_ref"),
                                *[c for c in accounts.columns if c not in ("account_id", "customer_id")]),
                ws.gold("released_accounts"))
    path = ws.gold("released_transactions")
    write_table(cleaned(spark, source_dir, "transactions")
                .select(account, "transaction_date", "amount", without_ids(F.col("type"), key).alias("type"),
                        without_ids(F.col("description"), key).alias("description")), path)
    return read_table(spark, path)
