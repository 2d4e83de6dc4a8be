"""Balance records of customers as keyed streaming state.

Each customer's state holds how many rows the balance table had for them at first and every row
staged since.  When staged rows of a customer arrive, in any order, their records after each
batch follow from that state alone; no other customer's rows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerline.layouts import BALANCE_COLUMNS, BALANCE_TABLE_SCHEMA, STAGED_AT

KEY = "customer_id"
# Rows without a customer stand alone; they are dealt to so many groups.
LOOSE_GROUPS = 1024
BATCH = StructField("batch", LongType())                     # a batch's stamp in microseconds
RECORDS = StructType([*BALANCE_TABLE_SCHEMA, BATCH, StructField("copies", LongType()),
                      StructField("fails", BooleanType())])


def records_after(held: int, staged: list[tuple]) -> Iterator[tuple]:
    """A customer's rows after each batch: the values, the batch, copies, and whether it fails.

    ``held`` is the number of rows that the table has before any batch; ``staged`` are the
    customer's staged rows, each ending in its batch.  A new customer gets every row of their
    first batch.  A batch with several rows for a customer whom the table holds fails.
    """
    for batch, rows in groupby(sorted(staged, key=lambda r: r[-1]), key=lambda r: r[-1]):
        rows = list(rows)
        if held and len(rows) > 1:
            yield (*rows[0], 0, True)
            return
        for row in rows:
            yield (*row, held or 1, False)
        held = held or len(rows)


class CustomerRecords(StatefulProcessor):
    """Emits all records of every customer with new staged rows (see :func:`records_after`)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("held", "n long")
        self.staged = handle.getListState("staged", StructType([*BALANCE_TABLE_SCHEMA, BATCH]))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.held.update((initialState["n"],))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [tuple(r[f] for f in [*BALANCE_COLUMNS, "batch"]) for r in rows]
        if key[0] is None:
            found = ((*row, 1, False) for row in new)
        else:
            earlier = [tuple(r) for r in self.staged.get()] if self.staged.exists() else []
            self.staged.appendList(new)
            found = records_after(self.held.get()[0] if self.held.exists() else 0, earlier + new)
        for row in found:
            yield Row(*RECORDS.names)(*row)

    def close(self) -> None:
        pass


def _grouped(rows: DataFrame):
    loose = F.pmod(F.xxhash64(*rows.columns), F.lit(LOOSE_GROUPS))
    return (rows.withColumn("part", F.when(F.col(KEY).isNull(), loose).otherwise(0).cast("int"))
            .groupBy(KEY, "part"))


def customer_records(staging: DataFrame, first_load: DataFrame) -> DataFrame:
    """Records of the customers with new rows in the stream ``staging``, on top of ``first_load``.

    The state needs the RocksDB state store.
    """
    counts = first_load.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    rows = staging.select(*BALANCE_COLUMNS, F.unix_micros(STAGED_AT).alias("batch"))
    return _grouped(rows).transformWithState(
        CustomerRecords(), RECORDS, "Append", "None", initialState=_grouped(counts))


def apply_records(table: DataFrame, records: DataFrame, before: int | None) -> DataFrame:
    """``table`` with the newest of ``records`` from batches stamped earlier than ``before``.

    They replace their customers' rows.  Rows without a customer are added.
    """
    if before is not None:
        records = records.filter(F.col("batch") < before)
    keyed = records.filter(F.col(KEY).isNotNull())
    newest = keyed.groupBy(KEY).agg(F.max("batch").alias("batch"))
    rows = (keyed.join(newest, [KEY, "batch"]).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*BALANCE_COLUMNS))
    return (table.join(newest, KEY, "left_anti").unionByName(rows)
            .unionByName(records.filter(F.col(KEY).isNull()).select(*BALANCE_COLUMNS)))
