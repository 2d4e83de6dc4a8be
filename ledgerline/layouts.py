"""Declared layouts of the raw banking extracts.

Two exports of the same five entities exist.  The *detailed* layout keeps
dates as text that the cleaning job parses; the *basic* layout is typed by
the reader.  Both bind CSV columns by position, so column order matters:
accounts carry ``balance`` third in one layout and fourth in the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ENTITIES = ("accounts", "customers", "loan_payments", "loans", "transactions")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, I, TS, DT = StringType(), DoubleType(), IntegerType(), TimestampType(), DateType()


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is read and cleaned.

    required: columns that must be present (not null, not NaN) to keep a row.
    dates / timestamps: text columns parsed strictly with the given pattern;
        a text that does not parse becomes null and the row is kept.
    unique_key: optional rule, keep one row per key.
    not_null_after_parse: optional rule, drop rows whose parsed column is null.
    checks: optional rule, SQL predicates every kept row must satisfy.
    """

    entity: str
    layout: str
    raw_table: str
    schema: StructType
    required: tuple[str, ...]
    dates: dict[str, str] = field(default_factory=dict)
    timestamps: dict[str, str] = field(default_factory=dict)
    unique_key: tuple[str, ...] | None = None
    not_null_after_parse: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def curated_schema(self) -> StructType:
        """Schema after cleaning: parsed columns change type, order is kept."""
        out = []
        for f in self.schema.fields:
            if f.name in self.dates:
                out.append(StructField(f.name, DT, True))
            elif f.name in self.timestamps:
                out.append(StructField(f.name, TS, True))
            else:
                out.append(f)
        return StructType(out)


DETAILED: dict[str, TableSpec] = {
    "accounts": TableSpec(
        "accounts", "detailed", "bank_accounts",
        _schema(("account_id", S), ("customer_id", S), ("balance", D),
                ("account_type", S), ("opened_date", S)),
        required=("account_id", "customer_id", "balance"),
        dates={"opened_date": DATE_FORMAT},
    ),
    "customers": TableSpec(
        "customers", "detailed", "bank_customers",
        _schema(("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
                ("phone", S), ("address", S), ("dob", S)),
        required=("customer_id", "email"),
        dates={"dob": DATE_FORMAT},
    ),
    "loan_payments": TableSpec(
        "loan_payments", "detailed", "loan_payments",
        _schema(("payment_id", S), ("loan_id", S), ("payment_date", S), ("amount", D),
                ("status", S)),
        required=("payment_id", "loan_id", "amount"),
        dates={"payment_date": DATE_FORMAT},
    ),
    "loans": TableSpec(
        "loans", "detailed", "bank_loans",
        _schema(("loan_id", S), ("customer_id", S), ("loan_type", S), ("amount", D),
                ("interest_rate", D), ("start_date", S), ("end_date", S), ("status", S)),
        required=("loan_id", "customer_id", "amount"),
        dates={"start_date": DATE_FORMAT, "end_date": DATE_FORMAT},
    ),
    "transactions": TableSpec(
        "transactions", "detailed", "bank_transactions",
        _schema(("transaction_id", S), ("account_id", S), ("transaction_date", S),
                ("amount", D), ("type", S), ("description", S)),
        required=("transaction_id", "account_id", "amount"),
        timestamps={"transaction_date": TIMESTAMP_FORMAT},
    ),
}

BASIC: dict[str, TableSpec] = {
    "accounts": TableSpec(
        "accounts", "basic", "basic_accounts",
        _schema(("account_id", S), ("customer_id", S), ("account_type", S), ("balance", D)),
        required=("account_id",),
    ),
    "customers": TableSpec(
        "customers", "basic", "basic_customers",
        _schema(("customer_id", S), ("first_name", S), ("last_name", S), ("address", S),
                ("city", S), ("state", S), ("zip", S)),
        required=("customer_id",),
    ),
    "loan_payments": TableSpec(
        "loan_payments", "basic", "basic_loan_payments",
        _schema(("payment_id", S), ("loan_id", S), ("payment_date", TS),
                ("payment_amount", D)),
        required=("payment_id",),
    ),
    "loans": TableSpec(
        "loans", "basic", "basic_loans",
        _schema(("loan_id", S), ("customer_id", S), ("loan_amount", D),
                ("interest_rate", D), ("loan_term", I)),
        required=("loan_id",),
    ),
    "transactions": TableSpec(
        "transactions", "basic", "basic_transactions",
        _schema(("transaction_id", S), ("account_id", S), ("transaction_date", TS),
                ("transaction_amount", D), ("transaction_type", S)),
        required=("transaction_id",),
    ),
}

LAYOUTS: dict[str, dict[str, TableSpec]] = {"detailed": DETAILED, "basic": BASIC}

# The stored customer balance table: one row per customer account, matched on
# customer_id by the daily merge.
BALANCE_TABLE_SCHEMA = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("account_id", S),
    ("balance", D), ("account_type", S), ("opened_date", DT), ("email", S),
    ("phone", S), ("address", S), ("dob", DT), ("total_account_balance", D),
)
BALANCE_COLUMNS = tuple(f.name for f in BALANCE_TABLE_SCHEMA.fields)
STAGED_AT = "staged_at"


def spec(entity: str, layout: str = "detailed") -> TableSpec:
    try:
        return LAYOUTS[layout][entity]
    except KeyError as exc:
        raise ValueError(f"unknown table {entity!r} in layout {layout!r}") from exc
