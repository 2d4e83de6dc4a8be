"""Column expressions: strict date parsing and text normalisation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from ledgerline.functions.dates import format_shape, strict_date, strict_timestamp
from ledgerline.functions.text import email_key, normalised_label, phone_key

__all__ = [
    "email_key",
    "format_shape",
    "normalised_label",
    "phone_key",
    "strict_date",
    "strict_timestamp",
]
