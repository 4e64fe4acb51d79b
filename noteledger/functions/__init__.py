"""Column expressions shared by the plans (all built-in Spark functions)."""

from noteledger.functions.expressions import (
    decode_status,
    first_non_null,
    fold_text,
    replace_sentinel,
    ts_lit,
    yes_no,
)
from noteledger.functions.clock import RunClock

__all__ = [
    "RunClock",
    "decode_status",
    "first_non_null",
    "fold_text",
    "replace_sentinel",
    "ts_lit",
    "yes_no",
]
