"""Column expressions shared by the operators: keys, rounding, statistics, text rules."""

from chartframe.functions.keys import bucket_end, dim_key, time_bucket
from chartframe.functions.numeric import (
    finite_or_null,
    is_finite,
    pearson,
    round_half_up,
    stable_round,
    zero_normalized,
)
from chartframe.functions.dates import iso_timestamp

__all__ = [
    "bucket_end",
    "dim_key",
    "time_bucket",
    "finite_or_null",
    "is_finite",
    "pearson",
    "round_half_up",
    "stable_round",
    "zero_normalized",
    "iso_timestamp",
]
