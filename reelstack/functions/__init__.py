"""Column expressions shared by the pipeline steps (all JVM-side, no UDFs)."""

from reelstack.functions.numbers import (
    whole_number, text_double, ratio_rounded, rounded_mean, exact_mean, round_to,
)
from reelstack.functions.text import split_tokens, genre_names, genre_list_tokens
from reelstack.functions.dates import (
    ts_literal, epoch_date, month_day_year_date, hour_boundaries, to_ntz,
)

__all__ = [
    "whole_number", "text_double", "ratio_rounded", "rounded_mean", "exact_mean", "round_to",
    "split_tokens", "genre_names", "genre_list_tokens",
    "ts_literal", "epoch_date", "month_day_year_date", "hour_boundaries", "to_ntz",
]
