"""Column expressions shared by the jobs."""

from plateflow.functions.expressions import (
    amount_pct,
    clean_text,
    day_of,
    exact_mean_money,
    month_label,
    parse_amount,
    parse_flag,
    pct,
    round_money,
    step_position,
    tier,
)

__all__ = [
    "amount_pct",
    "clean_text",
    "day_of",
    "exact_mean_money",
    "month_label",
    "parse_amount",
    "parse_flag",
    "pct",
    "round_money",
    "step_position",
    "tier",
]
