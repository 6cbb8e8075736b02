"""Column expressions shared by the jobs (no Python UDFs: all run inside codegen)."""

from costsieve.functions.scalars import (
    HOURS_PER_MONTH,
    DAYS_PER_MONTH,
    age_days,
    fmt_double,
    lower_id,
    money_round,
    parse_any_usage_date,
    parse_usage_date,
    region_key,
    strip_prefix,
    timestamp_lit,
    whole_number,
)
