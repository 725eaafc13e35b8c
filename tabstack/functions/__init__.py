from tabstack.functions.hashing import gaussian_noise, portable_hash, seeded_hash, uniform
from tabstack.functions.scalars import (
    blank_to_null,
    category_string,
    clip,
    cross_columns,
    inverse_log_target,
    is_null_token,
    log_target,
    month_start_utc,
    nan_to_null,
    parse_number,
    tidy_name,
    usable_salary,
)

__all__ = [
    "gaussian_noise",
    "portable_hash",
    "seeded_hash",
    "uniform",
    "blank_to_null",
    "category_string",
    "clip",
    "cross_columns",
    "inverse_log_target",
    "is_null_token",
    "log_target",
    "month_start_utc",
    "nan_to_null",
    "parse_number",
    "tidy_name",
    "usable_salary",
]
