from tabstack.sources.tables import (
    FIT_ROUNDS_SCHEMA,
    FOLD_PREDICTIONS_SCHEMA,
    LIVING_COSTS_SCHEMA,
    OOF_PREDICTIONS_SCHEMA,
    SALARY_OBS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    INDICATOR_COLUMNS,
    read_table,
    table_path,
)

__all__ = [
    "FIT_ROUNDS_SCHEMA",
    "FOLD_PREDICTIONS_SCHEMA",
    "LIVING_COSTS_SCHEMA",
    "OOF_PREDICTIONS_SCHEMA",
    "SALARY_OBS_SCHEMA",
    "SCORE_REQUESTS_SCHEMA",
    "INDICATOR_COLUMNS",
    "read_table",
    "table_path",
]
