"""Embedding jobs: scaler against SQL; components and clusters against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from tabstack.plans import embedding as jobs
from tests.conftest import assert_same_rows, duck


def test_scaler_matches_sql(spark, sf001):
    assert_same_rows(jobs.indicator_scaler(spark, sf001), duck(sf001), jobs.INDICATOR_SCALER_SQL)
