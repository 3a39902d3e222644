"""Every job with a reference statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from cograph.plans import queries
from cograph.plans.reference_sql import ORACLES

from .conftest import folder
from .helpers import assert_same, sql_rows

JOB = {name: getattr(queries, name) for name in ORACLES}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference(spark, name, tables):
    where = folder(tables)
    expected = sql_rows(where, ORACLES[name])
    assert_same(JOB[name](spark, where), expected, f"{name} on {tables}")
