"""Check that each job expressible in plain SQL returns the same schema and rows as its reference query."""

import pytest

from landlattice.plans.sql import floods as flood_sql
from landlattice.plans.sql import imagery as imagery_sql
from landlattice.plans.sql import vectors as vector_sql
from tests.compare import assert_same_rows, run_sql

_STATEMENTS = {
    name.lower(): sql
    for module in (flood_sql, imagery_sql, vector_sql)
    for name, sql in vars(module).items()
    if isinstance(sql, str) and not name.startswith("_")
}


@pytest.fixture(scope="module")
def results(run_jobs, selected_jobs, data_dir):
    return run_jobs(selected_jobs, data_dir)


@pytest.mark.parametrize("name", _STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, _STATEMENTS[name])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
