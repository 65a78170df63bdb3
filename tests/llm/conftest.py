import os

import duckdb
import pytest

from landlattice.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Provide a function that runs a DuckDB query over the corpus tables and returns its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return lambda sql: connection.execute(sql).fetchall()
