"""Test analyses against their Python and SQL references on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.definitions import DEFINITIONS, Data
from tests.support import (
    ANALYSES,
    LARGE_DATA_SETTINGS,
    STATEMENTS,
    assert_same_table,
    query_duckdb,
    settings,
)

SESSION_SETTINGS = {
    "sample": {"spark.sql.ansi.enabled": False},
    "awkward": LARGE_DATA_SETTINGS,
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_analysis(collection, name):
        session = spark.newSession()
        with settings(session, SESSION_SETTINGS[collection]):
            return ANALYSES[name](session, folders[collection]).toArrow()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    cases = [
        (test.callspec.params["collection"], test.callspec.params["name"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_analysis, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def in_memory(folders):
    return {collection: Data(data_dir) for collection, data_dir in folders.items()}


def test_every_sql_reference_has_python_reference():
    assert STATEMENTS.keys() <= DEFINITIONS.keys() <= ANALYSES.keys()


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("collection", ["sample", "awkward"])
def test_result_matches_python_reference(results, in_memory, collection, name):
    columns, reference_fn = DEFINITIONS[name]
    rows = [
        dict(zip(columns, row, strict=True))
        for row in reference_fn(in_memory[collection])
    ]
    assert_same_table(results[collection, name].result(), pa.Table.from_pylist(rows))


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("collection", SESSION_SETTINGS)
def test_result_matches_sql_reference(results, folders, collection, name):
    result = results[collection, name].result()
    assert_same_table(result, query_duckdb(folders[collection], STATEMENTS[name]))
    assert result.num_rows or collection == "empty"


@pytest.mark.parametrize("name", [name for name in ANALYSES if name not in STATEMENTS])
@pytest.mark.parametrize("collection", ["empty"])
def test_empty_input_returns_no_rows(results, collection, name):
    assert results[collection, name].result().num_rows == 0
