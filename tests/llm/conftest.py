import pyarrow.parquet as pq
import pytest

from tests.support import collect_tuples


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads selected columns of a sample table without Spark."""

    def read_columns(table_name, *columns):
        return collect_tuples(
            pq.read_table(f"{sample_dir}/{table_name}.parquet").select(columns)
        )

    return read_columns
