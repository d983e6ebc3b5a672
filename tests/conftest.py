import os
from pathlib import Path

import pytest

from podiumcast import sizing
from podiumcast.operators import joins
from podiumcast.session import build_session
from tests.helpers import input_rows, write_tables
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _sample_tables("sf0.1")


@pytest.fixture(scope="session")
def dirty(small, tmp_path_factory) -> str:
    """Write the small dataset with handwritten edge-case rows appended and return its path."""
    tables = {
        name: input_rows(small, name) + rows for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("dirty"), **tables)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths on small inputs: disable broadcasts and salt hot keys."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
