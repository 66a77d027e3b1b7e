from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelhouse.operators import skew
from reelhouse.plans.csv_load import load_csv
from reelhouse.schemas import RESPONSES
from reelhouse.session import build_session, with_settings
from reelhouse.sources.dataset import Dataset
from reelhouse.sources.store import Snapshot, Store
from tests import example
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import NO_BROADCAST, create_table_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Some tests read row counts from stage metrics, so stages must not be evicted from the status store.
        "spark.ui.retainedStages": "1000000",
    }
    # Allow two attempts per task so that tests can exercise task failures and retries.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Dataset:
    """Return a representative dataset that is large enough to train and test models."""
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        spark,
        str(
            write_dataset(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
            )
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, str(write_dataset(tmp_path_factory.mktemp("empty"), {})))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table query plans by disabling automatic broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 1)
    with with_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def example_files(tmp_path_factory) -> tuple[str, str]:
    """Write the example movies and ratings CSV files and return their paths."""
    folder = tmp_path_factory.mktemp("example")
    (folder / "movies.csv").write_text(example.MOVIES_CSV)
    (folder / "ratings.csv").write_text(example.RATINGS_CSV)
    return str(folder / "movies.csv"), str(folder / "ratings.csv")


@pytest.fixture(scope="session")
def loaded_example(spark, example_files, tmp_path_factory) -> Snapshot:
    responses = create_table_df(spark, RESPONSES, example.RESPONSES)
    return load_csv(
        spark, *example_files, str(tmp_path_factory.mktemp("loaded")), responses
    )
