"""Fixtures shared by all tests."""

import os

import pytest

from barmill import schema
from barmill.cli import named_queries
from barmill.session import start_session
from tests.builders import rows, write_parquet
from tests.odd_tables import write_edge_case_tables

OTHER_TABLES = {
    "lake_files": schema.LAKE_FILES_SCHEMA,
    "load_ledger": schema.LEDGER_SCHEMA,
    "backfill_manifests": schema.MANIFEST_FILES_SCHEMA,
    "landing_files": schema.LANDING_FILES_SCHEMA,
    "landing_lines": schema.LANDING_LINES_SCHEMA,
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone far from UTC, with DST, to expose time-zone-dependent results."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains about 40,000 realistic bars."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small edge-case data directory with nulls, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a named query on inline data and returns sorted rows, optionally selecting columns."""

    def run_query(
        query: str, bars: list[dict], *columns: str, **tables: list[tuple]
    ) -> list[tuple]:
        write_parquet(tmp_path / "lake_bars.parquet", bars)
        for name, records in tables.items():
            table_schema = OTHER_TABLES[name]
            write_parquet(
                tmp_path / f"{name}.parquet",
                [dict(zip(table_schema.names, row)) for row in records],
                table_schema,
            )
        result = rows(named_queries()[query](spark, str(tmp_path)), *columns)
        return [
            tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in result
        ]

    return run_query
