"""End-to-end CLI tests, from landing files to reports."""

import time

import pytest

from barmill.cli import main, named_queries
from barmill.plans.warehouse import Warehouse
from barmill.schema import BAR_SCHEMA
from barmill.streaming.ingest import CsvIngestJob
from tests.builders import (
    EXAMPLE_FACT,
    EXAMPLE_LINES,
    bar,
    rows,
    write_csv,
    write_manifest,
    write_parquet,
    write_example_landing,
)


@pytest.fixture
def barmill(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that uses a temporary data directory, checks the exit code, and returns the output."""
    monkeypatch.setattr("barmill.cli.start_session", lambda _master: spark)

    def run(*arguments: str, exit_code: int = 0) -> str:
        assert main([*arguments, "--data", f"{tmp_path}/data"]) == exit_code
        return "".join(capsys.readouterr())

    return run


def test_pipeline_runs_end_to_end(spark, tmp_path, barmill):
    assert "Accepted 12 bars from 4 files" in barmill(
        "convert", "--landing", write_example_landing(tmp_path / "in")
    )
    assert "2022-02-28 loaded 5" in barmill(
        "load", "--date", "2022-02-28", "--file", "None", "--no-build"
    )
    assert "2022-03-03 no_files 0" in barmill(
        "load", "--file", write_manifest(tmp_path / "march.json", "2022-03")
    )
    assert rows(Warehouse(spark, f"{tmp_path}/data").fact.read()) == EXAMPLE_FACT

    status_output = barmill("status")
    assert "raw_rows=12 staging_rows=11 fact_rows=6 fact_volume=260" in status_output
    assert "|2022-02-28|5|4|0|1|1|65|" in status_output.replace(" ", "")
    assert "unique_securities" in barmill("dashboard", "--month", "2022-02")
    assert "|260 " in barmill("sql", "SELECT sum(traded_volume) FROM daily_fact")
    assert "|inserted    |4 " in barmill("correct", "--date", "2022-02-28")
    assert "broken_rules" in barmill("validate")
    assert "|121.0 " in barmill("query", "daily_ohlcv")
    barmill("stream", "price_board", "--output", f"{tmp_path}/board")
    assert rows(spark.read.parquet(f"{tmp_path}/board"), "last_price") == [
        (10,),
        (41,),
        (95,),
    ]


def test_catch_up_and_streaming_ingest_process_late_arriving_file(
    spark, tmp_path, barmill
):
    landing_args = ["--landing", f"{tmp_path}/in"]
    write_csv(tmp_path / "in/2022-04-22/a.csv", EXAMPLE_LINES[:5])
    barmill("convert", *landing_args)
    barmill("load", "--no-build")
    barmill("ingest", *landing_args)

    write_csv(tmp_path / "in/2022-04-22/b.csv", EXAMPLE_LINES[5:])
    # Upload and load timestamps have one-second resolution.
    time.sleep(1)
    barmill("convert", *landing_args)
    assert "2022-04-22 skipped" in barmill("load")
    barmill("catch-up")
    assert rows(Warehouse(spark, f"{tmp_path}/data").fact.read()) == EXAMPLE_FACT
    barmill("ingest", *landing_args)
    assert CsvIngestJob(
        spark, f"{tmp_path}/data/streams", landing_args[1]
    ).result().count() == len(EXAMPLE_LINES)


def test_rollback_unblocks_build_after_failed_load(tmp_path, barmill):
    write_csv(tmp_path / "in/2022-04-22/a.csv", [EXAMPLE_LINES[0][12:]])
    write_csv(tmp_path / "in/2022-04-25/a.csv", EXAMPLE_LINES)
    assert "Accepted 1 bars" in barmill(
        "convert", "--landing", f"{tmp_path}/in", "--date", "2022-04-22"
    )
    assert "1 staged bars have no isin" in barmill("load", exit_code=1)
    assert "2022-04-22 withdrawn" in barmill("roll-back")
    barmill("build")


def test_take_over_then_skip_bad_files_retry_and_compact(tmp_path, barmill):
    write_parquet(tmp_path / "old/2022-03-01/a.parquet", [bar()], BAR_SCHEMA)
    write_csv(tmp_path / "old.csv", [], "load_date,last_modified_date")
    barmill(
        "take-over", "--source", f"{tmp_path}/old", "--ledger", f"{tmp_path}/old.csv"
    )

    objects_args = ["--objects", f"{tmp_path}/old"]
    write_parquet(tmp_path / "old/2022-04-22/a.parquet", [bar(on="04-22")], BAR_SCHEMA)
    (tmp_path / "old/2022-04-22/b.parquet").write_text("corrupted on purpose")
    assert "b.parquet" in barmill("load", *objects_args, exit_code=1)
    assert "1 objects are skipped" in barmill(
        "load", *objects_args, "--skip-bad", "--no-build"
    )
    write_parquet(tmp_path / "old/2022-04-22/b.parquet", [bar(on="04-21")], BAR_SCHEMA)
    assert "b.parquet" not in barmill("retry-skipped", *objects_args)
    assert "Compacted 1 folders" in barmill("compact")
    assert "raw_rows=3 staging_rows=3 fact_rows=3" in barmill("status")


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, barmill):
    write_csv(tmp_path / "in/2022-04-22/a.csv", ["made-up bad line"])
    assert "1 bad lines" in barmill(
        "convert", "--landing", f"{tmp_path}/in", "--strict", exit_code=1
    )
    assert "No manifest" in barmill(
        "load", "--file", f"{tmp_path}/absent.json", exit_code=1
    )
    assert "bad.json is invalid" in barmill(
        "load", "--file", write_manifest(tmp_path / "bad.json", "2022-13"), exit_code=1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["load", "--date", "20220405"],
        ["load", "--date", "2022-02-30"],
        ["dashboard", "--month", "2022-13"],
        ["query", "unknown"],
        ["query", "top_movers", "--month", "2022-03"],
    ],
)
def test_rejects_invalid_arguments_before_running(tmp_path, barmill, arguments):
    with pytest.raises(SystemExit, match="2"):
        barmill(*arguments)
    assert not (tmp_path / "data").exists()


def test_list_prints_all_queries_in_sorted_order(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        named_queries()
    )
