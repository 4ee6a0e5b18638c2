"""Test the CLI end to end, from file ingestion to reporting."""

import json

from tests.builders import (
    HEADER,
    make_csv_record,
    trip,
    make_trips_df,
    make_updates_df,
    write_file,
)
from tripyard.cli import main


def test_ingest_and_report_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main(["--warehouse", str(tmp_path / "w"), *map(str, args)], spark) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    write_file(
        tmp_path / "in" / "a.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(origin="POINT (-3 -4)"),
    )
    assert run_cli("validate", "--landing", tmp_path / "in")[0]["problem"] is None
    (load_result,) = run_cli("ingest", "--landing", tmp_path / "in", "./a.csv")
    assert (load_result["status"], load_result["rows_loaded"]) == ("completed", 2)
    assert run_cli("status", load_result["ingestion_id"])[0]["file_path"] == "a.csv"
    assert run_cli("follow", load_result["ingestion_id"])[-1]["status"] == "completed"
    assert run_cli("box-average", -5, -5, 0, 0) == [{"weekly_average": 1.0}]
    assert run_cli("region-average", "Alder") == [
        {"region": "Alder", "weekly_average": 2.0}
    ]
    assert run_cli("regions", "app_a") == [{"region": "Alder"}]
    assert run_cli("latest-datasource")[0]["latest_trip"] == "2024-01-01T06:00:00+00:00"
    assert run_cli("roll-back") == []
    assert all("/open_events/" in row["unused_folder"] for row in run_cli("compact"))
    assert run_cli("--output", tmp_path / "out", "sql", "SELECT * FROM staged") == []
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_export_is_imported_only_once_and_can_be_corrected(spark, tmp_path, capsys):
    def run_cli(*args):
        return main(["--warehouse", str(tmp_path / "w"), *map(str, args)], spark)

    make_trips_df(spark, trip(1), trip(2)).write.parquet(str(tmp_path / "export"))
    correction = trip(2, region="Birch", loaded="2025-01-01", update_id=1)
    make_updates_df(spark, correction).write.parquet(str(tmp_path / "fixes"))
    assert run_cli("import-trips", tmp_path / "export") == 0
    assert run_cli("import-trips", tmp_path / "export") == 1
    assert run_cli("correct", tmp_path / "fixes") == 0
    assert run_cli("region-average", "Alder") == 0
    assert json.loads(capsys.readouterr().out)["weekly_average"] == 1.0


def test_failures_print_error_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    def run_cli_expecting_error(*args):
        assert main(["--warehouse", str(tmp_path / "w"), *map(str, args)], spark) == 1
        return capsys.readouterr().err

    assert "no warehouse at" in run_cli_expecting_error("region-average", "Alder")
    assert "failed loads: 1" in run_cli_expecting_error(
        "ingest", "--landing", tmp_path / "in", "absent.csv"
    )
    assert "no such load: nobody" in run_cli_expecting_error("status", "nobody")
    assert "nothing" in run_cli_expecting_error("sql", "SELECT * FROM nothing")
