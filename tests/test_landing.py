"""Tests for reading and validating CSV files on disk. All corrupt files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import (
    HEADER,
    make_df,
    make_csv_record,
    collect_sorted_rows,
    write_file,
)
from tests.comparison import get_physical_plan
from tripyard import LandingFolder, schemas
from tripyard.sources import archive, csv_records, landing
from tripyard.sources.filesystem import FileSystem
from tripyard.sources.text_files import TextFiles

FIELDS = HEADER.split(",")


def read_inspected_records(spark, folder):
    locations = [f"file:{path}" for path in folder.rglob("*.csv")]
    return LandingFolder(spark, folder).inspect(locations).records()


def make_random_csv(seed: int, wraps: bool) -> str:
    """Generate CSV with shuffled columns, quoting, blank lines, stray quotes and ragged rows."""
    rng = random.Random(seed)
    header = rng.sample([*FIELDS, "note"], 6)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "é",
        '""',
        '",',
        *(["\n", "\n\n", "\r\n"] if wraps else []),
    ]
    buffer = io.StringIO()
    newline = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerows([header, *[["POINT (1 2)"] * 6] * 3])
    for _ in range(150):
        field_count = rng.choice([2, 6, 6, 6, 8])
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(field_count)
        )
        buffer.write(
            rng.choice(
                ["", "", "", newline, f'5" nail,x{newline}', ",".join(header) + newline]
            )
        )
    return buffer.getvalue()


@pytest.fixture
def random_files(tmp_path, configure):
    """Write files that span many small splits and return their records as parsed by ``csv``."""
    configure("spark.sql.files.maxPartitionBytes", 1500)
    configure("spark.sql.files.openCostInBytes", 0)
    expected = []
    for seed in range(4):
        text = make_random_csv(seed, wraps=seed % 2 == 0)
        (tmp_path / f"{seed}.csv").write_bytes(text.encode())
        for record_no, row in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), start=1
        ):
            expected.append(
                (f"{seed}.csv", record_no, *(row[name] or None for name in FIELDS))
            )
    return expected


def test_split_files_match_python_csv_reader(spark, tmp_path, random_files):
    assert collect_sorted_rows(LandingFolder(spark, tmp_path).read()) == random_files


def test_inspected_records_match_python_csv_reader(
    spark, tmp_path, random_files, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = collect_sorted_rows(
        read_inspected_records(spark, tmp_path),
        "right(location, 5)",
        "record_no",
        *FIELDS,
    )
    assert actual == random_files


def test_split_offsets_are_stable_across_session_config_changes(
    spark, tmp_path, configure
):
    write_file(tmp_path / "a.csv", *["123456789"] * 30)
    configure("spark.sql.files.maxPartitionBytes", 100)
    lines_df = TextFiles(spark, {f"file:{tmp_path}/a.csv": 300}).lines()
    configure("spark.sql.files.maxPartitionBytes", 70)
    assert collect_sorted_rows(lines_df.select("block").distinct()) == [
        (0,),
        (100,),
        (200,),
    ]
    assert lines_df.sparkSession is spark


def test_large_file_among_small_files_is_partitioned_across_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    write_file(tmp_path / "large.csv", *["x" * 4095] * 1024 * num_cores)
    for n in range(128 * num_cores):
        write_file(tmp_path / f"{n}.csv", "x")
    sizes = {f"file:{path}": path.stat().st_size for path in tmp_path.iterdir()}
    lines_df = (
        TextFiles(spark, sizes)
        .lines()
        .selectExpr("spark_partition_id() AS task", "text")
    )
    assert lines_df.where("text != 'x'").select("task").distinct().count() >= num_cores


def test_local_file_size_does_not_call_jvm(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "a 10:00 %41 é.csv", "123")
    fs = FileSystem(spark, str(tmp_path))
    monkeypatch.delattr(fs, "_system")
    assert fs.file_size(f"file:{tmp_path}/a 10:00 %41 é.csv") == 4
    assert fs.file_size(f"file:{tmp_path}/absent.csv") is None
    assert fs.file_size(f"file:{tmp_path}") is None


def test_records_can_be_keyed_by_file_number(spark, tmp_path):
    write_file(tmp_path / "a", HEADER, make_csv_record(), make_csv_record('""'))
    write_file(
        tmp_path / "b",
        HEADER,
        make_csv_record('"Birch, ""Upper"""'),
        make_csv_record(""),
    )
    locations = [f"file:{tmp_path}/{name}" for name in ("a", "b", "absent")]
    inspection = LandingFolder(spark, tmp_path).inspect(locations)
    records_df = inspection.records(file_key="file_no").join(
        inspection.file_numbers(), "file_no"
    )
    assert collect_sorted_rows(
        records_df, "right(location, 1)", "record_no", "region"
    ) == [
        ("a", 1, "Alder"),
        ("a", 2, None),
        ("b", 1, 'Birch, "Upper"'),
        ("b", 2, None),
    ]


def test_multiline_field_can_span_multiple_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    long_name = "line\n" * 150
    write_file(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record(f'"{long_name}"'),
        make_csv_record("Birch"),
    )
    records_df = LandingFolder(spark, tmp_path).read()
    assert collect_sorted_rows(records_df, "record_no", "region") == [
        (1, long_name),
        (2, "Birch"),
    ]


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_unclosed_quote_does_not_merge_records(spark, tmp_path, configure, block_bytes):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    trailing_lines = [make_csv_record("Birch"), ""] * 20
    write_file(
        tmp_path / "a.csv",
        HEADER,
        make_csv_record('"two\nlines"'),
        make_csv_record() + ',"cut',
        *trailing_lines,
    )
    actual = collect_sorted_rows(
        LandingFolder(spark, tmp_path).read(), "record_no", "region"
    )
    assert actual == list(enumerate(["two\nlines", "Alder", *["Birch"] * 20], start=1))


def test_oversized_record_reports_its_file_as_unreadable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    write_file(
        tmp_path / "long.csv",
        HEADER,
        *[make_csv_record()] * 5,
        make_csv_record('"' + "line\n" * 200 + '"'),
    )
    write_file(tmp_path / "short.csv", HEADER, make_csv_record())
    with pytest.raises(landing.UnreadableFilesError, match="long.csv"):
        LandingFolder(spark, tmp_path).read()
    records_df = LandingFolder(spark, tmp_path).read(skip_unreadable=True)
    assert collect_sorted_rows(records_df, "file_path") == [("short.csv",)]


def test_reads_special_file_names_and_skips_corrupt_files(spark, tmp_path):
    names = [
        ".d.csv",
        "_in/x.csv",
        "_u é.csv",
        "a:b/[c].csv",
        "ok.csv",
        "trips 10:00.csv",
    ]
    for name in names:
        write_file(tmp_path / name, HEADER, make_csv_record())
    compressed = gzip.compress(f"{HEADER}\n{make_csv_record()}".encode())
    (tmp_path / "_whole.csv.gz").write_bytes(compressed)
    corrupt_files = {
        "cut.csv.gz": compressed[:40],
        "_cut.csv.gz": compressed[:50],
        "plain.csv.gz": b"no archive",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    folder = LandingFolder(spark, tmp_path)
    readable_files = sorted([*names, "_whole.csv.gz"])
    errors_by_file = dict(
        collect_sorted_rows(folder.validate(), "file_path", "problem")
    )
    assert errors_by_file == dict.fromkeys(readable_files) | dict.fromkeys(
        corrupt_files, "unreadable"
    )
    records_df = folder.read(skip_unreadable=True)
    assert collect_sorted_rows(records_df, "file_path", "region") == [
        (name, "Alder") for name in readable_files
    ]


def test_validation_reads_only_required_prefix_of_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LARGE_FILE_BYTES", 1_000)
    leading_lines = [
        HEADER,
        make_csv_record('"two\nlines"'),
        make_csv_record(),
        make_csv_record(origin="nowhere"),
    ]
    compressed = gzip.compress(
        "\n".join(leading_lines + [make_csv_record()] * 100_000).encode()
    )
    (tmp_path / "damaged at its end.csv.gz").write_bytes(compressed[:-100])
    write_file(tmp_path / "large.csv", HEADER, *[make_csv_record()] * 100)
    write_file(
        tmp_path / "slow start.csv",
        HEADER,
        make_csv_record('"' + "line\n" * 300 + '"'),
        "short",
    )
    actual = collect_sorted_rows(
        LandingFolder(spark, tmp_path).validate(), "problem", "bad_row"
    )
    assert actual == [(None, None), ("bad_point", 3), ("bad_point", 4)]


def test_duplicate_column_name_resolves_to_last_occurrence(spark, tmp_path):
    write_file(
        tmp_path / "day=1" / "a b+%41 [é].csv",
        f"{HEADER},region",
        make_csv_record() + ",Birch",
    )
    write_file(tmp_path / "other.csv", "region,datetime", "Alder,2024-01-01")
    records_df = LandingFolder(spark, tmp_path).read()
    assert collect_sorted_rows(records_df, "file_path", "region") == [
        ("day=1/a b+%41 [é].csv", "Birch")
    ]


def test_validation_checks_header_and_first_three_records(spark, tmp_path):
    good = make_csv_record()
    bad = make_csv_record(destination="POINT EMPTY")
    multiline = make_csv_record('"two\n\nlines"')
    all_columns = "datasource,datetime,destination_coord,origin_coord,region"
    cases = {
        "fine": (
            [HEADER, good, make_csv_record(origin=" POINT (1.2.3 4)")],
            None,
            None,
            None,
        ),
        "header_only": (
            [",".join(f'"{name}"' for name in reversed(FIELDS))],
            None,
            None,
            None,
        ),
        "bad_fourth": ([HEADER, good, good, good, bad], None, None, None),
        "bad_third": ([HEADER, good, *[""] * 6, good, bad], "bad_point", None, 4),
        "short_first": ([HEADER, "Alder,POINT (1 2)", bad], "bad_point", None, 2),
        "header_twice": ([HEADER, good, HEADER], "bad_point", None, 3),
        "wrapped_fine": ([HEADER, multiline, multiline, good, bad], None, None, None),
        "wrapped_bad": ([HEADER, multiline, "", multiline, bad], "bad_point", None, 4),
        "miscased": (
            ["R" + HEADER[1:] + " ", bad],
            "missing_columns",
            "datasource,region",
            None,
        ),
        "blank_first": (["", HEADER, good], "missing_columns", all_columns, None),
        "blank_wrapped": (
            ["", HEADER, multiline],
            "missing_columns",
            all_columns,
            None,
        ),
        "no_bytes": ([], "missing_columns", all_columns, None),
    }
    for name, (lines, *_) in cases.items():
        write_file(tmp_path / name, *lines)
    requests_df = make_df(
        spark, [("absent",), ("absent",), ("no_bytes",), ("fine",)], "file_path string"
    )
    expected = [(name, *result) for name, (_, *result) in cases.items()]
    assert collect_sorted_rows(
        LandingFolder(spark, tmp_path).validate(requests_df)
    ) == sorted([("absent", "file_not_found", None, None), *expected])


@pytest.mark.parametrize(
    "restore", [archive.restore_on_mount, archive.restore_by_renaming]
)
def test_archived_lines_are_restored_byte_for_byte(spark, tmp_path, restore):
    files = {
        "a/b c.csv": [f"línea {n}" for n in range(40)] + ['"x\ny"', ""],
        "blank.csv": [""],
    }
    lines = [
        (path, n * 1000, text) for path in files for n, text in enumerate(files[path])
    ]
    restore(make_df(spark, reversed(lines), schemas.LANDING_LINES), str(tmp_path))
    for path, texts in files.items():
        assert (tmp_path / path).read_bytes().decode() == "".join(
            f"{text}\n" for text in texts
        )


def test_restore_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(spark, [("../outside.csv", 1, "x")], schemas.LANDING_LINES)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="leaves the landing folder"
    ):
        archive.restore_files(lines_df, tmp_path / "landing")
    assert not (tmp_path / "outside.csv").exists()


def test_restore_does_not_overwrite_existing_files(spark, tmp_path):
    write_file(tmp_path / "a.csv", "kept")
    with pytest.raises(FileExistsError):
        archive.restore_files(
            make_df(spark, [("a.csv", 1, "x")], schemas.LANDING_LINES), tmp_path
        )


def test_reads_files_without_shuffle_sort_or_directory_listing(
    spark, tmp_path, monkeypatch
):
    multiline = make_csv_record('"two\nlines"')
    write_file(
        tmp_path / "a.csv",
        "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
        make_csv_record(),
        multiline,
    )
    (tmp_path / "unwanted.csv.gz").write_bytes(b"not an archive")
    monkeypatch.delattr(FileSystem, "files_below")
    plans = []
    original_materialize = csv_records.materialize
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    records_df = read_inspected_records(spark, tmp_path)
    assert collect_sorted_rows(records_df, "record_no", "region") == [
        (1, "Alder"),
        (2, "two\nlines"),
    ]
    assert not any("unwanted" in path for path in records_df.inputFiles())
    scans = [
        plan for plan in (*plans, get_physical_plan(records_df)) if "Scan text" in plan
    ]
    assert len(scans) == 2 and not any(
        "hashpartitioning" in p or "Sort" in p for p in scans
    )
