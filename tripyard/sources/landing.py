"""Validate and read the CSV files in a landing folder, resolving columns from each file's header.

When reading multiple files, Spark's CSV reader maps columns by position, so a reordered header
would silently swap origin and destination. Files are therefore scanned as lines, which also keeps
them splittable, and fields are extracted using the column positions in each file's header.
"""

import csv
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.csv_text import parse_field_values, split_fields, unquoted
from tripyard.functions.points import looks_like_point
from tripyard.functions.text import null_if_empty
from tripyard.sources.csv_records import RecordScan
from tripyard.sources.filesystem import FileSystem
from tripyard.sources.scratch import materialize
from tripyard.sources.text_files import TextFiles, is_hidden

REQUIRED_COLUMNS = tuple(schemas.TEXT_RECORD.names)

# Number of records at the start of each file that must contain well-formed points.
SAMPLE_RECORDS = 3

# Maximum number of files a job inspects per batch. Bounds its file lists and per-file tables.
MAX_FILES_PER_BATCH = 10_000

# Above this size, a separate job first tries to validate a file from its leading lines alone.
LARGE_FILE_BYTES = 64 << 20
_SAMPLE_LINES = 16

_POSITION_COLUMNS = tuple(f"{column}_at" for column in REQUIRED_COLUMNS)
_VALIDATION_COLUMNS = (
    "problem",
    "missing_columns",
    "bad_row",
    "bad_column",
    "bad_value",
)


class UnreadableFilesError(OSError):
    """Raised when files exist but cannot be fully read, such as corrupt archives."""


@dataclass(frozen=True)
class Inspection:
    """Validation results for a set of files, with access to the records of the valid ones."""

    _files: DataFrame
    _records: RecordScan

    def verdicts(self) -> DataFrame:
        """Return each file's validation result: ``location``, ``problem`` and error details."""
        return self._files.select("location", *_VALIDATION_COLUMNS)

    def file_numbers(self) -> DataFrame:
        """Return ``location`` and its surrogate key ``file_no`` for each readable file."""
        return self._files.where("file_no IS NOT NULL").select("location", "file_no")

    def records(
        self, despite_bad_points: bool = False, file_key: str = "location"
    ) -> DataFrame:
        """Return ``file_key``, ``record_no`` and the five text fields from the valid files.

        A location is often longer than a record, so ``file_no`` is the cheaper key to store.
        """
        file_filter = (
            f"problem IS NULL OR problem = 'bad_point' AND {despite_bad_points}"
        )
        layouts = self._files.where(file_filter).select(
            "location", "file_no", *_POSITION_COLUMNS
        )
        return _extract_required_fields(
            self._records.body(layouts), file_key, "record_no"
        )


class LandingFolder:
    """A folder tree of trip files with arbitrary names.

    A file's ``location`` is its fully qualified path, including the scheme. ``file_path`` is the
    user-supplied path: relative to the folder, or absolute on the same file system.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.qualified(str(path)).rstrip("/")
        self._system_root = self._files.qualified("/")

    def locate(self, file_path: str) -> Column:
        """Resolve a column of paths to fully qualified locations, without further normalisation."""
        path = F.regexp_replace(file_path, "^file:///", "file:/")
        return (
            F.when(path.startswith(self._system_root), path)
            .when(
                path.startswith("/"),
                F.concat(F.lit(self._system_root.rstrip("/")), path),
            )
            .otherwise(F.concat_ws("", F.lit(f"{self.path}/"), path))
        )

    def file_path_of(self, location: str) -> Column:
        """Convert a location inside the landing folder to a relative path."""
        return F.substr(location, F.lit(len(self.path) + 2))

    def read(self, skip_unreadable: bool = False) -> DataFrame:
        """Read ``file_path, record_no`` and the five text fields from files with a valid header.

        Unreadable files raise :class:`UnreadableFilesError` unless ``skip_unreadable`` is set.
        """
        inspection = _inspect(self._all_files())
        unreadable = inspection.verdicts().where(
            "problem IN ('unreadable', 'record_too_long')"
        )
        if not skip_unreadable and (examples := unreadable.take(10)):
            raise UnreadableFilesError(", ".join(file.location for file in examples))
        records = inspection.records(despite_bad_points=True)
        file_path = self.file_path_of("location").alias("file_path")
        return records.select(file_path, "record_no", *REQUIRED_COLUMNS)

    def validate(self, expected: DataFrame | None = None) -> DataFrame:
        """Validate every file in the folder and check that each ``expected`` file path exists.

        ``problem`` is ``file_not_found``, ``unreadable``, ``missing_columns``, ``bad_point`` or
        null. ``bad_row`` counts the header as row 1. Large files are read only as far as needed.
        """
        results = _inspect(self._all_files(), starts_only=True).verdicts()
        report = results.select(
            self.file_path_of("location").alias("file_path"),
            "*",
            F.lit(True).alias("found"),
        )
        if expected is not None:
            report = report.join(
                expected.select("file_path").distinct(), "file_path", "full"
            )
        problem = F.when(F.col("found"), F.col("problem")).otherwise("file_not_found")
        return report.select(
            "file_path", problem.alias("problem"), "missing_columns", "bad_row"
        )

    def inspect(self, locations: Collection[str]) -> Inspection:
        """Validate the given files, without listing a folder or opening any other file."""
        with ThreadPoolExecutor() as pool:
            sizes = dict(zip(locations, pool.map(self._size, locations)))
        files = TextFiles(self.spark, sizes).where(lambda _, size: size is not None)
        return _inspect(files, absent=sizes.keys() - files.sizes.keys())

    def unlisted_by_spark(self) -> set[str]:
        """Return the locations of files that are empty or have a hidden path component."""
        return {
            location
            for location, size in self._files.files_below(self.path)
            if not size
            or any(map(is_hidden, location.removeprefix(self.path).split("/")))
        }

    def _all_files(self) -> TextFiles:
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"no landing folder at {self.path}")
        return TextFiles(self.spark, dict(self._files.files_below(self.path)))

    def _size(self, location: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file is missing.

        Paths are compared exactly, so one with a ``.``, ``..`` or empty segment counts as missing.
        """
        is_canonical = {"", ".", ".."}.isdisjoint(
            location.removeprefix(self._system_root).split("/")
        )
        return self._files.file_size(location) if is_canonical else None


def _inspect(
    files: TextFiles, absent: Iterable[str] = (), starts_only: bool = False
) -> Inspection:
    """Scan files once to validate them and, unless ``starts_only``, prepare them for reading."""

    def scan_records(readable: TextFiles) -> RecordScan:
        lines = _read_validation_lines(readable) if starts_only else readable.lines()
        return RecordScan(lines, SAMPLE_RECORDS, starts_only)

    records, unreadable = files.where(lambda _, size: size > 0).isolating_unreadable(
        scan_records
    )
    problems = {
        **{
            location: "missing_columns"
            for location, size in files.sizes.items()
            if size == 0
        },
        **dict.fromkeys(unreadable, "unreadable"),
        **dict.fromkeys(absent, "file_not_found"),
    }
    results = _validate_files(records.stored)
    if not starts_only:
        results = materialize(
            results.withColumn("file_no", F.monotonically_increasing_id())
        )
    if problems:
        skipped = pa.table(
            {"location": list(problems), "problem": list(problems.values())}
        )
        missing_cols = F.when(
            F.col("problem") == "missing_columns", ",".join(sorted(REQUIRED_COLUMNS))
        )
        skipped = files.spark.createDataFrame(skipped).withColumn(
            "missing_columns", missing_cols
        )
        results = results.unionByName(skipped, allowMissingColumns=True)
    return Inspection(results, records)


def _read_validation_lines(files: TextFiles) -> DataFrame:
    """Read only the leading lines of large files where sufficient, and all other files in full."""
    large_files = files.where(lambda _, size: size > LARGE_FILE_BYTES)
    samples = large_files.first_lines(_SAMPLE_LINES) if large_files.sizes else {}
    samples = {
        location: lines
        for location, lines in samples.items()
        if _has_complete_sample(lines)
    }
    full_scan_lines = files.where(lambda location, _: location not in samples).lines()
    if not samples:
        return full_scan_lines
    sample_table = pa.table(
        {"location": list(samples), "lines": list(samples.values())}
    )
    lines = files.spark.createDataFrame(sample_table).selectExpr(
        "location", "0L", "explode(lines)"
    )
    return full_scan_lines.union(lines)


def _has_complete_sample(lines: list[str]) -> bool:
    """Return whether ``lines`` contain the header, the sample and the start of another record."""
    try:
        return sum(map(bool, csv.reader(lines))) > SAMPLE_RECORDS + 1
    except csv.Error:
        return False


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add each required column's position in ``header``, using the last of any duplicates."""
    reversed_names = F.reverse(F.transform(split_fields(F.col("header")), unquoted))
    positions = {
        f"{column}_at": F.expr(
            f"int(size(names) - nullif(array_position(names, '{column}'), 0))"
        )
        for column in REQUIRED_COLUMNS
    }
    missing_cols = (
        F.expr(f"if({c}_at IS NULL, '{c}', NULL)") for c in sorted(REQUIRED_COLUMNS)
    )
    return (
        files.withColumn("names", reversed_names)
        .withColumns(positions)
        .withColumn("missing_columns", null_if_empty(F.concat_ws(",", *missing_cols)))
        .drop("names")
    )


def _validate_files(records: DataFrame) -> DataFrame:
    """Return each file's column positions and validation result, based on its first records."""

    def extract_points(record: Column) -> Column:
        fields = split_fields(record["text"])
        return F.array(
            *(
                F.struct(
                    (record["record_no"] + 1).cast("int").alias("bad_row"),
                    F.lit(column).alias("bad_column"),
                    null_if_empty(unquoted(F.get(fields, f"{column}_at"))).alias(
                        "bad_value"
                    ),
                )
                for column in ("origin_coord", "destination_coord")
            )
        )

    files = (
        records.where(f"record_no <= {SAMPLE_RECORDS} OR text IS NULL")
        .groupBy("location")
        .agg(F.expr("sort_array(collect_list(struct(record_no, text))) AS first"))
        .withColumn("header", F.expr("first[0].text"))
    )
    sample_points = F.flatten(
        F.transform(F.slice("first", 2, SAMPLE_RECORDS), extract_points)
    )
    invalid_points = F.filter(
        sample_points, lambda point: ~looks_like_point(point["bad_value"])
    )
    problem = """CASE
        WHEN exists(first, record -> record.text IS NULL) THEN 'record_too_long'
        WHEN missing_columns IS NOT NULL THEN 'missing_columns'
        WHEN offender IS NOT NULL THEN 'bad_point'
    END AS problem"""
    return (
        _with_column_positions(files)
        .withColumn(
            "offender", F.when(F.isnull("missing_columns"), F.get(invalid_points, 0))
        )
        .selectExpr(
            "location", *_POSITION_COLUMNS, problem, "missing_columns", "offender.*"
        )
    )


def _extract_required_fields(
    raw_records: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Extract the five required fields by position.

    All fields are unquoted in one expression. Unquoting them separately would, together with the
    downstream parsing, generate a single method too large for the JVM to compile.
    """
    fields = (
        null_if_empty(F.get("values", f"{name}_at")).alias(name)
        for name in REQUIRED_COLUMNS
    )
    return raw_records.withColumn("values", parse_field_values(F.col("text"))).select(
        *extra_cols, *fields
    )
