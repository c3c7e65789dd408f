"""Pre-load validation of a landing folder to detect partially written files and schema drift."""

import sys
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from sensorhouse.model import READING_COLUMNS, READING_SCHEMA, TEXT, build_schema
from sensorhouse.operators.bags import union_all
from sensorhouse.sources.folders import Folder
from sensorhouse.sources.staging import short_lived_stages, stage
from sensorhouse.sources.tables import create_small_df, write_result

# Pickle the validation code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"
BAD_SCHEMA = "bad_schema"
UNREADABLE = "unreadable"
MAX_IN_MEMORY_BYTES = 2**28

_READING_ARROW_SCHEMA = to_arrow_schema(READING_SCHEMA)

# A result row is either a file status record (non-null status) or a reading from an accepted file.
_FILE_STATUS_SCHEMA = build_schema(
    source_file=TEXT, status=TEXT, reason=TEXT, content=BinaryType()
)
_VALIDATION_RESULT_SCHEMA = StructType([*_FILE_STATUS_SCHEMA, *READING_SCHEMA])

# Error classes that Spark raises when it cannot decode a file.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


class FileValidationResult(NamedTuple):
    """The three output tables of :func:`validate_files`, read back after writing."""

    files: DataFrame
    feed: DataFrame
    quarantine: DataFrame


def validate_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    bytes_in_memory: int = MAX_IN_MEMORY_BYTES,
) -> FileValidationResult:
    """Validate every file under ``landing_dir`` by content alone, and write out the rows of the accepted files.

    A file is ``unreadable`` if any part of it cannot be decoded, and has a ``bad_schema`` if one of the
    five reading columns is missing or has the wrong type. Column order, extra columns and invalid values do not
    fail validation. Like every reader of the folder, this ignores names that start with a dot or an underscore.

    The landing folder is not modified. Three tables in ``out_dir`` are overwritten on each run:
    ``screened_files`` holds each ``source_file`` with its ``status`` and ``reason``, ``screened_feed`` the
    accepted rows with their ``source_file``, and ``quarantine`` the rejected files with their ``content``.

    Executors validate the files and extract rows from the same bytes they validated. A file larger than
    ``bytes_in_memory`` is read by a separate Spark job instead and, if rejected, quarantined without its content.
    """
    folder = Folder(spark, landing_dir)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )
    source_file = F.substr("path", F.lit(len(folder.absolute_path()) + 2)).alias(
        "source_file"
    )
    fits_in_memory = F.col("length") <= bytes_in_memory
    with short_lived_stages():
        small_file_results = stage(
            files.where(fits_in_memory)
            .select(source_file, "content")
            .mapInArrow(_validate_file_batches, _VALIDATION_RESULT_SCHEMA)
        )
        large_file_results = [
            _validate_large_file(spark, *file)
            for file in files.where(~fits_in_memory)
            .select(source_file, "path")
            .collect()
        ]
        results = union_all([small_file_results, *large_file_results])
        statuses = results.where(F.isnotnull("status")).select(
            *_FILE_STATUS_SCHEMA.names
        )

        # Spark lists zero-byte files but never assigns them to a task.
        root = f"{folder.inner_path()}/"
        paths = (unquote(urlsplit(uri).path) for uri in files.inputFiles())
        listed_files = create_small_df(
            spark, "source_file string", ([path.removeprefix(root)] for path in paths)
        )
        empty_files = listed_files.join(statuses, "source_file", "left_anti")
        statuses = statuses.union(
            empty_files.select(
                "source_file", *map(F.lit, (UNREADABLE, "the file is empty", b""))
            )
        )
        return FileValidationResult(
            write_result(statuses.drop("content"), out_dir, "screened_files"),
            write_result(
                results.where(F.isnull("status"))[*READING_COLUMNS, "source_file"],
                out_dir,
                "screened_feed",
            ),
            write_result(
                statuses.where(F.col("status") != ACCEPTED), out_dir, "quarantine"
            ),
        )


def find_schema_error(schema: pa.Schema) -> str | None:
    """Describe the first mismatch with the reading schema, or return None if ``schema`` is compatible."""
    for expected in _READING_ARROW_SCHEMA:
        indices = schema.get_all_field_indices(expected.name)
        if len(indices) != 1:
            return f"{expected.name} is {'repeated' if indices else 'absent'}"
        if (
            actual_type := _normalize_arrow_type(schema.field(indices[0]).type)
        ) != expected.type:
            return f"{expected.name} is {actual_type}, not {expected.type}"
    return None


def _normalize_arrow_type(dtype: pa.DataType) -> pa.DataType:
    """Normalize Arrow types that differ only in the in-memory representation recorded by the writer."""
    dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
    if dtype in (pa.large_string(), pa.string_view()):
        return pa.string()
    return (
        pa.timestamp("us")
        if dtype in (pa.timestamp("s"), pa.timestamp("ms"))
        else dtype
    )


def _validate_file_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_VALIDATION_RESULT_SCHEMA)

    def build_result_batch(n_rows: int, **columns: pa.Array | list) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema,
        )

    for batch in batches:
        for source_file, content in zip(*batch.columns, strict=True):
            status, reason = _validate_file_content(content.as_buffer())
            quarantined_content = None if status == ACCEPTED else content.as_py()
            yield build_result_batch(
                1,
                source_file=[source_file.as_py()],
                status=[status],
                reason=[reason],
                content=[quarantined_content],
            )
            if status == ACCEPTED:
                for rows in pq.ParquetFile(content.as_buffer()).iter_batches(
                    columns=_READING_ARROW_SCHEMA.names, use_threads=False
                ):
                    readings = {
                        column.name: rows[column.name].cast(column.type, safe=False)
                        for column in _READING_ARROW_SCHEMA
                    }
                    yield build_result_batch(
                        len(rows),
                        source_file=pa.repeat(source_file, len(rows)),
                        **readings,
                    )


def _validate_file_content(content: pa.Buffer) -> tuple[str, str | None]:
    try:
        file = pq.ParquetFile(content, page_checksum_verification=True)
        n_rows = sum(map(len, file.iter_batches(use_threads=False)))
        schema_error = find_schema_error(file.schema_arrow)
    except (pa.ArrowException, OSError, ValueError) as error:
        return UNREADABLE, ascii(error)
    if n_rows != file.metadata.num_rows:
        return UNREADABLE, f"{n_rows} of {file.metadata.num_rows} rows can be read"
    return (BAD_SCHEMA, schema_error) if schema_error else (ACCEPTED, None)


def _validate_large_file(spark: SparkSession, source_file: str, path: str) -> DataFrame:
    def build_status_df(status: str, reason: str | None) -> DataFrame:
        return create_small_df(
            spark, _FILE_STATUS_SCHEMA, [(source_file, status, reason, None)]
        ).to(_VALIDATION_RESULT_SCHEMA)

    try:
        df = stage(spark.read.option("ignoreCorruptFiles", "false").parquet(path))
    except (Py4JJavaError, PySparkException) as error:
        if "PARQUET_TYPE_" in str(error):
            return build_status_df(
                BAD_SCHEMA, "a column has a type that Spark cannot read"
            )
        if any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            return build_status_df(UNREADABLE, "Spark cannot read the file")
        raise
    if schema_error := find_schema_error(
        to_arrow_schema(StructType([c for c in df.schema if c.name in READING_COLUMNS]))
    ):
        return build_status_df(BAD_SCHEMA, schema_error)
    return build_status_df(ACCEPTED, None).union(
        df.select(*READING_COLUMNS, F.lit(source_file).alias("source_file")).to(
            _VALIDATION_RESULT_SCHEMA
        )
    )
