"""File listings as DataFrames, and file I/O helpers for use on executors.

A "file table" has one row per file: ``name``, the path relative to the root directory; ``path``, the
full path; and ``length``, the size in bytes. The format readers take a file table so that they can
split large files across tasks and fetch only the byte ranges they need.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, repartition_for_compute
from landlattice.functions.sql import text
from landlattice.kernels.batches import expand_batches, flat_map_rows
from landlattice.sources.folders import Folder

_FILE_SCHEMA = "name string, path string, length bigint"

# Names that could allow path traversal, or that Spark would skip as hidden, are hex-encoded under this directory.
_ESCAPED_NAMES_FOLDER = "escaped-names"
_SAFE_SEGMENT_PATTERN = re.compile(r"[^\W_][\w .()+,-]{0,100}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so that Spark and tasks that open it directly resolve the same location."""
    if re.match(r"[A-Za-z][\w+.-]*:", path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith(("file:", "<")):
        return "file:" + os.path.abspath(path)
    return f"{default_fs.rstrip('/')}/{path.strip('/')}"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem for ``path`` and the path within that filesystem."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:([A-Za-z][\w+.-]*):)?(?://([^/]*))?(.*)", path, re.S
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(uri_path)}"
    )


def open_file(path: str) -> BinaryIO:
    """Open a file as a seekable binary stream."""
    filesystem, fs_path = resolve_filesystem(path)
    return (
        open(fs_path, "rb")
        if filesystem.type_name == "local"
        else io.BufferedReader(filesystem.open_input_file(fs_path))
    )


def open_file_row(file: dict) -> BinaryIO:
    """Open a binary stream from a row's ``path`` or inline ``content``."""
    return (
        open_file(file["path"])
        if "path" in file
        else io.BytesIO(file["content"] or b"")
    )


def read_range(stream: BinaryIO, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if min(offset, length) < 0 or offset + length > stream.seek(0, io.SEEK_END):
        raise ValueError("the file is cut off")
    stream.seek(offset)
    return stream.read(length)


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically so that a task can be retried safely."""
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            stream.writelines(chunks)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def escape_name(name: str) -> str:
    """Convert ``name`` to a relative path that is safe from path traversal. ``list_files`` restores the name."""
    segments = name.split("/")
    if segments[0] != _ESCAPED_NAMES_FOLDER and all(
        map(_SAFE_SEGMENT_PATTERN.fullmatch, segments)
    ):
        return name
    encoded = name.encode().hex()
    return "/".join(
        [
            _ESCAPED_NAMES_FOLDER,
            *(encoded[i : i + 200] for i in range(0, len(encoded), 200)),
            "content",
        ]
    )


def unescape_name_expr(path_expr: str) -> str:
    """Return a SQL expression that recovers the original name from a subpath produced by ``escape_name``."""
    hex_expr = (
        f"regexp_extract({path_expr}, '^{_ESCAPED_NAMES_FOLDER}/([0-9a-f/]*)content$')"
    )
    return f"IF(startswith({path_expr}, '{_ESCAPED_NAMES_FOLDER}/'), string(unhex(replace({hex_expr}, '/'))), {path_expr})"


def _unescape_name(relative_path: str) -> str:
    match = re.fullmatch(
        f"{_ESCAPED_NAMES_FOLDER}/((?:[0-9a-f]{{2}}|/)*)content", relative_path
    )
    return (
        bytes.fromhex(match[1].replace("/", "")).decode(errors="replace")
        if match
        else relative_path
    )


def walk(
    folder: str, subfolder: str | None = None, recursive: bool = True
) -> Iterator[dict]:
    """List a directory in the current process and yield its file table rows.

    If ``recursive`` is false, subdirectories are included with a null ``length``.
    """
    start_dir = subfolder or folder
    filesystem, fs_path = resolve_filesystem(start_dir)
    for child in filesystem.get_file_info(
        fs.FileSelector(fs_path, recursive=recursive)
    ):
        path = start_dir + child.path.removeprefix(fs_path)
        relative_path = path.removeprefix(f"{folder}/")
        if (child.is_file or not recursive) and not re.search(
            "(^|/)[._]", relative_path
        ):
            yield {
                "name": _unescape_name(relative_path),
                "path": path,
                "length": child.size if child.is_file else None,
            }


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return a file table of all non-hidden files under ``folder`` whose names match a glob pattern.

    Subdirectories are listed on the executors. Unlike Spark's own listing, this includes empty files,
    which readers need to report.
    """
    folder = qualify_path(spark, folder)

    def expand_entry(recursive: bool, entry: dict) -> Iterator[dict]:
        if entry["length"] is not None:
            yield entry
            return
        for child in walk(folder, entry["path"], recursive):
            if child["length"] is None or fnmatchcase(child["name"], pattern):
                yield child

    root_df = spark.sql(f"SELECT {text(folder)} AS path, bigint(NULL) AS length")
    return flat_map_rows(
        repartition_for_compute(
            flat_map_rows(root_df, partial(expand_entry, False), _FILE_SCHEMA)
        ),
        partial(expand_entry, True),
        _FILE_SCHEMA,
    )


def to_file_table(df: DataFrame, path_col: str) -> DataFrame:
    """Build a file table from a column of full paths. ``length`` is null if a path does not resolve to a file."""

    def get_file_size(path: str) -> int | None:
        try:
            filesystem, fs_path = resolve_filesystem(path)
            return filesystem.get_file_info(fs_path).size
        except (ValueError, NotImplementedError, OSError):
            return None

    def get_file_sizes(paths: pa.Array):
        yield range(len(paths)), [
            get_file_size(path) if path else None for path in paths.to_pylist()
        ]

    paths_df = with_columns(
        df,
        name=path_col,
        path=path_col,
        _path=f"IF({path_col} RLIKE '^https?:', NULL, {path_col})",
    )
    return expand_batches(paths_df, ["_path"], get_file_sizes, "length bigint")


def split_files(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Explode each file into one row per ``split_bytes`` and repartition the rows across tasks.

    Adds ``split``, the zero-based split index, and ``splits``, the file's split count.
    """
    split_counts_df = with_columns(
        files_df, splits=f"int(greatest(ceil(length / {split_bytes}), 1))"
    )
    return repartition_for_compute(
        split_counts_df.selectExpr("*", "explode(sequence(0, splits - 1)) AS split"),
        "name",
        "split",
    )


def get_split_range(count: int, file: dict) -> range:
    """Return the range of a file's ``count`` records or rows assigned to one split from ``split_files``."""
    split_index = file.get("split", 0)
    num_splits = file.get("splits", 1)
    return range(
        count * split_index // num_splits, count * (split_index + 1) // num_splits
    )


def save_as_files(df: DataFrame, name_col: str, content_col: str, folder: str) -> str:
    """Write each row as a file under ``folder`` and return the fully qualified directory path."""
    folder = qualify_path(df.sparkSession, folder)
    Folder(df.sparkSession, folder).make()

    def write_partition(batches):
        for batch in batches:
            for file_name, data in zip(*batch.columns):
                write_file(
                    f"{folder}/{escape_name(file_name.as_py())}", [data.as_py() or b""]
                )
            yield batch.select([0])

    df.select(name_col, content_col).mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("overwrite").save()
    return folder
