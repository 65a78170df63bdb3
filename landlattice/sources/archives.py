"""Distributed extraction of ZIP archives."""

from __future__ import annotations

import hashlib
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from landlattice.execution import materialize_with_stats
from landlattice.kernels.batches import flat_map_rows
from landlattice.sources.files import (
    open_file,
    qualify_path,
    escape_name,
    get_split_range,
    split_files,
    write_file,
)

_MEMBER_SCHEMA = "archive_path string, member string, path string, length bigint, sha256 string, problem string, splits int"
_SPLIT_BYTES = 256 << 20
_CHUNK_BYTES = 4 << 20

# Raised by corrupt or unsupported archives. Storage errors are excluded so that they fail the task and trigger a retry.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
)


class UnpackResult(NamedTuple):
    """Extraction result. ``members`` is a file table plus ``archive_path``, ``member`` and ``sha256`` columns."""

    members: DataFrame
    unreadable: DataFrame


def ingest_archives(
    archives_df: DataFrame, folder: str, split_bytes: int = _SPLIT_BYTES
) -> UnpackResult:
    """Extract each archive in a file table into its own subdirectory of ``folder``.

    The members of a large archive are split across tasks. If any member is corrupt, the whole
    archive is reported as unreadable. Extraction is idempotent.
    """
    unpack = partial(_unpack_archive, qualify_path(archives_df.sparkSession, folder))
    extracted_df = flat_map_rows(
        split_files(archives_df, split_bytes), unpack, _MEMBER_SCHEMA
    )
    materialized = materialize_with_stats(
        extracted_df, partly_damaged="max(problem IS NOT NULL AND splits > 1)"
    )
    unreadable_df = materialized.df.where("problem IS NOT NULL").selectExpr(
        "archive_path AS name", "problem"
    )
    members_df = materialized.df.where("problem IS NULL").drop("problem", "splits")
    if materialized.figures["partly_damaged"]:
        members_df = members_df.join(
            unreadable_df.selectExpr("name AS archive_path").hint("merge"),
            "archive_path",
            "left_anti",
        )
    return UnpackResult(
        members_df.selectExpr("*", "concat(archive_path, '/', member) AS name"),
        unreadable_df,
    )


def _read_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(entry) as member:
        try:
            yield from iter(partial(member.read, _CHUNK_BYTES), b"")
        except OSError as error:
            # The bzip2 decoder raises OSError for corrupt data. Unlike a storage error, it has no errno.
            if entry.compress_type == zipfile.ZIP_BZIP2 and error.errno is None:
                raise zipfile.BadZipFile(error) from error
            raise


def _unpack_archive(folder: str, file: dict) -> Iterator[dict]:
    common_fields = {"archive_path": file["name"], "splits": file["splits"]}
    with open_file(file["path"]) as stream:
        try:
            archive = zipfile.ZipFile(stream)
            entries = {
                entry.filename: entry
                for entry in archive.infolist()
                if not entry.is_dir()
            }.values()
            if any(not 0 <= entry.header_offset < file["length"] for entry in entries):
                raise zipfile.BadZipFile("a member lies outside the file")
            digests = {
                entry: hashlib.sha256()
                for entry in entries
                if entry.header_offset in get_split_range(file["length"], file)
            }
            # Validate every member of this split before writing, so that a corrupt split leaves no partial output.
            for entry, digest in digests.items():
                for chunk in _read_member_chunks(archive, entry):
                    digest.update(chunk)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {**common_fields, "problem": f"unreadable archive: {error}"}
            return
        for entry, digest in digests.items():
            path = f"{folder}/{escape_name(file['name'])}/{escape_name(entry.filename)}"
            write_file(path, _read_member_chunks(archive, entry))
            yield {
                **common_fields,
                "member": entry.filename,
                "path": path,
                "length": entry.file_size,
                "sha256": digest.hexdigest(),
            }
