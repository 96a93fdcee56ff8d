"""Fields of landed records, looked up and emptied where they stand.

Landed files are kept as they came, so a field can only be emptied by writing its file anew.  Everything else
in the file stays as it was: other records to the byte, with their quotes, blank lines, line ends, byte-order
mark and bytes that are not UTF-8, and the other members of an archive.  Files are CSV files or zip archives
with CSV members by their names' endings, in any case.

Texts are read and written record by record and archives packed as they are written, so a task needs memory for
landed files, but not for what their members unpack to.
"""

from __future__ import annotations

import copy
import io
import zipfile
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.landing import DAMAGED, ROWS_PER_FRAME, is_readable, verbatim_records

BYTE_ORDER_MARK = "\ufeff"
# Keeps bytes that are not UTF-8 through reading and writing.
KEEPING = {"encoding": "utf-8", "errors": "surrogateescape"}


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _is_zip(name: str) -> bool:
    return name.lower().endswith(".zip")


def _lines(content: BinaryIO) -> tuple[str, Iterable[str]]:
    """The byte-order mark, or nothing, and the lines after it."""
    text = io.TextIOWrapper(content, newline="", **KEEPING)
    first = text.readline()
    rest = first.removeprefix(BYTE_ORDER_MARK)
    return first[: len(first) - len(rest)], chain([rest], text)


def _value(fields: list[str], header: list[str], column: str) -> str | None:
    """A record's value as the landed-file reader gives it: by the last column of that name, null if empty."""
    place = max((i for i, name in enumerate(header) if name == column), default=len(fields))
    if place >= len(fields) or not fields[place]:
        return None
    return fields[place].encode(**KEEPING).decode("utf-8", "replace")


def _written(fields: list[str], end: str) -> str:
    """A record as CSV text.  One empty field alone is quoted, since a blank line isn't a record."""
    quoted = ['"' + f.replace('"', '""') + '"' if any(c in f for c in ',"\r\n') else f for f in fields]
    return (",".join(quoted) or '""') + end


def _values(content: BinaryIO, column: str) -> Iterator[str]:
    records = (fields for fields, _ in verbatim_records(_lines(content)[1]) if fields)
    header = next(records, [])
    found = (_value(fields, header, column) for fields in records)
    return (value for value in found if value is not None)


def _emptied(content: BinaryIO, column: str, values: Collection[str], emptied: Collection[str]) -> Iterator[bytes]:
    """The text in pieces, without the fields ``emptied`` of the records whose ``column`` is one of ``values``."""
    mark, lines = _lines(content)
    yield mark.encode()
    header: list[str] = []
    for fields, text in verbatim_records(lines):
        if not header:
            header = fields
        elif _value(fields, header, column) in values:
            gone = {i for i, name in enumerate(header) if name in emptied}
            end = text[len(text.rstrip("\r\n")) :]
            text = _written(["" if i in gone else field for i, field in enumerate(fields)], end)
        yield text.encode(**KEEPING)


def _take_over(content: bytes, archive: zipfile.ZipFile, member: zipfile.ZipInfo, target: zipfile.ZipFile) -> None:
    """Copy a member that can't be unpacked, such as an encrypted one, as it is packed."""
    later = [m.header_offset for m in archive.infolist() if m.header_offset > member.header_offset]
    kept = copy.copy(member)
    kept.header_offset = target.start_dir
    target.fp.seek(target.start_dir)
    target.fp.write(content[member.header_offset : min(later, default=archive.start_dir)])
    target.start_dir = target.fp.tell()
    target.filelist.append(kept)
    target.NameToInfo[kept.filename] = kept


def _emptied_archive(content: bytes, column: str, values: Collection[str], emptied: Collection[str]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as archive, zipfile.ZipFile(packed, "w") as target:
        target.comment = archive.comment
        for member in archive.infolist():
            if not is_readable(archive, member):
                _take_over(content, archive, member, target)
                continue
            with archive.open(member) as source, target.open(copy.copy(member), "w") as copied:
                blocks = iter(lambda: source.read(1 << 20), b"")
                for piece in _emptied(source, column, values, emptied) if _is_csv(member.filename) else blocks:
                    copied.write(piece)
    return packed.getvalue()


def _file_values(path: str, content: bytes, column: str) -> Iterator[str]:
    """Values in one landed file.  An archive or member that can't be read has none."""
    if _is_csv(path):
        yield from _values(io.BytesIO(content), column)
    elif _is_zip(path):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except DAMAGED:
            return
        for member in archive.infolist():
            if _is_csv(member.filename) and is_readable(archive, member):
                yield from _values(archive.open(member), column)


def landed_values(files: DataFrame, column: str) -> DataFrame:
    """FILE_ID and ``column`` of the records of landed files, bad ones included: each value once a file, without nulls."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, path, content in zip(batch["FILE_ID"], batch["PATH"], batch["CONTENT"]):
                left = _file_values(path, bytes(content), column)
                while part := list(islice(left, ROWS_PER_FRAME)):
                    yield pd.DataFrame({"FILE_ID": file_id, column: sorted(set(part))})

    return files.select("FILE_ID", "PATH", "CONTENT").mapInPandas(run, f"FILE_ID long, {column} string").distinct()


def empty_fields(files: DataFrame, column: str, values: DataFrame, emptied: Collection[str]) -> DataFrame:
    """``files`` without the fields ``emptied`` of those records whose ``column`` is listed for their file.

    ``values`` has FILE_ID and ``column``, as ``landed_values`` returns them.  Changed files get their new LENGTH;
    other files and all other columns stay as they are.
    """

    @F.pandas_udf("binary")
    def without(path: pd.Series, content: pd.Series, listed: pd.Series) -> pd.Series:
        def one(name: str, data: bytes, found: Collection[str] | None) -> bytes:
            if found is None:
                return data
            if _is_zip(name):
                return _emptied_archive(bytes(data), column, set(found), emptied)
            return b"".join(_emptied(io.BytesIO(data), column, set(found), emptied))

        return pd.Series([one(*row) for row in zip(path, content, listed)], dtype=object)

    per_file = values.groupBy("FILE_ID").agg(F.collect_set(column).alias("__listed"))
    both = files.join(per_file, "FILE_ID", "left").withColumn("CONTENT", without("PATH", "CONTENT", "__listed"))
    length = F.when(F.col("__listed").isNull(), F.col("LENGTH")).otherwise(F.octet_length("CONTENT").cast("long"))
    return both.withColumn("LENGTH", length).select(*files.columns)
