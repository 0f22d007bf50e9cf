"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

The files of a folder are packed into partitions by their size. Conditions on header
fields are tested on each record's header, and the block of a record is decompressed only
if the condition holds and the schema asks for the payload. Paths may lie in any store that
``pyarrow.fs`` opens, such as a shared folder, HDFS or S3."""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formledger.llm.warc_records import read_records, write_record

#: Columns, and the header fields that they come from.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} {'long' if name == 'payload_bytes' else 'string'}" for name in FIELDS) + ", payload binary"
#: Size from which a file is closed and the next one begun, and of the files in one partition.
FILE_BYTES, PARTITION_BYTES = 256 << 20, 128 << 20
#: Rows and payload bytes that are handed to Spark at a time.
ROWS, BATCH_BYTES = 2_000, 16 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TESTS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, listed: value in listed,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def _columns(fields: dict[str, str]) -> dict[str, str | int | None]:
    """Header values by column: ids without their angle brackets, digests without the name of their method."""
    row: dict[str, str | int | None] = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
    for name in ("record_id", "refers_to"):
        row[name] = row[name] and row[name].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
    row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
    return row


def _payload(fields: dict[str, str], block: bytes) -> bytes:
    """The block without the HTTP header that it begins with, if it is a whole HTTP message."""
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


@dataclass
class Files(ds.InputPartition):
    paths: list[str]


class Reader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.tests: list[tuple[str, Callable, object]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Keep the conditions that a header can answer; Spark tests the others."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in FIELDS and isinstance(f, ds.IsNotNull):
                self.tests.append((column, lambda value, _: True, None))
            elif column in FIELDS and type(f) in _TESTS:
                self.tests.append((column, _TESTS[type(f)], f.value))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = _store(self.path)
        found = [f for f in store.get_file_info(fs.FileSelector(path)) if f.is_file and not f.base_name.startswith(("_", "."))]
        packed, size = [], PARTITION_BYTES
        for f in sorted(found, key=lambda f: f.path):
            if size + f.size > PARTITION_BYTES:
                packed.append(Files([]))
                size = 0
            packed[-1].paths.append(f.path)
            size += f.size
        return packed or [Files([])]

    def _passes(self, row: dict) -> bool:
        return all(row[column] is not None and test(row[column], value) for column, test, value in self.tests)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        names, layout = self.schema.names, to_arrow_schema(self.schema)
        full = "payload" in names
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                for fields, block in read_records(file, lambda fields: full and self._passes(_columns(fields))):
                    row = _columns(fields)
                    if not self._passes(row):
                        continue
                    if block is not None:
                        row["payload"] = _payload(fields, block)
                        size += len(block)
                    rows.append({name: row[name] for name in names})
                    if len(rows) == ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, layout)


@dataclass
class Written(ds.WriterCommitMessage):
    names: list[str]


class Writer(ds.DataSourceArrowWriter):
    """Tasks write below a hidden folder; a committed job moves their files to where readers look.

    Files of lost or repeated tasks stay hidden, so that each record is read once."""

    def __init__(self, path: str):
        self.path, self.pending, self.date = path, f"_pending-{uuid.uuid4().hex}", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record(self, row: dict) -> bytes:
        fields = {field: None if row.get(name) is None else str(row[name]) for name, field in FIELDS.items()}
        fields["WARC-Record-ID"] = f"<{row.get('record_id') or uuid.uuid4().urn}>"
        fields["WARC-Date"] = fields["WARC-Date"] or self.date
        if row.get("refers_to"):
            fields["WARC-Refers-To"] = f"<{row['refers_to']}>"
        if row.get("payload_digest"):
            fields["WARC-Payload-Digest"] = f"sha1:{row['payload_digest']}"
        if row["record_type"] == "revisit":
            fields |= {"WARC-Profile": _UNCHANGED, "Content-Type": "application/http; msgtype=response"}
            return write_record(fields, _HTTP)
        if row["record_type"] == "response":
            return write_record(fields | {"Content-Type": "application/http; msgtype=response"}, _HTTP + (row.get("payload") or b""))
        return write_record(fields, row.get("payload") or b"")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = _store(self.path)
        store.create_dir(f"{path}/{self.pending}")
        names, file, size = [], None, 0
        for batch in iterator:
            for row in (row for part in range(0, len(batch), 100) for row in batch.slice(part, 100).to_pylist()):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = store.open_output_stream(f"{path}/{self.pending}/{names[-1]}", compression=None), 0
                    file.write(self._record({"record_type": "warcinfo", "payload": b"format: WARC File Format 1.1\r\n"}))
                record = self._record(row)
                file.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _store(self.path)
        for name in (name for m in messages if m for name in m.names):
            store.move(f"{path}/{self.pending}/{name}", f"{path}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Leave the pending files where readers don't see them."""


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> Reader:
        return Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> Writer:
        if overwrite:
            raise ValueError("WARC archives are only added to; write to another folder instead of overwriting")
        return Writer(self.options["path"])


def read_warc(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The records of the archives in a folder, with the named columns (all without names).

    Without ``payload`` among them, only headers are decompressed. Conditions on the other
    columns are tested by the source, for which this turns on the session's filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    kept = [field for field in SCHEMA.split(", ") if not columns or field.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(kept)).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add an archive record for each row. ``records`` has record_type and any of the other columns.

    Responses and revisits become HTTP messages; a revisit holds no payload. Records without
    an id get a new one, and other columns are ignored."""
    records.sparkSession.dataSource.register(WarcSource)
    known = [field.split()[0] for field in SCHEMA.split(", ")]
    records.select(*[c for c in records.columns if c in known]).write.format("warc").mode("append").save(path)
