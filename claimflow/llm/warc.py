"""Web archives (WARC): a Spark data source that writes and reads them, and storing pages once."""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    WriterCommitMessage)

from claimflow.llm.storage import new_folder

#: Payloads of fewer bytes are stored each time.
REVISIT_BYTES = 100
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 32 << 20
#: Rows that the reader hands over at once, at most.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 2000
MANIFEST = "_archives.json"

#: Names of the archives that this module writes.
OWN_NAME = re.compile(r"pages-[0-9a-f]{32}\.warc")

FIELDS = {"page_id": pa.int64(), "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "payload_bytes": pa.int64(),
          "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
SCHEMA = "page_id long, record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, " \
         "refers_to long, payload binary"


def _urn(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def format_record(row: dict, date: str) -> bytes:
    """One record.  The payload is compressed by itself, so that a reader can step over it."""
    body = b""
    if row["record_type"] == "response":
        body = b"HTTP/1.1 200 OK\r\nContent-Encoding: deflate\r\n\r\n" + zlib.compress(row["payload"] or b"", 3)
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": _urn(row["page_id"]), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "WARC-Payload-Length": row["payload_bytes"]}
    if row["target_uri"] is not None:
        head["WARC-Target-URI"] = row["target_uri"].replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if row["record_type"] == "revisit":
        head |= {"WARC-Refers-To": _urn(row["refers_to"]),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _header_lines(file) -> dict[str, str]:
    """Named fields up to a blank line, with lower-case names; an indented line goes on with the field before."""
    fields, name = {}, ""
    while line := file.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_header(file) -> tuple[dict, int] | None:
    """The header columns of the next record and the length of its body; None at the end."""
    while (line := file.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    head = _header_lines(file)
    uri, length, page_id = head.get("warc-target-uri"), int(head["content-length"]), _page_id(head.get("warc-record-id"))
    if uri and "warc-payload-length" in head:
        uri = uri.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    elif uri:
        uri = uri.removeprefix("<").removesuffix(">")
    kind = head["warc-type"].lower()
    # Without a declared length, only a body that holds nothing but the payload tells it.
    size = head.get("warc-payload-length", None if kind in ("response", "request", "revisit") else length)
    digest = head.get("warc-payload-digest")
    return {"page_id": page_id, "record_id": head.get("warc-record-id"), "record_type": kind, "target_uri": uri,
            "payload_bytes": None if size is None else int(size), "refers_to": _page_id(head.get("warc-refers-to")),
            "payload_digest": digest and digest.removeprefix("sha256:")}, length


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body in HTTP's chunked form."""
    file, parts = io.BytesIO(body), []
    while size := int(file.readline().partition(b";")[0] or b"0", 16):
        parts.append(file.read(size))
        file.readline()
    return b"".join(parts)


def decode_payload(kind: str, body: bytes) -> bytes | None:
    """What a record's body carries: for a web server's response, the content without HTTP's wrapping.

    Content in an unknown or broken encoding comes as it is stored.  A revisit carries none.
    """
    if kind == "revisit":
        return None
    if kind != "response" or not body.startswith(b"HTTP/"):
        return body
    file = io.BytesIO(body)
    file.readline()
    head = _header_lines(file)
    content = file.read()
    try:
        if head.get("transfer-encoding", "").lower() == "chunked":
            content = _joined_chunks(content)
    except ValueError:  # archivers often store the joined content under the old header
        pass
    try:
        match head.get("content-encoding", "").lower():
            case "gzip" | "x-gzip":
                return gzip.decompress(content)
            case "deflate":
                # Some servers send the bare stream, without zlib's first two bytes.
                bare = len(content) < 2 or content[0] & 15 != 8 or int.from_bytes(content[:2], "big") % 31
                return zlib.decompress(content, -15 if bare else 15)
    except (OSError, EOFError, zlib.error):
        pass
    return content


@dataclass
class Archive(WriterCommitMessage):
    """A finished archive file and the places in it where a task may begin to read."""

    name: str
    splits: list[int]


@dataclass
class Split(InputPartition):
    """A part of an archive, or all of it if there is no end."""

    name: str
    start: int = 0
    end: int | None = None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own.  The manifest lists those that were committed, so what
    a lost or repeated task left behind is never read."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Archive:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name, splits, at = f"pages-{uuid4().hex}.warc", [0], 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{folder}/{name}") as file:
            for batch in batches:
                for i in range(batch.num_rows):
                    if at - splits[-1] >= SPLIT_BYTES:
                        splits.append(at)
                    record = format_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, date)
                    file.write(record)
                    at += len(record)
        return Archive(name, [*splits, at])

    def commit(self, messages: list[Archive | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps({m.name: m.splits for m in messages if m}).encode())


class WarcReader(DataSourceReader):
    """Reads headers first; a record that the filters reject is stepped over, not decoded."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            name = item.attribute[0] if len(getattr(item, "attribute", ())) == 1 else "payload"
            if name != "payload" and isinstance(item, (EqualTo, In)):
                self.wanted.append((name, frozenset(item.value if isinstance(item, In) else [item.value])))
            else:
                yield item

    def partitions(self) -> list[Split]:
        """Parts of the archives that the manifest lists; without one, every archive in the folder as a whole."""
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(folder).type == fs.FileType.File:
            return [Split(folder)]
        manifest = f"{folder}/{MANIFEST}"
        if store.get_file_info(manifest).type == fs.FileType.File:
            with store.open_input_stream(manifest) as file:
                archives = json.loads(file.read())
            return [Split(f"{folder}/{name}", a, b) for name, splits in archives.items() for a, b in zip(splits, splits[1:])]
        found = [item for item in store.get_file_info(fs.FileSelector(folder, recursive=True))
                 if item.type == fs.FileType.File and item.base_name.lower().endswith((".warc", ".warc.gz"))]
        if any(OWN_NAME.fullmatch(item.base_name) for item in found):
            raise ValueError(f"{self.path} holds archives of a write that did not finish, or lacks its {MANIFEST}")
        if not found:
            raise FileNotFoundError(f"no web archives in {self.path}")
        return [Split(item.path) for item in found]

    def read(self, split: Split) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(split.name) as raw:
            if split.end is not None:
                raw.seek(split.start)
                yield from self._records(io.BytesIO(raw.read(split.end - split.start)))
            elif split.name.lower().endswith(".gz"):
                yield from self._records(gzip.GzipFile(fileobj=raw))
            else:
                yield from self._records(io.BufferedReader(raw, 1 << 20))

    def _records(self, file) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        while found := parse_header(file):
            row, length = found
            if all(row[name] in values for name, values in self.wanted):
                row["payload"] = None
                if self.payload:
                    body = file.read(length)
                    if len(body) < length:
                        raise EOFError(f"record {row['record_id']} is cut short")
                    row["payload"], length = decode_payload(row["record_type"], body), 0
                rows.append(row)
                size += len(row["payload"] or b"")
            file.seek(length, io.SEEK_CUR)
            if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield self._batch(rows)
                rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[name] for row in rows], kind) for name, kind in FIELDS.items()], list(FIELDS))


class WarcSource(DataSource):
    """Format ``warc``: ``path`` is a folder or an archive; with ``payload`` false, payloads are not decoded.

    Archives of other programs, plain or compressed record by record, are read too, one task for
    each file.  Their records have a ``record_id`` but no ``page_id``; ``payload_bytes`` is null
    where only the payload itself would tell it, and digests other than SHA-256 keep their prefix.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def plan_records(pages: DataFrame) -> DataFrame:
    """A record for each page: of equal payloads, the one with the least ``page_id`` is stored.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null payload is empty.  Payloads of fewer
    than 100 bytes are stored each time, and so are pages that repeat the least ``page_id``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long"), F.col("url").alias("target_uri"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"),
                           F.sha2(payload, 256).alias("payload_digest"), payload.alias("payload"))
    stored = records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return records.join(stored, "payload_digest", "left").withColumn(
        "refers_to", F.expr("CASE WHEN first <> page_id OR page_id IS NULL THEN first END")).select(
        "page_id", "target_uri", "payload_bytes", "payload_digest", "refers_to",
        F.expr("CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END").alias("record_type"),
        F.expr("CASE WHEN refers_to IS NULL THEN payload END").alias("payload"))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to archives in a new folder and return what is read back from them.

    For stored records, the length and digest are those of the payload that was read.
    """
    spark = pages.sparkSession
    register(spark)
    path = path or new_folder(spark, "archives")
    plan_records(pages).write.format("warc").mode("append").save(path)
    stored = F.col("payload").isNotNull()
    return spark.read.format("warc").load(path).select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "target_uri")
