"""Web archives: records written with an index, and read back by byte ranges.

Every record is a gzip member of its own, so any of them can be read alone.
The index holds file, offset, length, URL and digest of each record.  A reader
takes the index rows that it wants, in file order, and fetches neighbouring
records with one read.  Archives may lie in any store that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_SCHEMA = (
    "file string, offset long, length long, url string, digest string, page_id long, record_type string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
)
MAX_FILE_BYTES = 1 << 30
MAX_GAP = 1 << 16
MAX_READ = 1 << 23
MIN_REVISIT_BYTES = 0
END = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(name: str, value: str) -> bytes:
    """A header line; control characters in the value, such as line ends, are percent-encoded."""
    clean = "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)
    return f"{name}: {clean}".encode("utf-8", "replace") + END


def archive_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit and holds no payload."""
    http = b"HTTP/1.1 200 OK" + END + _line("Content-Type", "text/html; charset=utf-8") + _line("Content-Length", str(len(payload))) + END
    body = http if refers_to is not None else http + payload
    head = b"WARC/1.1" + END + _line("WARC-Type", "response" if refers_to is None else "revisit")
    head += _line("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>") + _line("WARC-Date", date)
    head += _line("WARC-Target-URI", url or "") + _line("WARC-Payload-Digest", f"sha1:{digest}")
    if refers_to is not None:
        head += _line("WARC-Profile", REVISIT_PROFILE) + _line("WARC-Refers-To", f"<urn:page:{refers_to}>")
    head += _line("Content-Type", "application/http; msgtype=response") + _line("Content-Length", str(len(body)))
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head + END + body + END + END) + packer.flush()


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _page(urn: str) -> int | None:
    number = urn[len("<urn:page:") : -1]
    return int(number) if number else None


def parse_record(member: bytes) -> tuple[tuple, bytes]:
    """Fields of a record in the order of ``RECORD_SCHEMA``, and its payload (empty for revisits)."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(END * 2)
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(END * 2)
    size, kind = int(_fields(http)["content-length"]), warc["warc-type"]
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    refers_to = None
    if kind == "revisit":
        refers_to = _page(warc["warc-refers-to"])
    elif len(payload) != size or base32_sha1(payload) != digest:
        raise ValueError(f"damaged archive record {warc['warc-record-id']}")
    return (_page(warc["warc-record-id"]), warc["warc-target-uri"], kind, refers_to, size, digest), payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    A null html is an empty payload.  Of equal payloads of at least
    ``min_revisit_bytes`` bytes, the rows with the smallest page_id are full
    responses and the others refer to it.  The index is itself a stored table:
    it names only files of tasks that ended well, so a task that is run again
    leaves no record twice.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    firsts = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = (F.octet_length("html") >= min_revisit_bytes) & (F.col("first") != F.col("page_id"))
    marked = rows.join(firsts, "sha1", "left").withColumn("refers_to", F.when(again, F.col("first"))).drop("first")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(folder)
        store.create_dir(f"{top}/archives", recursive=True)
        out = name = None
        at = 0
        for frame in frames:
            index = []
            for page_id, url, text, sha1, refers_to in frame[["page_id", "url", "html", "sha1", "refers_to"]].itertuples(index=False, name=None):
                if out is None or at > MAX_FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                known = None if pd.isna(refers_to) else int(refers_to)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                record = archive_record(None if pd.isna(page_id) else int(page_id), url, text.encode("utf-8", "replace"), digest, known, date)
                out.write(record)
                index.append((name, at, len(record), url, digest, page_id, "response" if known is None else "revisit"))
                at += len(record)
            yield pd.DataFrame(index, columns=["file", "offset", "length", "url", "digest", "page_id", "record_type"])
        if out is not None:
            out.close()

    marked.mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, with their payload (null for revisits) if wanted."""

    def ranges(frame: pd.DataFrame) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
        """Files with runs of records that are near enough for one read."""
        run: list[tuple[int, int]] = []
        file = None
        for name, offset, length in frame[["file", "offset", "length"]].itertuples(index=False, name=None):
            if run and (name != file or offset - sum(run[-1]) > MAX_GAP or offset + length - run[0][0] > MAX_READ):
                yield file, run[0][0], run
                run = []
            file = name
            run.append((offset, length))
        if run:
            yield file, run[0][0], run

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(folder)
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for file, start, run in ranges(frame):
                with store.open_input_file(f"{top}/{file}") as source:
                    block = source.read_at(sum(run[-1]) - start, start)
                found = [parse_record(block[a - start : a - start + n]) for a, n in run]
                out = pd.DataFrame([fields for fields, _ in found], columns=columns)
                out = out.astype({"page_id": "Int64", "refers_to": "Int64"})
                if with_payload:
                    out["payload"] = [None if fields[2] == "revisit" else payload for fields, payload in found]
                yield out

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInPandas(read, RECORD_SCHEMA + ", payload binary" * with_payload)
