"""Writes web pages as WARC archives and reads such archives back record by record.

Every record is a gzip member of its own. The reader takes a file as a stream: it decompresses in small steps,
frames each record by its content length, hashes the payload while it passes, and compares the digest with the one
in the header. So memory doesn't depend on the size of a file, and a damaged record is found.

Of pages with equal payloads of at least ``min_revisit`` bytes, the one with the largest id is stored, and the others
refer to it as revisits. Smaller payloads are always stored. A null page is stored as an empty one. Any id that is a
number will do; repeated ids give repeated records. Files go to a folder that all machines share, reached by
pyarrow's file systems. A task that is run again writes a new file, and only the files of tasks that count are read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import saved
from rivulet.session import checkpoint_dir

MIN_REVISIT = 1000
STEP = 1 << 16
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, digest_ok boolean"


def with_revisits(pages: DataFrame, min_revisit: int = MIN_REVISIT, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """Adds ``digest``, ``bytes`` and ``refers_to`` to the id, the URL and the payload; payloads aren't gathered by digest."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = saved(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("bytes")))
    owners = digests.where(F.col("bytes") >= min_revisit).groupBy("digest").agg(F.max("page_id").alias("owner"), F.min("page_id").alias("other")).where("other < owner")
    revisits = digests.where(F.col("bytes") >= min_revisit).join(owners, "digest").where("page_id <> owner").select("page_id", F.col("owner").alias("refers_to")).distinct()
    return pages.join(revisits, "page_id", "left").select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                                                          F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("bytes"), "refers_to")


def record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; without a payload it is a revisit."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}"]
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(payload or b'')}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n") + packer.compress(payload or b"") + packer.compress(b"\r\n\r\n") + packer.flush()


def members(chunks: Iterator[bytes]) -> Iterator[Iterator[bytes]]:
    """The decompressed bytes of each gzip member, in steps of bounded size. Read a member to its end before the next."""
    chunks = iter(chunks)
    held = next(chunks, b"")

    def member() -> Iterator[bytes]:
        nonlocal held
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not held and not (held := next(chunks, b"")):
                raise ValueError("the archive ends within a record")
            out = unpacker.decompress(held, STEP)
            held = unpacker.unconsumed_tail or unpacker.unused_data
            if out:
                yield out
        held = held or next(chunks, b"")

    while held:
        yield member()


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], int, str]]:
    """Headers (names in lower case), payload length and SHA-1 of the payload of each record of an archive."""
    for part in members(chunks):
        head = b""
        while b"\r\n\r\n" not in head:
            if not (more := next(part, b"")):
                raise ValueError("a record has no end of its header")
            head += more
        head, _, body = head.partition(b"\r\n\r\n")
        version, *fields = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        names = {k.strip().lower(): v.strip() for k, _, v in (f.partition(":") for f in fields)}
        left, digest, tail = (length := int(names["content-length"])), hashlib.sha1(), b""
        while body or (body := next(part, b"")):
            digest.update(body[:left])
            tail += body[left:]
            left -= min(left, len(body))
            body = b""
        if left or tail != b"\r\n\r\n":
            raise ValueError(f"record {names.get('warc-record-id')} is not as long as it says")
        yield names, length, digest.hexdigest()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes an archive per partition of ``with_revisits`` rows and returns their paths as ``path``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for frame in frames:
            for page_id, url, payload, digest, size, refers_to in frame.itertuples(index=False):
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(path, compression=None)
                revisit = not pd.isna(refers_to)
                out.write(record(page_id, url, None if revisit else payload, digest, size, int(refers_to) if revisit else None, date))
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    return saved(pages.mapInPandas(write, "path string"))


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """A row per record of the archives in ``paths``. A revisit has the length and digest of the page that it stands for."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in RECORD.split(", ")]
        number = lambda urn: int(urn.rpartition(":")[2].rstrip(">"))
        for path in (p for frame in frames for p in frame["path"]):
            rows = []
            with system.open_input_stream(path, compression=None) as file:
                for head, length, digest in read_records(iter(lambda: file.read(STEP), b"")):
                    kind, said = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
                    stored = kind == "response"
                    rows.append((number(head["warc-record-id"]), head["warc-target-uri"], kind, None if stored else number(head["warc-refers-to"]),
                                 length if stored else int(head["x-payload-length"]), digest if stored else said, not stored or digest == said))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    return paths.repartition(max(1, paths.count())).mapInPandas(read, RECORD)


def archived(pages: DataFrame, min_revisit: int = MIN_REVISIT, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """Writes ``pages`` to archives in a new folder below the checkpoint folder and reads them back."""
    folder = f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/warc-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    return read_archives(write_archives(with_revisits(pages, min_revisit, id_col, payload_col), folder), folder)
