"""Write web pages to WARC archives with an index, and read selected records back by byte range."""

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

from modelrefresh.llm.text import shuffle_partitions
from modelrefresh.session import scratch_dir, ship_package
from modelrefresh.sources.store import materialize

ARCHIVE_BYTES = 1 << 28
# Selected records in one such stretch of an archive are read by one task, ...
STRETCH_BYTES = 1 << 25
# ... in reads of at most this size that skip no gap larger than the next.
READ_BYTES = 1 << 23
GAP_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset bigint, length bigint, page_id bigint, url string, payload_digest string"
RECORD = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
          "refers_to bigint, payload binary")


def record_uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def pack_record(page_id: int, url: str | None, digest: str, size: int, payload: bytes | None,
                refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own: a response, or a revisit if it refers to one."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
             .encode() + (payload or b""))
    kind = "response" if refers_to is None else "revisit"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_uri(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if url is not None:
        # A header is one line: control characters are percent-encoded.
        fields.append(("WARC-Target-URI", "".join(f"%{ord(c):02X}" if c < " " else c for c in url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_uri(refers_to)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def unpack_record(data: bytes) -> dict:
    """The fields of one packed record; checks a response's payload against its digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    number = lambda uri: int(uri.rpartition(":")[2].rstrip(">"))
    if refers_to is None and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": digest, "refers_to": None if refers_to is None else number(refers_to),
            "payload": payload if refers_to is None else None}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write records to WARC files below ``folder`` and return their index.

    Every task writes files of its own and reports each record's place in
    them. Only the files of tasks that succeeded are in the index, so a lost
    executor leaves at most files that nothing refers to.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for r in batch.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(r.digest)).decode()
                refers_to = None if pd.isna(r.refers_to) else int(r.refers_to)
                data = pack_record(r.page_id, r.url, digest, r.size, r.payload, refers_to, date)
                out.write(data)
                index.append((name, offset, len(data), r.page_id, r.url, digest))
                offset += len(data)
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "page_id", "url", "payload_digest"])
        if out:
            out.close()

    return materialize(records.mapInPandas(write, INDEX), "warc-index")


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page and return the index: archive, offset, length, id, URL and payload digest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is a response and the others revisit it, without a
    payload. A null page has an empty payload, a null URL no target URI. Rows
    without an id are left out, as a record needs one; rows that repeat an id
    and a payload each get a record.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = (pages.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumns({"digest": F.sha1("payload"), "size": F.length("payload").cast("bigint")}))
    # What decides about a record is small; payloads are only moved for the join on their full, unique key.
    plain = rows.select("page_id", "url", "digest", "size")
    latest = materialize(plain.groupBy("digest").agg(F.max("page_id").alias("latest")), "latest-payloads")
    large = F.col("size") >= min_revisit_bytes
    responses = (rows.join(latest.withColumnRenamed("latest", "page_id"), ["digest", "page_id"], "left_semi")
                 .unionByName(rows.filter(~large).join(
                     latest.withColumnRenamed("latest", "page_id"), ["digest", "page_id"], "left_anti"))
                 .withColumn("refers_to", F.lit(None).cast("bigint")))
    revisits = (plain.filter(large).join(latest, "digest").filter("page_id != latest")
                .select("page_id", "url", "digest", "size", F.lit(None).cast("binary").alias("payload"),
                        F.col("latest").alias("refers_to")))
    return write_archives(responses.unionByName(revisits), folder, date)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` selects: ids, type, digest, size and payload.

    Tasks take stretches of an archive, sort the records in them by offset and
    coalesce neighbours into one ranged read, so a dense selection costs one
    sequential pass and a sparse one only its own bytes.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                with store.open_input_file(f"{root}/{archive}") as source:
                    for run in coalesced(rows):
                        start = run[0].offset
                        data = source.read_at(run[-1].offset + run[-1].length - start, start)
                        found = [unpack_record(data[r.offset - start:r.offset - start + r.length]) | {"url": r.url}
                                 for r in run]
                        table = pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")])
                        table["refers_to"] = table["refers_to"].astype("Int64")
                        if not with_payload:
                            table["payload"] = None
                        yield table

    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (index.repartition(shuffle_partitions(index), "archive", stretch)
            .sortWithinPartitions("archive", "offset").select("archive", "offset", "length", "url")
            .mapInPandas(read, RECORD))


def coalesced(rows: pd.DataFrame) -> Iterator[list]:
    """Runs of records, sorted by offset, that are near enough to be read at once."""
    run: list = []
    for r in rows.itertuples(index=False):
        if run and (r.offset - run[-1].offset - run[-1].length > GAP_BYTES
                    or r.offset + r.length - run[0].offset > READ_BYTES):
            yield run
            run = []
        run.append(r)
    if run:
        yield run


def archive_folder(df: DataFrame) -> str:
    """A fresh folder for archives in the session's shared folder."""
    return f"{scratch_dir(df.sparkSession, 'warc')}/{uuid.uuid4().hex}"
