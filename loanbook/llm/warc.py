"""Web archives compressed record by record with a dictionary of their own.

An archive is a ``.warc.zst`` file: a skippable frame holds a Zstandard
dictionary built from the archive's first records, and every record follows as
a frame of its own, so a reader can start at any record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import save_step

SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")
#: Records read before the dictionary is built, in bytes, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long"
RECORDS = ("id string, url string, record_type string, payload binary, payload_bytes long, "
           "payload_digest string, refers_to string")


def format_record(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record having it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    name = f"<urn:sha256:{digest}>" if id is None else f"<urn:page:{id}>"
    header = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:
        header.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        header += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header).encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; a payload that does not fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return fields[name][len("<urn:page:"):-1] if fields.get(name, "").startswith("<urn:page:") else None

    return {"id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "refers_to": page("WARC-Refers-To")}


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``records``; too few to train on serve as its content themselves."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(path: str, records: Iterator[bytes], max_bytes: int) -> int:
    """Write records to a new archive until it holds ``max_bytes``; returns how many."""
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= min(SAMPLE_BYTES, max_bytes):
            break
    if not first:
        return 0
    dictionary = build_dictionary(first)
    content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        out.write(SKIPPABLE + len(content).to_bytes(4, "little") + content)
        for record in first:
            out.write(compressor.compress(record))
        count = len(first)
        while out.tell() < max_bytes and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            count += 1
    return count


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one after the other."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as file:
        if file.read(4) != SKIPPABLE:
            raise ValueError(f"{path} does not start with a dictionary frame")
        content = file.read(int.from_bytes(file.read(4), "little"))
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(content))
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        waiting = b""
        while True:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                waiting = waiting or file.read(1 << 20)
                if not waiting:
                    if parts:
                        raise ValueError(f"{path} ends within a record")
                    return
                parts.append(frame.decompress(waiting))
                waiting = frame.unused_data
            yield b"".join(parts)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI: a path without a scheme lies in the session's default file system, as for Spark's own readers."""
    if re.match(r"[a-z][a-z0-9+.-]*:", folder):
        return folder
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/")
    return f"{'file://' if store == 'file:' else store}{folder}"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100, max_bytes: int = 1 << 30) -> DataFrame:
    """Write every page to archives in ``folder``, which executors can reach; returns ``path, records``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest id is stored whole and the others refer to it. Payloads are text in
    UTF-8; null counts as empty. A null url is left out, and a record without an
    id is named by its payload's digest. Rows that repeat an id are each written. Other columns are ignored; no rows, no archives.

    Each task streams its rows into archives of up to ``max_bytes``. Only archives
    of tasks that finished are listed, so a file left by a lost executor is never read.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    repeated = save_step(rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"), "repeated-payloads")
    records = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")), F.col("first").cast("string")).alias("refers_to"))
    target = qualified(pages.sparkSession, folder.rstrip("/"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (format_record(*row, date) for rows in batches
                 for row in rows.astype(object).where(rows.notna(), None).itertuples(index=False, name=None))
        while True:
            path = f"{target}/{uuid.uuid4().hex}.warc.zst"
            count = write_archive(path, lines, max_bytes)
            if not count:
                return
            yield pd.DataFrame({"path": [path], "records": [count]})

    return save_step(records.mapInPandas(written, ARCHIVES), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in ``path``; see ``RECORDS``.

    Ids are strings, null where a page had none. A revisit has no payload but the size and digest of the one
    it refers to. Payloads are checked against their digests.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for paths in batches:
            for path in paths["path"]:
                held, size = [], 0
                for record in map(parse_record, read_archive(path)):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > SAMPLE_BYTES or len(held) == 10_000:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    spread = archives.select("path").repartition(max(archives.sparkSession.sparkContext.defaultParallelism, archives.count()), "path")
    return spread.mapInPandas(read, RECORDS)
