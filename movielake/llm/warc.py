"""Web pages in WARC archives, found again through a two-level index of reversed hosts."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; lines of the index in one compressed block.
LEAST_SHARED_BYTES, BLOCK_LINES = 100, 2_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACE = "file string, offset long, length long"


def pyarrow_uri(folder: str) -> str:
    """A folder under the name that pyarrow has for its store: Hadoop says ``s3a`` for what is ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that a folder lies in, and its path there."""
    return fs.FileSystem.from_uri(pyarrow_uri(folder))


def url_key(url: Column) -> Column:
    """A URL with its host reversed, so that pages of a site and its subdomains sort together: ``com,example,www)/page``."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][^:/?#]*://[^/?#]*", "")
    # Blanks and control characters would break the index's lines.
    return F.regexp_replace(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), r"[\x00-\x20\x7f]", "_")


def key_of(url: Column, page_id: Column) -> Column:
    """The sort key of one capture: the URL's key, a blank and the page's id, if it has one."""
    return F.concat(url_key(url), F.lit(" "), F.when(page_id.isNull(), "").otherwise(F.format_string("%020d", page_id)))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    lines += ["WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"), f"WARC-Payload-Digest: sha256:{digest}"]
    lines += [] if refers_to is None else [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one record."""

    def headers(block: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = block.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}, rest

    own, rest = headers(data)
    http, payload = headers(rest[: int(own["content-length"])])
    return own, http, payload


def archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes pages (page_id, url, html) as WARC files and their index into ``folder``, which all executors share.

    Each record is a gzip member of its own.  Of equal payloads of 100 bytes or
    more, the page with the smallest id is stored and the others refer to it.
    A null html is an empty payload; a null url is ``about:blank``; a page without
    an id is stored in full.  Repeated rows have a record each.  A page is held in
    memory whole, and no pages give an archive without records.

    The index has one line for each capture, sorted, in compressed blocks; the
    directory has the first key of each block and where it lies.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = payloads.filter(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).filter("first_id < last_id")
    marked = payloads.join(shared.drop("last_id"), "digest", "left").withColumn("refers_to", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")))

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own for each attempt: a lost task leaves a file that no index line names.
        store, path = opened(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                data = packer.compress(record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date)) + packer.flush()
                out.write(data)
                places.append((name, at, len(data)))
                at += len(data)
            files, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["key", "file", "offset", "length"])
        if out:
            out.close()

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        name, at, first, places = f"{uuid.uuid4().hex}.index", 0, [], []
        out = None
        while lines := list(islice(rows, BLOCK_LINES)):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress("\n".join(f"{r['key']} {r['file']} {r['offset']} {r['length']}" for r in lines).encode())
            out.write(data)
            first.append(lines[0]["key"])
            places.append((name, at, len(data)))
            at += len(data)
        if out:
            out.close()
            files, offsets, lengths = zip(*places, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(files), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["key", "file", "offset", "length"])

    spark = pages.sparkSession
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    keyed = marked.select(key_of(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "html", "digest", "refers_to")
    keyed.mapInArrow(write_records, f"key string, {PLACE}").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange("key").sortWithinPartitions("key")
    captures.mapInArrow(write_blocks, f"key string, {PLACE}").write.parquet(f"{folder}/directory")


def locate(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the records of captures (column key) lie: key, file, offset, length; unknown keys give no row.

    Each task finds the blocks of a key by binary search in the directory, which
    is smaller than the captures by the number of lines in a block.  Keys of one
    block then meet in one task, which reads the block once.
    """

    def find_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.dataset as ds

        store, path = opened(folder)
        directory = ds.dataset(f"{path}/directory", filesystem=store, format="parquet").to_table().sort_by("key")
        first = directory["key"].to_pylist()
        for batch in batches:
            # Equal keys can begin in the block before the first that opens with them, and fill several.
            at = [(i, block) for i, key in enumerate(batch["key"].to_pylist()) for block in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key))]
            known = [i for i, _ in at]
            blocks = directory.take(pa.array([block for _, block in at], pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(known, pa.int64())), *(blocks[c].combine_chunks() for c in ("file", "offset", "length"))], ["key", "file", "offset", "length"])

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        now, lines = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if now != (place := (row["file"], row["offset"])):
                    now = place
                    with store.open_input_file(f"{path}/{row['file']}") as file:
                        lines = zlib.decompress(file.read_at(row["length"], row["offset"])).decode().split("\n")
                at = bisect_left(lines, row["key"] + " ")
                while at < len(lines) and lines[at].startswith(row["key"] + " "):
                    found.append((row["key"], *lines[at].rsplit(" ", 3)[1:]))
                    at += 1
            yield pa.RecordBatch.from_pylist([{"key": k, "file": f, "offset": int(o), "length": int(n)} for k, f, o, n in found], schema=pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    schema = f"key string, {PLACE}"
    blocks = keys.select("key").distinct().mapInArrow(find_block, schema)
    return blocks.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read_blocks, schema)


def read_records(folder: str, places: DataFrame) -> DataFrame:
    """Reads the records at ``places`` (file, offset, length), each by its range.

    page_id, url, record_type, refers_to, payload_bytes and payload_digest of the
    full payload, and payload (null for a revisit, whose payload is the one it
    refers to).  Raises an error if a payload doesn't have its digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        name = file = None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if name != place["file"]:
                    name, file = place["file"], store.open_input_file(f"{path}/{place['file']}")
                own, http, payload = parse(zlib.decompress(file.read_at(place["length"], place["offset"]), wbits=31))
                digest, revisit = own["warc-payload-digest"].removeprefix("sha256:"), own["warc-type"] == "revisit"
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {name} at {place['offset']}")
                page = lambda field: int(number) if (number := own.get(field, "").removeprefix("<urn:page:").removesuffix(">")) else None
                rows.append({"page_id": page("warc-record-id"), "url": own["warc-target-uri"], "record_type": own["warc-type"], "refers_to": page("warc-refers-to"), "payload_bytes": int(http["content-length"]), "payload_digest": digest, "payload": None if revisit else payload})
            yield pa.RecordBatch.from_pylist(rows, schema=fields)

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    near = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return near.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
