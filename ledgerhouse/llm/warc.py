"""Writing web pages to WARC archives, and reading them back.

Pages are sorted within fixed ranges of their ids (shards), so the same pages always
give the same files, whatever the cluster's size.  A task writes its
files under temporary names and rolls them by compressed size; only files of
successful tasks reach the manifest, and a second job gives those their final
names.  Readers take files from the manifest alone, so a lost executor or a
repeated task leaves nothing that anyone reads.

Archives live on any file system that pyarrow can open (``file``, ``hdfs``,
``s3``, ``gs``).
"""

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

#: Ids per shard, compressed bytes per file, and the smallest payload that a revisit record may stand for.
SHARD_IDS = 4096
ROLL_BYTES = 256 << 20
REVISIT_BYTES = 100
#: Bytes that one task writes or reads, about.
TASK_BYTES = 256 << 20
#: The tables hold no crawl time; records are dated with this unless told otherwise.
RECORD_DATE = "1970-01-01T00:00:00Z"

_MANIFEST = "shard long, part int, temporary string, name string, records long, bytes long, sha256 string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _tasks(sizes: DataFrame, column: str) -> int:
    """How many tasks share the given bytes: more for more data, and at least the session's number."""
    total = sizes.agg(F.sum(column)).first()[0] or 0
    return max(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // TASK_BYTES) + 1)


def _opened(path):
    """(file system, path on it) of a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record(page_id, url, payload, refers_to=None, date=RECORD_DATE):
    """One WARC 1.1 record: a response with its payload, or a revisit with the HTTP header alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}"] if url is not None else []),
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    ]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzipped(data):
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


class _Archive:
    """A file being written under a temporary name, one gzip member a record."""

    def __init__(self, root, shard, part):
        self.row = {"shard": shard, "part": part, "temporary": f"{root}/_temporary/{uuid.uuid4().hex}", "name": f"{root}/pages-{shard:012d}-{part:05d}.warc.gz"}
        system, path = _opened(self.row["temporary"])
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.digest, self.records, self.bytes = system.open_output_stream(path, compression=None), hashlib.sha256(), 0, 0

    def add(self, member):
        self.out.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def closed(self):
        self.out.close()
        return self.row | {"records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def _written(root, roll_bytes, date):
    def run(batches):
        archive, first, done = None, None, []
        for batch in batches:
            for page_id, url, html, shard, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if refers_to is not None:
                    first = refers_to
                    continue
                if archive and (archive.row["shard"] != shard or archive.bytes >= roll_bytes):
                    done.append(archive.closed())
                    archive = _Archive(root, shard, archive.row["part"] + 1 if archive.row["shard"] == shard else 0)
                archive = archive or _Archive(root, shard, 0)
                archive.add(_gzipped(record(page_id, url, (html or "").encode(), first, date)))
                first = None
        if archive:
            done.append(archive.closed())
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("shard", pa.int64()), ("part", pa.int32()), ("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    return run


def _named(batches):
    """Give written files their final names; a repeated task finds them done."""
    for batch in batches:
        for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
            (system, source), (_, target) = _opened(temporary), _opened(name)
            if system.get_file_info(source).type != fs.FileType.NotFound:
                system.move(source, target)
        yield batch


def write_archives(
    pages: DataFrame, root: str, shard_ids: int = SHARD_IDS, roll_bytes: int = ROLL_BYTES, date: str = RECORD_DATE
) -> DataFrame:
    """Write one record per page under ``root``, a new folder; returns the manifest, also stored as ``root``/manifest.

    Needs a unique ``page_id``, a ``url`` and ``html``; a NULL html is an empty payload.
    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is a response and the others are revisits of it.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    shard = F.floor(F.col("page_id") / shard_ids).alias("shard")
    digests = stored(pages.select("page_id", shard, F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")))
    first = digests.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    revisits = digests.join(first.where("n > 1"), "digest").where("page_id <> first").select("page_id", "shard", F.col("first").alias("refers_to"))

    # A revisit's mark travels as a row of its own and sorts right before its page, so the pages are shuffled once.
    whole = pages.select("page_id", "url", "html", shard, F.lit(None).cast("long").alias("refers_to"))
    marks = revisits.select("page_id", F.lit(None).cast("string"), F.lit(None).cast("string"), "shard", "refers_to")
    tasks = _tasks(digests, "size")
    rows = whole.union(marks).repartition(tasks, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").desc())
    rows.mapInArrow(_written(root, roll_bytes, date), _MANIFEST).write.parquet(f"{root}/_written")

    written = spark.read.schema(_MANIFEST).parquet(f"{root}/_written")
    written.repartition(tasks, "name").mapInArrow(_named, _MANIFEST).drop("temporary").write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def _records(stream):
    """The decompressed records of an archive, one at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive breaks off inside a record")


def parsed(data):
    """(header fields in lower case, HTTP header, payload) of a record, its digests checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    told = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if fields["warc-type"] == "response" else {})
    for name, content in told.items():
        if fields[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
            raise ValueError(f"{fields['warc-record-id']}: {name} does not fit its content")
    return fields, http.decode(), payload


def _read(with_html):
    def page(identifier):
        return int(identifier.strip("<>").rpartition(":")[2])

    def row(data):
        fields, http, payload = parsed(data)
        size = int(re.search(r"Content-Length: (\d+)", http)[1])
        refers_to = fields.get("warc-refers-to")
        out = {
            "page_id": page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "record_type": fields["warc-type"],
            "refers_to": page(refers_to) if refers_to else None,
        }
        return out | ({"html": payload.decode()} if with_html else {})

    types = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    schema = pa.schema(types | ({"html": pa.string()} if with_html else {}))

    def run(batches):
        for batch in batches:
            for name in batch.column("name").to_pylist():
                system, path = _opened(name)
                with system.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for data in _records(stream):
                        rows.append(row(data))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(manifest: DataFrame, with_html: bool = False) -> DataFrame:
    """One row per record of the manifest's archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    ``with_html`` adds the payload, empty for revisits.  Every digest is checked; damage raises an error.
    """
    tasks = _tasks(manifest, "bytes")
    schema = _RECORD + (", html string" if with_html else "")
    return manifest.select("name").repartition(tasks, "name").mapInArrow(_read(with_html), schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report what the archives hold."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    manifest = write_archives(pages, f"{output_root(spark)}/warc/{new_run_id()}")
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
