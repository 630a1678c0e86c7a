"""Read, write and deduplicate web archives (WARC 1.1, ISO 28500).

Only headers are shuffled to find duplicate payloads. One record per payload remains a ``response``,
and the rest become ``revisit`` records that reference it. ``RECORD_SCHEMA`` defines the columns.
"""

import gzip
import io
import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    md5,
    min_by,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagstream.llm.files import create_output_folder, task_output
from tagstream.llm.frames import join_results, materialize_and_free_shuffle, unpack_row
from tagstream.operators.joins import join_dimension
from tagstream.sources.storage import task_file_system

# ``payload_digest`` is the hex SHA-1 of the full payload. A revisit's own ``payload`` is empty.
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_id": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

# Maps columns to WARC header fields. The page id is an extension that other readers ignore.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEAD = re.compile(rb"HTTP/.*?(?:\r?\n\r?\n|\Z)|", re.DOTALL)
_BATCH_BYTES = 4 * 1024 * 1024


def _record_id(*key_columns: str | Column) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same records."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def page_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id is omitted
    from the header. Duplicate rows produce identical records. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit(_NO_URL)).alias("url"),
        lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.sha1(payload).alias("payload_digest"),
        format_string(_HTML_HEAD, length(payload)).cast("binary").alias("http_head"),
        payload.alias("payload"),
    )
    record_id = _record_id("page_id", "url", "date", "payload_digest")
    fields = {"record_type": lit("response"), "record_id": record_id}
    fields |= {
        name: lit(None).cast("string") for name in _FIELDS if name.startswith("refers")
    }
    return captures.withColumns(fields).select(RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Keep one response per payload of at least ``min_bytes`` and convert the rest to revisits.

    The response with the largest page id is kept; ties and null ids are resolved by earliest date,
    then record id. Exact copies of that record also remain responses. New revisits get a new record
    id, and existing revisits are updated to reference the retained response.
    """
    is_response = col("record_type") == "response"
    sort_key = struct(
        col("page_id").isNull(), bitwise_not("page_id"), "date", "record_id", "url"
    )
    candidates = records.where(~is_response | (length("payload") >= min_bytes))
    originals = candidates.groupBy("payload_digest").agg(
        F.min(when(is_response, sort_key)).alias("original"),
        count("*").alias("records"),
    )
    originals = originals.where((col("records") > 1) & col("original").isNotNull())
    originals = materialize_and_free_shuffle(originals.drop("records"))

    joined = join_results(
        records.select(RECORD_SCHEMA.names), originals, "payload_digest", "left"
    )
    original = col("original")
    revisit_id = when(is_response, _record_id("record_id")).otherwise(col("record_id"))
    revisit = {
        "record_type": lit("revisit"),
        "record_id": revisit_id,
        "refers_to_id": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "payload": lit(b""),
    }
    is_duplicate = col("record_id") != original["record_id"]
    updates = {
        name: when(is_duplicate, revisit[name]).otherwise(col(name)) for name in revisit
    }
    return joined.withColumns(updates).select(RECORD_SCHEMA.names)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to.

    If the referenced response is missing, fall back to the response with the same digest and the
    lowest record id. The struct is null for responses and for revisits with no matching payload.
    """
    is_revisit = col("record_type") == "revisit"
    reference = struct("payload_digest", "refers_to_id").alias("reference")
    revisit_refs = materialize_and_free_shuffle(
        records.where(is_revisit).select("payload_digest", reference).distinct()
    )
    responses = records.where(~is_revisit).select(
        "payload_digest", "record_id", struct(*columns).alias("original")
    )
    digests = revisit_refs.select("payload_digest").distinct()
    responses = materialize_and_free_shuffle(
        join_dimension(responses, digests, ["payload_digest"], "semi")
    )

    by_reference = responses.withColumnRenamed("record_id", "refers_to_id").groupBy(
        reference
    )
    first_by_id = min_by("original", "record_id").alias("first")
    fallbacks = responses.groupBy("payload_digest").agg(first_by_id)
    lookup = revisit_refs.join(
        by_reference.agg(F.min("original").alias("named")), "reference", "left"
    )
    lookup = join_dimension(
        lookup, materialize_and_free_shuffle(fallbacks), ["payload_digest"]
    )
    lookup = materialize_and_free_shuffle(
        lookup.select("reference", coalesce("named", "first").alias("original"))
    )
    packed_rows = records.select(reference, struct("*").alias("row"))
    resolved = join_dimension(packed_rows, lookup, ["reference"], "left")
    original = when(col("row.record_type") == "revisit", col("original"))
    return unpack_row(resolved, {"original": original})


def _labelled_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _encode_gzip_member(
    fields: dict[str, str], block: bytes, compress_level: int
) -> bytes:
    """Encode one record as a separate gzip member, so that readers can seek to it."""
    fields = fields | {
        "WARC-Block-Digest": _labelled_digest(sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return gzip.compress(record, compress_level, mtime=0)


def _header_fields(record: dict) -> dict[str, str]:
    fields = {
        field: _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), str(record[column]))
        for column, field in _FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _labelled_digest(
            bytes.fromhex(record["payload_digest"])
        )
    return fields | {"Content-Type": "application/http;msgtype=response"}


def write_archives(records: DataFrame, path: str, compress_level: int = 3) -> None:
    """Write one ``.warc.gz`` file per partition to a new folder, then a ``_SUCCESS`` marker.

    Content lengths and block digests are recomputed. Empty input produces no archive files.
    """
    folder = create_output_folder(records.sparkSession, path)
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            with task_output(
                f"{uri}/archive-{TaskContext.get().partitionId():06}.warc.gz"
            ) as file:
                for record in chain([first_row], rows):
                    block = (record["http_head"] or b"") + (record["payload"] or b"")
                    file.write(
                        _encode_gzip_member(
                            _header_fields(record), block, compress_level
                        )
                    )
        yield from ()

    write_plan = records.select(RECORD_SCHEMA.names).mapInArrow(
        write_partition, "done long"
    )
    write_plan.write.format("noop").mode("append").save()
    folder.write_text("_SUCCESS", "")


def _iter_raw_records(
    stream: io.BufferedReader, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{uri} has {line[:40]!r} where a record should start")
        fields = {}
        while (line := stream.readline()).strip():
            if line[:1] not in b" \t":
                name, _, line = line.partition(b":")
                name = name.decode().lower()
                fields[name] = ""
            fields[name] += line.strip().decode(errors="replace")
        block = stream.read(int(fields.get("content-length", 0)))
        if len(block) != int(fields.get("content-length", -1)):
            raise ValueError(f"{uri} ends inside a record")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {column: fields.get(field.lower()) for column, field in _FIELDS.items()}
    http_head = _HTTP_HEAD.match(block)[0]
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if row["record_type"] == "response":
        row["payload_digest"] = sha1(block[len(http_head) :]).hexdigest()
    elif algorithm == "SHA1":
        row["payload_digest"] = (
            b32decode(digest).hex() if len(digest) == 32 else digest.lower()
        )
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", row["page_id"] or "")
    return row | {
        "page_id": page_id_match and int(page_id_match[0]),
        "http_head": http_head,
        "payload": block[len(http_head) :],
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    Each file is streamed by one task in bounded memory. A corrupt file raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, file_path = task_file_system(uri)
            with io.BufferedReader(
                file_system.open_input_stream(file_path), 1 << 20
            ) as stream:
                for fields, block in _iter_raw_records(stream, uri):
                    if fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(fields, block))
                        buffered_bytes += len(block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def deduplicate_archives(
    spark: SparkSession, source_path: str, target_path: str, min_bytes: int = 1000
) -> None:
    """Deduplicate a folder's response and revisit records by payload and write new archives."""
    write_archives(
        deduplicate(read_archives(spark, source_path), min_bytes), target_path
    )
