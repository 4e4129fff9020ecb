"""Read and write web archives (WARC 1.1) with payload deduplication.

Among captures with the same payload, one is a ``response`` record and the rest are ``revisit`` records referring to it.
Only headers are shuffled by payload digest. A *records* DataFrame has the columns in ``FIELDS`` plus ``payload``.
"""

import datetime
import gzip
import io
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.columns import let
from cartage.llm.rows import with_copy_index
from cartage.llm.tables import read_corpus_table
from cartage.operators.joins import lookup_join, bloom_filter_matches, sparse_left_join
from cartage.runtime import materialize, new_scratch_path
from cartage.sources.storage import Storage

# Maps each record column to its WARC header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# WARC requires a target URI, so null URLs are written as this placeholder.
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 8 * 2**20


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32."""

    def to_base32hex(hex_digits: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(hex_digits, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    return F.translate(
        let(F.sha1(payload), to_base32hex),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def build_deduplicated_records(
    pages_df: DataFrame,
    captured_at: datetime.datetime | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Build one record with new headers for each row of ``page_id``, ``url`` and ``html`` (string or binary).

    Payloads of at least ``min_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes the response,
    with nulls last and ties broken by URL. Each duplicate row gets its own record and id. Null ``html`` becomes an
    empty payload, large payloads are not truncated, other columns are ignored, and empty input gives no records.
    """
    date = (
        (captured_at or datetime.datetime.now(datetime.UTC))
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    capture_key = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.xxhash64(payload).alias("version"),
    )
    captures_df = pages_df.select(
        capture_key.alias("capture"),
        payload.alias("payload"),
        payload_digest(payload).alias("payload_digest"),
    )
    headers_df = materialize(
        with_copy_index(
            captures_df.select(
                "capture", "payload_digest", F.length("payload").alias("size")
            )
        )
    )

    sort_key = F.struct(
        F.col("capture.page_id").isNull().alias("has_no_id"), "capture", "copy"
    )
    digests_df = headers_df.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("captures")
    )
    duplicates_df = lookup_join(
        headers_df,
        materialize(digests_df.where("captures > 1")),
        ["payload_digest"],
        "inner",
    )
    is_revisit = (F.col("size") >= min_bytes) & (F.col("original") != sort_key)
    duplicates_df = materialize(
        duplicates_df.select(
            "capture",
            "copy",
            "payload_digest",
            F.when(is_revisit, F.col("original")).alias("original"),
        )
    )

    duplicate_keys_df = duplicates_df.where("copy = 0").select("capture", "copy")
    unique_df = (
        sparse_left_join(captures_df, duplicate_keys_df, "capture")
        .where(F.col("copy").isNull())
        .fillna({"copy": 0})
    )
    originals_df = duplicates_df.where("original IS NULL")
    revisits_df = duplicates_df.where("original IS NOT NULL")
    payloads_df = bloom_filter_matches(
        captures_df.drop("payload_digest"), originals_df, "capture"
    ).dropDuplicates(["capture"])
    combined_df = (
        originals_df.join(payloads_df, "capture")
        .unionByName(unique_df, True)
        .unionByName(revisits_df, True)
    )

    def when_revisit(value: Column) -> Column:
        return F.when(F.col("original").isNotNull(), value)

    return combined_df.select(
        when_revisit(F.lit("revisit")).otherwise("response").alias("record_type"),
        _record_id("capture", "copy", date).alias("record_id"),
        F.lit(date).alias("date"),
        "capture.url",
        "capture.page_id",
        "payload_digest",
        when_revisit(_record_id("original.capture", "original.copy", date)).alias(
            "refers_to_id"
        ),
        F.col("original.capture.url").alias("refers_to_url"),
        when_revisit(F.lit(date)).alias("refers_to_date"),
        "payload",
    )


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, as one ``.warc.gz`` file per task with one gzip member per record.

    Spark's text writer commits the files, so failed or duplicate task attempts leave no extra output. The writer
    appends a line separator to every row, so it is set to the zero byte that ends each gzip member anyway.
    """
    is_revisit = F.col("record_type") == "revisit"
    block = F.concat(
        F.lit(_HTTP_HEAD), F.coalesce(F.when(~is_revisit, F.col("payload")), F.lit(b""))
    )
    headers = {field: F.col(name).cast("string") for name, field in FIELDS.items()} | {
        FIELDS["url"]: F.coalesce("url", F.lit(_PLACEHOLDER_URL)),
        FIELDS["payload_digest"]: F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{field}: "), _escape_newlines(value))
        for field, value in headers.items()
    )
    record = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")).cast(
            "binary"
        ),
        block,
        F.lit(b"\r\n\r\n"),
    )
    records.select(
        F.arrow_udf(_to_gzip_members, "binary")(record).cast("string")
    ).write.text(output_dir, compression="none", lineSep="\0")
    storage = Storage(records.sparkSession)
    for name in storage.names(output_dir):
        if name.endswith(".txt"):
            storage.move(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory's ``.warc`` and ``.warc.gz`` files, failing on corrupt ones.

    A response's digest is computed from its stored payload. A revisit keeps its declared digest and has a null
    payload.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter="*.{warc,warc.gz}")
        .select("path", "content")
    )
    parsed_df = files_df.mapInArrow(
        _parse_archives,
        ", ".join(f"{name} string" for name in FIELDS) + ", payload binary",
    )
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return parsed_df.withColumns(
        {
            "url": F.nullif("url", F.lit(_PLACEHOLDER_URL)),
            "page_id": F.col("page_id").try_cast("bigint"),
            "payload_digest": F.coalesce(
                payload_digest(F.col("payload")), declared_digest
            ),
        }
    )


def resolve_revisits(
    records: DataFrame, shared: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``shared`` columns and ``refers_to`` page id from the first response with the same digest.

    Revisits without a matching response get nulls. ``records`` is scanned several times, so it should be materialized.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses_df = records.where(~is_revisit)
    revisits_df = records.where(is_revisit).drop(*shared)
    sort_key = F.struct(
        F.col("page_id").isNull(), F.col("page_id").alias("refers_to"), *shared
    )
    originals_df = (
        bloom_filter_matches(responses_df, revisits_df, "payload_digest")
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"))
    )
    originals_df = materialize(
        originals_df.select(
            "payload_digest", *(f"original.{name}" for name in ("refers_to", *shared))
        )
    )
    return responses_df.unionByName(
        lookup_join(revisits_df, originals_df, ["payload_digest"]),
        allowMissingColumns=True,
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        build_deduplicated_records(read_corpus_table(spark, data_dir, "pages")),
        archive_dir,
    )
    size = F.length("payload").cast("bigint").alias("payload_bytes")
    headers_df = materialize(
        read_archives(spark, archive_dir).select(
            "page_id", size, "payload_digest", "record_type"
        )
    )
    return resolve_revisits(headers_df, shared=["payload_bytes"])


def _record_id(capture_col: str, copy_col: str, date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same record ids."""
    name_hash = F.md5(F.concat_ws(" ", F.to_json(capture_col), copy_col, F.lit(date)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte.

    For records of 16 MiB or more the last byte can be nonzero, in which case an empty member is appended first.
    """
    members = (zlib.compress(record.as_buffer(), wbits=31) for record in records)
    return pa.array(
        [
            (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.string()) for name in FIELDS), ("payload", pa.binary())]
    )
    rows, buffered_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"], batch["content"], strict=True)
    ):
        for headers, block in _iter_records(path.as_py(), content.as_py()):
            row = {name: headers.get(field.lower()) for name, field in FIELDS.items()}
            if row["record_type"] in ("response", "revisit"):
                rows.append(
                    row
                    | {
                        "payload": (
                            block.partition(b"\r\n\r\n")[2]
                            if row["record_type"] == "response"
                            else None
                        )
                    }
                )
                buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase field name, and its content block."""
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
        if path.endswith(".gz")
        else io.BytesIO(content)
    )
    for version_line in filter(bytes.strip, stream):
        lines = (
            line.partition(":")
            for line in iter(
                lambda: stream.readline().decode(errors="replace").strip(), ""
            )
        )
        headers = {name.lower(): value.strip() for name, _, value in lines}
        content_length = headers.get("content-length", "")
        if not (
            version_line.startswith(b"WARC/")
            and content_length.isdecimal()
            and len(block := stream.read(int(content_length))) == int(content_length)
        ):
            raise ValueError(f"{path} has a damaged record.")
        yield headers, block
