"""Web archives (WARC 1.1) without repeated payloads.

Pages are written as WARC records: the first page with a payload becomes a
``response``, every later one a ``revisit`` that names that response and holds no
payload.  Which is which is settled on headers alone, so payloads are not
shuffled by their digest and a page with very many copies is no hot spot.

Archives are written and read as gzipped text whose lines end with the two empty
lines that close a WARC record.  A gzipped file is read by one task from start to
end, record after record, so archives of any size pass in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.tables import stored

END = "\r\n\r\n"  # ends a record's header, and again the record
SMALLEST_REVISIT = 100  # bytes; a smaller payload is cheaper than a reference to it
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "record_type string, page_id bigint, url string, payload_digest string, refers_to bigint, payload binary"


def resolve_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of the pages whose payload
    an earlier page has too.

    ``pages`` has ``page_id`` and ``html``.  The earliest page is that of smallest
    ``page_id``; payloads under ``smallest`` bytes are never repeats.
    """
    headers = pages.where(F.octet_length("html") >= smallest).select("page_id", F.sha2("html", 256).alias("payload_digest"))
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
    # Only digests that occur again are joined to the headers.
    repeated = originals.where("refers_to < _last").drop("_last")
    return headers.join(repeated, "payload_digest").where("page_id > refers_to").distinct()


def _record_id(page: Column) -> Column:
    digits = F.md5(F.concat(F.lit("page "), page.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _url_text(url: Column) -> Column:
    """A URL that cannot break a header line: white space percent-encoded."""
    for character, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        url = F.replace(url, F.lit(character), F.lit(code))
    return url


def _record(payload: Column, digest: Column, original: Column) -> Column:
    """A page's whole WARC record but for the two empty lines after it."""
    revisit = original.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit(END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.uuid()))),
        _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", _url_text(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        _field("WARC-Refers-To", _record_id(original)),
        _field("WARC-Profile", F.when(revisit, _PROFILE)),
        _field("Page-ID", F.col("page_id").cast("string")),
        _field("Refers-To-Page-ID", original.cast("string")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, smallest: int = SMALLEST_REVISIT) -> None:
    """Write one WARC record for each page into gzipped archives in folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A
    null text is an empty payload, a null URL leaves its header out, and white
    space in URLs is percent-encoded.  Rows repeated with the ``page_id`` of a
    response are responses as well.  An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"))
    marked = keyed.join(resolve_revisits(pages, smallest), ["page_id", "payload_digest"], "left")
    records = marked.select(_record(F.col("html"), F.col("payload_digest"), F.col("refers_to")).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _fields(header: bytes) -> dict[str, str]:
    """Header fields by their name in lower case."""
    lines = (line.partition(b":") for line in header.split(b"\r\n")[1:])
    return {name.strip().lower().decode(): value.strip().decode() for name, _, value in lines}


class _Records:
    """Cuts the records out of an archive that arrives piece by piece."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.missing = 0  # bytes that the record begun still needs
        self.fields: dict[str, str] = {}

    def add(self, piece: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        """The records that a piece completes, each with its fields and block."""
        self.pieces.append(piece)
        self.missing -= len(piece)
        while self.missing <= 0:
            held = b"".join(self.pieces)
            if self.fields:
                size = int(self.fields["content-length"])
                yield self.fields, held[:size]
                held, self.fields = held[size + len(END) :], {}
            header, end, rest = held.lstrip(b"\r\n").partition(END.encode())
            if not end:
                self.pieces, self.missing = [held], 1
                return
            self.fields = _fields(header)
            self.pieces, self.missing = [rest], int(self.fields["content-length"]) + len(END) - len(rest)


def _page_row(fields: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["warc-type"] == "revisit"
    return (
        fields["warc-type"],
        number("page-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        number("refers-to-page-id"),
        None if revisit else block.partition(END.encode())[2],
    )


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(f.split() for f in _READ.split(", ")))
    arrow = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, arrow[t]) for n, t in zip(names, types)])
    file, records, rows, held = None, _Records(), [], 0
    for batch in batches:
        for path, line in zip(batch["path"], batch["value"]):
            if path.as_py() != file:  # a record cut off at the end of a file ends there
                file, records = path.as_py(), _Records()
            for fields, block in records.add(line.as_py() + END.encode()):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_page_row(fields, block))
                    held += len(block)
            if held > 2**24 or len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of the gzipped archives in folder ``path``.

    Revisits have no payload; ``refers_to`` is the ``page_id`` of their response.
    """
    lines = spark.read.option("lineSep", END).text(path)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value")).mapInArrow(_parsed, _READ)


def payload_headers(records: DataFrame) -> DataFrame:
    """Every record's ``payload_bytes`` and ``payload_digest``, without the payload.

    Both are measured on the payload of a response.  A revisit gets those of the
    response that it refers to; nulls if the archives lack it.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    size = F.octet_length("payload").cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    headers = stored(records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to"), "warc-headers")
    responses, revisits = headers.where("record_type = 'response'"), headers.where("record_type = 'revisit'")
    originals = responses.groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    resolved = revisits.drop("payload_bytes").join(originals, ["refers_to", "payload_digest"], "left")
    return responses.select(*columns).unionAll(resolved.select(*columns))
