"""Write web pages as WARC files and read them back.

A page whose bytes equal those of an earlier page is written as a revisit record
that names it.  Reading is split by byte ranges.  The start of a record can only be
recognised by its first line, which may also stand inside a page, so each task lists
all candidates of its range with the place after the last record that follows from
them.  Pointer jumping from the start of each file then tells where the true records
of every range begin.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.session import materialize

MAGIC = b"WARC/1.0\r\n"
GAP = "\r\n\r\n"  # ends a header, and follows every record
RANGE_BYTES = 32 << 20
READ_BYTES = 4 << 20
# Ranges are read by a task each up to this many tasks; beyond it tasks read several.
READ_TASKS = 20_000
# Repeated pages are looked up by broadcast up to this many (about 100 bytes each); beyond it all pages are shuffled by digest.
BROADCAST_REPEATED = 500_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _header(*lines: tuple[str, Column | str]) -> Column:
    """``name: value`` lines; a NULL value gives an empty one, and line ends in values are escaped."""
    escaped = lambda v: F.replace(F.replace(F.coalesce(v.cast("string"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{n}: "), escaped(v if isinstance(v, Column) else F.lit(v))) for n, v in lines])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per row to new WARC files in the folder ``path``.

    Of rows with equal html of at least ``min_revisit_bytes`` bytes the one with the
    smallest id is a response and the others are revisits of it; repeated rows with
    that id are responses too.  NULL html is empty; rows with a NULL id are responses.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    shared = rows.where((F.col("bytes") >= min_revisit_bytes) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    repeated = materialize(shared.where("pages > 1").select("digest", "first"), "archive_repeated")
    placed = rows.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_REPEATED else repeated, "digest", "left")
    revisit = F.col("id") > F.col("first")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(GAP))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    common = [("WARC-Record-ID", urn("id")), ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", F.col("url")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", F.octet_length("block"))]
    again = [("WARC-Type", "revisit"), ("WARC-Refers-To", urn("first")), ("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")]
    header = F.when(revisit, _header(*again, *common)).otherwise(_header(("WARC-Type", "response"), *common))
    record = F.concat(F.lit(MAGIC.decode()), header, F.lit(GAP), "block")
    placed.withColumn("block", block).select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _open(path: str) -> BinaryIO:
    from pyarrow import fs

    if path.startswith("file:"):
        return open("/" + path[5:].lstrip("/"), "rb")
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str] | None:
    """A record header's fields by lower-case name; None if these bytes are no header with a length."""
    lines = head.split(b"\r\n")[1:]
    fields = {n.strip().lower(): v.strip() for n, _, v in (line.decode("utf-8", "replace").partition(":") for line in lines)}
    return fields if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""), re.ASCII) else None


def _record_at(file: BinaryIO, at: int, ready: bytes = b"") -> tuple[dict[str, str] | None, int, int]:
    """(fields, start of the block, start of the next record) of the record at ``at``; ``ready``: bytes known to stand there.

    The fields are None if no record can be read; what would be its header still has an end, at the file's end at the latest.
    """
    head, seen = bytearray(ready), 0
    while (end := head.find(GAP.encode(), seen)) < 0:
        seen = max(0, len(head) - len(GAP) + 1)
        file.seek(at + len(head))
        more = file.read(min(max(len(head), 1 << 12), READ_BYTES))
        head += more
        if not more or not head.startswith(MAGIC):
            return None, at + len(head), 0
    block = at + end + len(GAP)
    if not head.startswith(MAGIC) or (fields := _fields(bytes(head[:end]))) is None:
        return None, block, 0
    return fields, block, block + int(fields["content-length"]) + len(GAP)


def candidate_exits(file: BinaryIO, begin: int, end: int) -> list[tuple[int, int]]:
    """(place, exit) of what looks like a record in [begin, end): the first place at or after ``end`` that its chain of records reaches."""
    found: list[tuple[int, int]] = []
    at, keep, header_end = begin, b"", begin
    while at < end:
        file.seek(at)
        data = keep + file.read(min(READ_BYTES, end + len(MAGIC) - 1 - at))
        base = at - len(keep)
        for m in re.finditer(re.escape(MAGIC), data):
            place = base + m.start()
            # a true record follows a gap, so none starts inside what looks like a header
            if header_end <= place < end:
                fields, header_end, following = _record_at(file, place, data[m.start() : m.start() + (1 << 12)])
                if fields is not None:
                    found.append((place, following))
        at += READ_BYTES
        keep = data[-(len(MAGIC) - 1) :]
    exits: dict[int, int] = {}
    for place, following in reversed(found):  # a chain leads only forward
        if following >= end:
            exits[place] = following
        elif following in exits:
            exits[place] = exits[following]
    return sorted(exits.items())


def records_from(file: BinaryIO, begin: int, end: int) -> Iterator[tuple]:
    """The records that start in [begin, end), one after another from a true start."""
    while begin < end:
        fields, block, following = _record_at(file, begin)
        if fields is None:
            raise ValueError(f"no record can be read at {begin}, where one has to start")
        file.seek(block)
        left, http, digest, size = following - len(GAP) - block, b"", hashlib.sha1(), None
        announced = None
        while left > 0:
            data = file.read(min(left, READ_BYTES))
            if not data:
                raise EOFError(f"the record at {begin} is cut off")
            left -= len(data)
            if size is None:  # still in the HTTP header
                http += data
                if (gap := http.find(GAP.encode())) < 0:
                    continue
                length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http[:gap])
                announced = int(length[1]) if length else None
                data, size = http[gap + len(GAP) :], 0
            digest.update(data)
            size += len(data)
        number = lambda name: int(m[1]) if (m := re.search("urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
        revisit = fields.get("warc-type") == "revisit"
        name = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base64.b32encode(digest.digest()).decode()
        yield number("warc-record-id"), fields.get("warc-target-uri"), announced if revisit else size or 0, name, fields.get("warc-type"), number("warc-refers-to")
        begin = following


def _range_starts(links: DataFrame, ranges: DataFrame, files: DataFrame) -> DataFrame:
    """(path, place): the first true record of every range that has one.

    ``links`` lead from candidates to exits.  In each round what is reached grows by
    one jump, and the jumps double in length.
    """
    heads = links.select("path", F.col("exit").alias("place")).union(files.select("path", F.lit(0).cast("long"))).distinct()
    jumps = materialize(links.join(heads, ["path", "place"]), "archive_jumps")
    reached, size = materialize(files.select("path", F.lit(0).cast("long").alias("place")), "archive_starts"), 0
    while (now := reached.count()) > size:
        size = now
        reached = materialize(reached.union(reached.join(jumps, ["path", "place"]).select("path", "exit")).distinct(), "archive_starts")
        ahead = jumps.select("path", F.col("place").alias("exit"), F.col("exit").alias("beyond"))
        jumps = materialize(jumps.join(ahead, ["path", "exit"], "left").select("path", "place", F.coalesce("beyond", "exit").alias("exit")), "archive_jumps")
    return reached


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every record of the WARC files in ``path``.

    Size and digest are those of the page's bytes: computed for responses, and as the
    record states them for revisits, which hold none.  Empty files have no records.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                with _open(r.path) as file:
                    yield pd.DataFrame([(r.path, *link) for link in candidate_exits(file, r.begin, r.end)], columns=["path", "place", "exit"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                with _open(r.path) as file:
                    rows = pd.DataFrame(records_from(file, r.place, r.end), columns=names, dtype=object)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [field.split()[0] for field in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = materialize(files.select("path", "length", begins.alias("begin")).withColumn("end", F.least("length", F.col("begin") + range_bytes)), "archive_ranges")
    # a number of tasks of its own: by the size of its rows, which only name ranges, Spark would join them all into one task
    tasks = min(max(ranges.count(), 1), READ_TASKS)
    spread = ranges.repartition(tasks, "path", "begin")
    links = materialize(spread.mapInPandas(scan, "path string, place long, exit long"), "archive_links")
    starts = _range_starts(links, ranges, files)
    begin = F.col("place") - F.col("place") % range_bytes
    placed = starts.withColumn("begin", begin).join(ranges, ["path", "begin"]).groupBy("path", "begin", "end").agg(F.min("place").alias("place"))
    return placed.repartition(tasks, "path", "begin").mapInPandas(parse, schema)
