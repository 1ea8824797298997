"""Web captures in WARC files, and one ordered index over all of them.

Archives are written and read by Spark. Reading an archive gives a run: the
entries of its records, sorted by address, time and record. All runs are then
merged externally: they are cut at common boundaries, and the parts between two
boundaries meet in one task, where a loser tree merges them. Each range is
sorted in itself and against the others, so captures of one address follow one
another in time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import scratch_path
from ..sources.tables import read_table
from .binary_files import read_binary_files, write_binary_files
from .chunks import materialize, pack_table, unpack_table

#: Entries of a run that are stored together and give one key to choose boundaries from.
BLOCK_ROWS = 2000
ENTRY = ("url_key string, captured string, page_id long, url string, record_type string, "
         "payload_bytes long, payload_digest string, refers_to long, file string, place long")
#: What the index is ordered by.
KEY = ("url_key", "captured", "file", "place")


def write_archives(pages: DataFrame, path: str, smallest: int = 100,
                   records_per_file: int = 4000) -> None:
    """Write a WARC record for each page (page_id, url, html and, if present, captured).

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the smallest
    page_id is a response, and the others are revisits that name it. A null html is an
    empty payload and a null url gives a record without an address. Pages without a
    page_id never serve as the response of others. ``captured`` is a timestamp; without
    it, the time of writing stands in. Files are compressed as a whole.
    """
    payload = F.coalesce("html", F.lit(""))
    captured = F.col("captured") if "captured" in pages.columns else F.current_timestamp()
    pages = pages.select("page_id", "url", payload.alias("html"), captured.alias("captured"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    shared = pages.where(F.col("size") >= smallest).groupBy("digest").agg(
        F.count("*").alias("pages"), F.min("page_id").alias("response")).where("pages > 1")
    pages = pages.join(shared.select("digest", "response"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.col("response").isNotNull())
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    # White space would end the header line, so it is percent-encoded.
    address = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.regexp_replace("url", "%", "%25"), "\r", "%0D"), "\n", "%0A"), " ", "%20")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(
            F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("response")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              "identical-payload-digest")),
        # An extension field: a revisit has no payload of its own to measure.
        F.concat(F.lit("Payload-Length: "), F.col("size")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))))
    record = F.concat(header, F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    write_binary_files(pages.select(record.alias("record")), "record", path, "\r\n\r\n",
                       records_per_file, compression="gzip")


def url_key(url: str | None) -> str:
    """An address with its host's labels reversed, so that a site's pages stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not an address by the rules; sorted as it is
        return url
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return (host + (f":{port}" if port not in (None, 80, 443) else "") + ")"
            + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")).lower()


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """The records of a compressed archive: header fields, payload, and place in the file."""
    with gzip.open(io.BytesIO(content)) as archive:
        while True:
            place = archive.tell()
            if not archive.readline():
                return
            fields = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                field, _, value = line.decode().partition(": ")
                fields[field] = value
            payload = archive.read(int(fields["Content-Length"]))
            if archive.read(4) != b"\r\n\r\n":
                raise ValueError(f"the record at {place} doesn't end where it says")
            yield fields, payload, place


def _entry(file: str, fields: dict[str, str], payload: bytes, place: int) -> dict:
    page = lambda field: (int(x) if (x := fields[field][len("<urn:page:"):-1]) else None) \
        if field in fields else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{file}: the payload at {place} doesn't match its digest")
    url = fields.get("WARC-Target-URI")
    for mark, code in ((" ", "%20"), ("\n", "%0A"), ("\r", "%0D"), ("%", "%25")):
        url = url and url.replace(code, mark)
    return {"url_key": url_key(url), "captured": fields["WARC-Date"], "page_id": page("WARC-Record-ID"),
            "url": url, "record_type": kind,
            "payload_bytes": len(payload) if kind == "response" else int(fields["Payload-Length"]),
            "payload_digest": digest, "refers_to": page("WARC-Refers-To"), "file": file, "place": place}


def _key(entry: dict) -> tuple:
    return tuple(entry[x] for x in KEY)


def merge_runs(runs: list[Iterator[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison a level for each entry.

    Inner nodes keep the loser of their match, and the winner moves up. When the winner is
    taken, only the matches on its own path are played again.
    """
    count = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [None if x is None else _key(x) for x in heads]
    beats = lambda a, b: keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while keys[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = None if heads[best] is None else _key(heads[best])
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives at ``path`` in one order.

    Returns an entry per record, with ``range`` and ``rank``: ordered by these two, entries
    are sorted by url_key, then time, then place. Every payload is checked against its
    digest. An address captured very often spans several ranges.
    """
    arrow = to_arrow_schema(StructType.fromDDL(ENTRY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                entries = sorted((_entry(file, *x) for x in read_records(content.as_py())), key=_key)
                for at in range(0, len(entries), BLOCK_ROWS):
                    block = entries[at:at + BLOCK_ROWS]
                    yield pa.RecordBatch.from_pylist([{
                        "file": file, "first": dict(zip(KEY, _key(block[0]))),
                        "block": pack_table(pa.Table.from_pylist(block, arrow))}], stored)

    schema = StructType.fromDDL("file string, first struct<url_key:string,captured:string,"
                                "file:string,place:long>, block binary")
    stored = to_arrow_schema(schema)
    blocks = materialize(read_binary_files(spark, path).mapInArrow(run, schema), "runs")
    # One boundary per merge task, at most as many as there are shuffle partitions.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heads = blocks.select("first").repartitionByRange(tasks, "first").groupBy(
        F.spark_partition_id().alias("part")).agg(F.min("first").alias("first"))
    bounds = sorted(tuple(x["first"]) for x in heads.collect())[1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["file", "block"]).to_pylist():
                entries = unpack_table(row["block"]).to_pylist()
                places = [bisect_right(bounds, _key(x)) for x in entries]
                for part in sorted(set(places)):
                    low, high = places.index(part), len(places) - places[::-1].index(part)
                    yield pa.RecordBatch.from_pydict({
                        "range": pa.array([part], pa.int64()), "file": pa.array([row["file"]]),
                        "block": pa.array([pack_table(pa.Table.from_pylist(entries[low:high], arrow))],
                                          pa.binary())})

    def merge(segments: pa.Table) -> pa.Table:
        runs: dict[str, list] = {}
        for row in segments.to_pylist():
            runs.setdefault(row["file"], []).append(unpack_table(row["block"]))
        first = lambda table: _key(table.slice(0, 1).to_pylist()[0])
        merged = list(merge_runs([
            (entry for table in sorted(tables, key=first) for entry in table.to_pylist())
            for tables in runs.values()]))
        table = pa.Table.from_pylist(merged, arrow)
        return table.append_column("range", pa.array([segments["range"][0].as_py()] * len(merged), pa.int64())
                                   ).append_column("rank", pa.array(range(len(merged)), pa.int64()))

    return blocks.mapInArrow(cut, "range long, file string, block binary").groupBy(
        "range").applyInArrow(merge, f"{ENTRY}, range long, rank long")


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return index_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to")
