"""Web archives: writing pages as WARC files, reading them back, and one index
over all files, ordered by address and time.

Files are cut by size: none holds over 256 MB of records before compression,
unless a single record is larger.  A payload that several captures share is stored once; the others refer to it.
Each file yields a sorted run of index entries.  The runs are dealt to ranges
of addresses, and in each range a loser tree merges them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from merchrank.session import run_folder, stored
from merchrank.sources.tables import table_path

LEAST_SHARED = 0            # bytes from which on equal payloads are stored once
# (most bytes of a record, records in a file), so that a file's size is bounded
FILE_SIZES = [(1 << 16, 1 << 12), (1 << 22, 1 << 6), (1 << 31, 1)]
FIELD_BYTES = 1000          # more than a record's fields take, without its address
ENTRIES_PER_RANGE = 200_000     # index entries that one task merges in memory
END = "\r\n\r\n"
PAGE = "urn:page:"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ENTRY = ("url_key string, captured_at string, page_id long, url string, record_type string, "
          "refers_to long, payload_bytes long, payload_digest string, file string, place long")


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32: 8 groups of 20 bits make 4
    letters each."""
    letters = []
    for group in range(8):
        bits = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_ALPHABET), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def records(pages: DataFrame, least_shared: int = LEAST_SHARED, over: int = 0) -> DataFrame:
    """One WARC record per page as text in ``value``, without its closing blank
    lines.  ``pages`` has page_id, url, html and, if known, captured_at.

    Among equal payloads of ``least_shared`` bytes or more, the largest page_id
    is a response and the others are revisits of it.  NULL html is an empty
    payload.  Rows that repeat the largest page_id are responses too.  Pages
    too short for a record of more than ``over`` bytes are left out.
    """
    when = F.col("captured_at") if "captured_at" in pages.columns else F.current_timestamp()
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    # Grouped and joined as SHA-1 gives it: each letter of the base32 form reads
    # the digest again, and a grouping key would hash the payload for each.
    full = full.withColumn("sha1", F.sha1("html"))
    shared = (full.where(F.octet_length("html") >= least_shared).groupBy("sha1")
              .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("sha1", "keeper"))
    if over:
        # An escaped character of an address takes three bytes.
        most = F.octet_length("html") + 3 * F.coalesce(F.octet_length("url"), F.lit(0)) + FIELD_BYTES
        full = full.where(most > over)
    full = full.join(shared, "sha1", "left").withColumn("digest", base32(F.col("sha1")))
    revisit = F.coalesce(F.col("keeper") != F.col("page_id"), F.col("keeper").isNotNull())
    n = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), n, F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    return full.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.coalesce(
            F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(
            F.lit(f"<{PAGE}"), F.col("keeper").cast("string"), F.lit(">")))),
        line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block,
    ).alias("value"))


def write_archives(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write gzipped WARC files into the new folder ``path``.

    Small and large records go to files of their own, with fewer records the
    larger they are.  Writing the small ones tells whether there are larger
    ones, and only pages long enough for these are then dealt out again.
    """
    size, least = F.octet_length("value"), 0
    for most, number in FILE_SIZES:
        larger = Observation()
        (records(pages, least_shared, least).observe(larger, F.count_if(size > most).alias("n"))
         .where((size > least) & (size <= most))
         .write.mode("append" if least else "errorifexists").option("lineSep", END)
         .option("compression", "gzip").option("maxRecordsPerFile", number).text(path))
        if not larger.get["n"]:
            break
        least = most


def _page_of(field: str | None) -> int | None:
    name = (field or "").removeprefix(f"<{PAGE}").removesuffix(">")
    return int(name) if name.lstrip("-").isdigit() else None


def _url_key(url: str) -> str:
    """The address with its host reversed, so that a site's pages sort together."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """(place in the unzipped file, WARC fields, HTTP fields, payload) for each
    record, one at a time."""

    def fields() -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode("utf-8").rstrip("\r\n"), "")
        return dict(line.partition(": ")[::2] for line in lines)

    place = 0
    while stream.readline():
        warc = fields()
        start = stream.tell()
        http = fields()
        length = int(warc["Content-Length"])
        payload = stream.read(start + length - stream.tell())
        yield place, warc, http, payload
        stream.read(len(END))
        place = stream.tell()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """An index entry for every record of the archives in ``path``; digests of
    responses are computed anew and have to match."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string())
                            for n, t in (c.split() for c in _ENTRY.split(", "))])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                run = []
                stream = gzip.GzipFile(fileobj=io.BytesIO(memoryview(content.as_buffer())))
                for place, warc, http, payload in read_records(io.BufferedReader(stream)):
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if warc["WARC-Type"] == "response":
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if found != digest:
                            raise ValueError(f"{name}: damaged payload at {place}")
                    url = warc.get("WARC-Target-URI")
                    run.append((_url_key(url or ""), warc["WARC-Date"],
                                _page_of(warc["WARC-Record-ID"]), url, warc["WARC-Type"],
                                _page_of(warc.get("WARC-Refers-To")), int(http["Content-Length"]),
                                digest, name.as_py(), place))
                run.sort(key=_order)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, r)) for r in run], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(entries, _ENTRY)


def _order(entry: tuple) -> tuple:
    key, time, page = entry[:3]
    return key, time, page is not None, page or 0


def merged(runs: list[Iterable], order: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: every inner node keeps the loser of
    its match, so the next winner costs one match per level."""
    sources = [iter(r) for r in runs]
    k = len(sources)
    heads = [next(s, None) for s in sources]

    def rank(i: int) -> tuple:
        return (2,) if heads[i] is None else (1, order(heads[i]), i)

    ranks = [*map(rank, range(k)), (0,)]    # the last one wins all matches at first
    losers = [k] * max(k, 1)

    def play(i: int) -> None:
        node = (i + k) // 2
        while node:
            if ranks[losers[node]] < ranks[i]:
                losers[node], i = i, losers[node]
            node //= 2
        losers[0] = i

    for i in range(k - 1, -1, -1):
        play(i)
    while k and heads[best := losers[0]] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        ranks[best] = rank(best)
        play(best)


def capture_histories(index: DataFrame) -> DataFrame:
    """The index entries of all files in one order: by url_key, captured_at and
    page_id, within and across partitions.

    A task merges one range of them in memory.  There are more ranges the more
    entries there are, and captures of one address can fall into several.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        names = table.schema.names
        keys = [table[n].to_pylist() for n in ("url_key", "captured_at", "page_id")]
        runs: dict[str, list[tuple]] = {}
        for i, (file, *key) in enumerate(zip(table["file"].to_pylist(), *keys)):
            runs.setdefault(file, []).append((*key, i))
        order = [e[-1] for e in merged(list(runs.values()), _order)]
        yield from table.take(pa.array(order, pa.int64())).select(names).to_batches(10_000)

    keys = ["url_key", "captured_at", "page_id"]
    ranges = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 -(-index.count() // ENTRIES_PER_RANGE))
    return (index.repartitionByRange(ranges, *keys).sortWithinPartitions("file", *keys)
            .mapInArrow(merge, _ENTRY))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to an archive and read all archives back: page_id,
    payload_bytes, payload_digest, record_type and refers_to, in the order of
    the merged index."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables, "pages")), path)
    history = capture_histories(stored(read_index(spark, path), "index"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
