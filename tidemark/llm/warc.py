"""Writes pages as WARC archives and reads archives of any size back in parallel.

Records begin with the same words, but a payload may hold these too. Every
task therefore reports each place where a record could begin and where the next
would then follow. From the start of a file these links are followed, twice as
far each time. Only records on that chain are real.
"""

import base64
import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.staging import staged

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"
CANDIDATES = ("file string, split bigint, at bigint, size bigint, next bigint, type string, id string, refers_to string, "
              "bytes bigint, digest string, whole boolean")


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", key: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """One record per row of ``pages`` in the WARC files of ``folder``, which must be new.

    Of the rows with equal payloads, the one with the largest key is stored in
    full and the others refer to it. Rows that repeat a key as well are all
    stored in full. A null payload counts as empty. Null keys are an error.
    """
    rows = pages.select(F.when(pages[key].isNull(), F.raise_error(F.lit("a page has no id"))).otherwise(pages[key])
                        .cast("bigint").alias("k"), F.regexp_replace(F.coalesce(pages[url], F.lit("")), r"[\x00-\x20]", "%20").alias("u"),
                        F.coalesce(pages[html], F.lit("")).alias("p"))
    rows = rows.withColumn("sha1", F.sha1(F.col("p").cast("binary")))
    # Only payloads that occur repeatedly need a look-up, so single ones are written where they are read.
    repeated = staged(rows.groupBy("sha1").agg(F.max("k").alias("first"), F.min("k").alias("_l"))
                      .where("_l < first").select("sha1", "first"), "repeated-payloads")
    rows = rows.join(repeated, "sha1", "left").withColumn("revisit", F.col("first") > F.col("k"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("p").cast("string"), F.lit(END))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("p")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("k").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("u")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("sha1"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    record_ends = {"lineSep": END}  # the writer ends each row as WARC ends each record
    rows.select(record.alias("value")).write.options(**record_ends).text(folder)


def _base32(column: str) -> Column:
    """Base32 text of a column with 40 hexadecimal digits: each five bits are one of 32 characters."""
    five = lambda i: F.expr(f"cast(conv(substr({column}, {i + 1}, 5), 16, 10) as int)")  # 20 bits, four characters
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(*[F.substring(letters, F.shiftright(five(i), shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for i in range(0, 40, 5) for shift in (15, 10, 5, 0)])


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """(part, file, split): what stands between places where a record could begin, in file order within a split."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"))


def _positioned(batches) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, split, place counted from the split's first part, part)."""
    current, at = None, 0
    for batch in batches:
        for part, file, split in zip(*(batch.column(name).to_pylist() for name in ("part", "file", "split"))):
            if current != (file, split):
                current, at = (file, split), 0
            yield file, split, at, part
            at += len(part) + len(MAGIC)


def read_record(part: bytes) -> tuple:
    """next (where the following record's part starts, counted from this one), type, id, refers_to, payload bytes, digest and whether all is there.

    ``part`` is what follows the opening words. All are null if it is no record.
    """
    head, gap, rest = part.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
    length = fields.get(b"content-length", b"")
    if not gap or not re.fullmatch(rb"\d{1,18}", length):
        return None, None, None, None, None, None, False
    length, text = int(length), lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    end, whole = len(head) + 4 + length, length <= len(rest)
    kind, size, digest = text(b"warc-type"), None, None
    if whole:
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if kind == "revisit":
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size, digest = int(told[1]) if told else None, (text(b"warc-payload-digest") or "").removeprefix("sha1:")
    return end + len(END) + len(MAGIC), kind, text(b"warc-record-id"), text(b"warc-refers-to"), size, digest, whole


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(file, at, type, id, refers_to, bytes, digest) of every real record, digests taken from what was read.

    A revisit has the size and digest of the payload that it refers to. A file
    that breaks off ends with its last whole link; an empty folder gives no row.
    """
    import pyarrow as pa

    names = [c.split()[0] for c in CANDIDATES.split(", ")]

    def report(batches):
        rows = []
        for file, split, at, part in _positioned(batches):
            next_, *record = read_record(part)
            rows.append((file, split, at, len(part) + len(MAGIC), None if next_ is None else at + next_, *record))
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    kinds = [pa.string(), *[pa.int64()] * 4, *[pa.string()] * 3, pa.int64(), pa.string(), pa.bool_()]
    _batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    parts = staged(_parts(spark, folder).mapInArrow(report, CANDIDATES), "record-candidates")

    # A split's first part stands where the parts of earlier splits end.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = parts.groupBy("file", "split").agg(F.sum("size").alias("size")).select(
        "file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0).cast("bigint")).alias("base"))
    parts = parts.join(splits, ["file", "split"]).withColumns(
        {"start": F.col("base") + F.col("at"), "next": F.col("base") + F.col("next")})
    real = _reachable(parts.where("next IS NOT NULL").select("file", F.col("start").alias("a"), F.col("next").alias("b")))
    records = parts.join(real.withColumnRenamed("a", "start"), ["file", "start"])
    return _completed(spark, folder, parts, staged(records, "archive-records"))


def _reachable(links: DataFrame) -> DataFrame:
    """(file, a) of all places on the chain of links (file, a, b) that begins at the start of each file."""
    links = staged(links, "record-links")
    reached, n = staged(links.where(F.col("a") == len(MAGIC)).select("file", "a"), "reached-records"), -1
    while (now := reached.count()) > n:
        n = now
        further = reached.join(links, ["file", "a"]).select("file", F.col("b").alias("a"))
        places = links.select("file", "a")
        reached = staged(reached.unionAll(further.join(places, ["file", "a"])).distinct(), "reached-records")
        ahead = links.toDF("file", "b", "c")
        links = staged(links.join(ahead, ["file", "b"], "left").select("file", "a", F.coalesce("c", "b").alias("b")),
                       "record-links")
    return reached


def _completed(spark: SparkSession, folder: str, parts: DataFrame, records: DataFrame) -> DataFrame:
    """``records``, of which those whose payload holds the opening words are put together from their parts."""
    columns = ["file", F.col("start").alias("at"), "type", "id", "refers_to", "bytes", "digest"]
    broken = records.where("NOT whole").select("file", "start", F.col("start").alias("a"), F.col("next").alias("stop"))
    if broken.isEmpty():
        return records.select(*columns)
    latest = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    inside = (parts.select("file", "split", "at", "start").join(broken.select("file").distinct(), "file", "left_semi")
              .join(broken, ["file", "start"], "left")
              .withColumns({"a": F.last("a", True).over(latest), "stop": F.last("stop", True).over(latest)})
              .where("start < stop"))

    def positioned(batches):
        import pyarrow as pa

        for file, split, at, part in _positioned(batches):
            yield pa.RecordBatch.from_pylist([{"file": file, "split": split, "at": at, "part": part}])

    texts = _parts(spark, folder).mapInArrow(positioned, "file string, split bigint, at bigint, part binary")
    pieces = inside.join(texts, ["file", "split", "at"]).groupBy("file", "a").agg(
        F.sort_array(F.collect_list(F.struct("start", "part"))).alias("pieces"))

    @F.udf("bytes bigint, digest string")
    def put_together(pieces):
        return read_record(MAGIC.encode().join(bytes(p.part) for p in pieces))[4:6]

    whole = pieces.select("file", F.col("a").alias("start"), put_together("pieces").alias("r"))
    joined = records.where("NOT whole").drop("bytes", "digest").join(whole, ["file", "start"]).select("*", "r.*")
    return records.where("whole").select(*columns).unionAll(joined.where("bytes IS NOT NULL").select(*columns))
