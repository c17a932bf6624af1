"""A content-addressed web archive.

Each payload is stored once, under its SHA-256 digest.  The header of every
record, from the version line to the empty line, is stored apart and exactly as
it would stand in a WARC file.  Joining the two on the digest gives the original
records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 100,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to two new tables below ``path``.

    Of the records with an equal payload of at least ``min_revisit_bytes`` bytes, that with the smallest id is a
    response and the others are revisits that refer to it; smaller payloads are always responses.  A repeated row
    is a record of its own, of its twin's type.  Null html is an empty payload, and a null url an empty address.
    A digest is verified before it stands for a payload: rows that agree in it but not in length and in
    a second hash fail the write.
    """
    records = (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                            F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
               .withColumn("digest", F.sha2("payload", 256)))
    # Grouping keeps one payload per digest in each task, so copies of a page are not shuffled.
    check = F.struct(F.length("payload").alias("bytes"), F.xxhash64("payload").alias("hash"))
    stored = (records.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"),
                                            F.min(check).alias("low"), F.max(check).alias("high"))
              .withColumn("first_page", F.when(F.col("low") == F.col("high"), F.col("first_page"))
                          .otherwise(F.raise_error(F.concat(F.lit("different payloads share digest "), "digest"))))
              .select("digest", "first_page", "payload"))
    stored.write.parquet(f"{path}/payloads")

    first = records.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_page")
    size = F.length("payload")
    marked = (records.select("page_id", "url", "digest", size.alias("bytes")).join(first, "digest")
              .withColumn("revisit", (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))))

    def record_id(page) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    fields = [F.lit("WARC/1.1"),
              F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
              F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", " ")),
              F.lit(f"WARC-Date: {captured}"),
              F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
              F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_page")))),
              F.lit("Content-Type: text/html; charset=utf-8"),
              F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes")))]
    header = F.concat(F.concat_ws(LINE, *fields), F.lit(LINE + LINE))
    marked.select(header.alias("header"), "digest").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records back: fields parsed from each header, and the full ``payload`` it stands for.

    ``record`` is the record as a WARC file holds it; a revisit has an empty block there.  Reading fails if a stored
    payload does not have its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload").withColumn(
        "payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))

    def field(name: str, pattern: str = "[^\r]*") -> Column:
        return F.regexp_extract("header", f"\r\n{name}: ({pattern})\r\n", 1)

    def page(name: str) -> Column:
        found = F.regexp_extract("header", f"\r\n{name}: <urn:page:(-?[0-9]*)>", 1)
        return F.nullif(found, F.lit("")).cast("long")

    block = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "digest")
            .withColumn("page_id", page("WARC-Record-ID"))
            .withColumn("url", field("WARC-Target-URI"))
            .withColumn("record_type", field("WARC-Type"))
            .withColumn("refers_to", page("WARC-Refers-To"))
            .withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(LINE + LINE), "UTF-8"))))
