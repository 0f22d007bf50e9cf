"""Web pages kept as WARC archives in which each payload is stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.tables import stored
from formledger.llm.warc_source import read_warc, write_warc

#: A payload that more than one in so many pages have is common: there are fewer of them than this.
COMMON = 1_000


def _find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``first``: the smallest id with the same payload, or null where no other page has it.

    Common payloads are looked up in every task, others by a join on the digest. So no task
    gets more than a small share of the pages, however many have the same payload."""
    sized = pages.where(F.col("size") >= least_bytes)
    shared = stored(sized.groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "payloads")
    least = pages.count() // COMMON
    common = shared.where(F.col("n") > least).select("sha1", F.col("first").alias("common"))
    others = shared.where(F.col("n") <= least).select(F.col("sha1").alias("key"), F.col("first").alias("other"))
    found = pages.join(F.broadcast(common), "sha1", "left")
    # Pages found already get keys of their own, which match nothing and spread over the tasks.
    key = F.when(F.col("common").isNull(), F.col("sha1")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url").cast("string")))
    found = found.withColumn("key", key).join(others, "key", "left")
    return found.withColumn("first", F.when(F.col("size") >= least_bytes, F.coalesce("common", "other")))


def _base32(sha1: Column) -> Column:
    """A SHA-1 in hexadecimal digits, in base32: five digits of the one are four of the other."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base32, as WARC headers state it."""
    return _base32(F.sha1(payload))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files below ``path``.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id is a response and the others are revisits
    that refer to it. Rows that repeat the smallest id are responses too, and so are rows without
    an id. Other columns are ignored."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    write_warc(
        _find_revisits(known, least_bytes).select(
            _urn(F.col("id")).alias("record_id"),
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            F.col("url").alias("target_uri"),
            F.when(revisit, _urn(F.col("first"))).alias("refers_to"),
            _base32(F.col("sha1")).alias("payload_digest"),
            F.col("size").cast("long").alias("payload_bytes"),
            F.when(~revisit, F.col("payload")).alias("payload"),
        ),
        path,
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of archived pages.

    Revisits have no payload of their own: their size and digest are those of the page that
    they refer to. The source reads no more of them than their headers."""
    page_id = F.expr("try_cast(substring_index(record_id, ':', -1) AS long)")
    refers_to = F.expr("try_cast(substring_index(refers_to, ':', -1) AS long)")
    heads = ("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    responses = read_warc(spark, path, *heads, "payload").where(F.col("record_type") == "response")
    revisits = read_warc(spark, path, *heads).where(F.col("record_type") == "revisit").withColumn("payload", F.lit(None).cast("binary"))
    return responses.unionByName(revisits).select(page_id.alias("page_id"), "record_type", refers_to.alias("refers_to"), "payload_bytes", "payload_digest", "payload")
