"""Judge web addresses by host and path rules and by a list of blocked pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# host, path prefix, verdict
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
FILTER_BLOCKS = 1 << 16
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A[^/?#]*(/[^?#]*)?", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """One key for the spellings of an address: no scheme, query or fragment, no leading
    ``www.`` or ``m.``, and no index page, ``.html`` or slash at the end."""
    short = F.regexp_replace(host, r"\A(www|m)\.(?=.*\.)", "")
    return F.concat(short, F.regexp_replace(path, r"(/index)?(\.html?)?/*\z", ""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _mask(key: Column) -> Column:
    """The bits that a key sets in its 64-bit block."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63).cast("long"))
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int")))
    return mask


def bloom_blocks(keys: DataFrame, key: str) -> DataFrame:
    """A blocked Bloom filter as a table: (block, word), at most ``FILTER_BLOCKS`` rows
    whatever the number of keys, so it is always safe to broadcast."""
    return (keys.where(F.col(key).isNotNull())
            .groupBy(_block(F.col(key)).alias("block"))
            .agg(F.bit_or(_mask(F.col(key))).alias("word")))


def judge_urls(pages: DataFrame, listed: DataFrame,
               rules: list[tuple[str, str, str]] = CRAWL_RULES) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` has page_id and url; ``listed`` has the blocked addresses in a column
    ``url``. The longest rule that fits decides: a rule fits its host and all
    subdomains when the path starts with the rule's path. Pages without a fitting rule
    are blocked if their canonical address is listed and allowed otherwise. The Bloom
    filter sends only possible hits to the exact join, so the other pages are never
    shuffled; a false positive finds no partner there and stays allowed.

    A null address, or one without ``://``, has an empty host and path, fits no rule
    and is allowed. Repeated pages are judged one by one; other columns are ignored.
    Returns page_id, host, path, rule, verdict and listed.
    """
    parts = (pages.select("page_id", "url")
             .select("page_id", url_host(F.col("url")).alias("host"),
                     url_path(F.col("url")).alias("path")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("ruled"),
                         F.when(F.col("host") != "", canonical_url(F.col("host"), F.col("path")))
                         .alias("address"))
    keys = (listed.select("url")
            .select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .where(F.col("host") != "")
            .select(canonical_url(F.col("host"), F.col("path")).alias("address")).distinct())
    blocks = F.broadcast(bloom_blocks(keys, "address"))
    tested = (parts.withColumns({"block": _block(F.col("address")), "mask": _mask(F.col("address"))})
              .join(blocks, "block", "left")
              .withColumn("possible", F.col("address").isNotNull() & F.col("word").isNotNull()
                          & (F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))))
    tested = tested.withColumn("possible", F.coalesce("possible", F.lit(False)))
    hits = (tested.where("possible")
            .join(keys.withColumn("listed", F.lit(True)), "address", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
    misses = tested.where(~F.col("possible")).withColumn("listed", F.lit(False))
    judged = hits.select("page_id", "host", "path", "rule", "ruled", "listed").unionByName(
        misses.select("page_id", "host", "path", "rule", "ruled", "listed"))
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow"))
                         .alias("verdict"), "listed")


def mirrored_pages(pages: DataFrame) -> DataFrame:
    """Addresses to block because they republish another page's article: all but the first
    address (by canonical form) of every group of pages with the same article."""
    article = F.substring_index(F.substring_index("html", "<article>", -1), "</article>", 1)
    known = (pages.select("url", "html")
             .where(F.col("url").contains("://") & F.col("html").contains("<article>"))
             .select("url", F.sha2(article, 256).alias("content"),
                     canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("address")))
    first = known.groupBy("content").agg(F.min("address").alias("first"),
                                         F.max("address").alias("last")).where("first < last")
    return known.join(first, "content").where("address > first").select("url").distinct()


def filter_crawled_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every crawled page by the crawl rules and the list of mirrored addresses."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return judge_urls(pages, mirrored_pages(pages))
