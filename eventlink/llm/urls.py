"""URL filtering against a list of hosts and paths of any size.

A listed entry covers its host, all subdomains, and every path that starts with
its own. For each URL the entries that could cover it are spelled out as
canonical keys (host ending + path beginning). A blocked Bloom filter, in which
all bits of a key lie in one 64-bit block, drops nearly all keys that aren't
listed; an exact hash join with the list removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Listed keys for each 64-bit block of the filter, and the most blocks it may have (32 MB). A list that
# is longer still lets more keys through to the exact join but changes no result.
KEYS_PER_BLOCK, MOST_BLOCKS = 4, 1 << 22

# Rules for whole sections of the web: host and path beginning, and what to do with them.
SECTION_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Hosts with one of these words in their name are listed as a whole.
HOST_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]


def with_canonical(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` of a URL; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})


def _key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit(" "), path)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four of the 64 bits of the key's block."""
    code = F.xxhash64(F.lit(1), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(listed: DataFrame, size: int) -> Column:
    """The filter over column ``key``, as a scalar: one array with all ``size`` blocks in order."""
    filled = listed.groupBy(_block(F.col("key"), size).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    blocks = listed.sparkSession.range(size).select(F.col("id").cast("int").alias("block"))
    every = blocks.join(filled, "block", "left").select("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "bits"))), lambda b: b["bits"]).alias("blocks")).scalar()


def covering_entries(urls: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """The longest listed entry that covers each URL, one row per covered ``key``.

    ``urls`` has ``key``, ``host`` and ``path``; ``entries`` has ``host``,
    ``path``, a boolean ``first`` and ``verdict``. Entries marked ``first`` go
    before all others, whatever their length. Of entries listed twice with
    different verdicts, block counts. Repeated rows of a URL give one result.
    """
    listed = entries.groupBy(_key(F.col("host"), F.col("path")).alias("key")).agg(
        F.max(F.struct("first", (F.length("host") + F.length("path")).alias("size"), F.col("verdict"), F.concat("host", "path").alias("rule"))).alias("entry"))
    # Only endings and beginnings as long as some listed one are spelled out, however long a URL is.
    labels = F.size(F.split("host", r"\."))
    n, counts, sizes = entries.agg(F.count("*"), F.sort_array(F.collect_set(labels)), F.sort_array(F.collect_set(F.length("path")))).first()
    blocks = min(MOST_BLOCKS, 1 << max(10, (n // KEYS_PER_BLOCK).bit_length()))
    endings = F.transform(F.filter(F.lit(counts), lambda k: k <= labels), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    beginnings = F.transform(F.filter(F.lit(sizes), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    spelled = urls.select(key, "path", F.explode(endings).alias("ending")).select(key, "ending", F.explode(beginnings).alias("beginning"))
    keys = spelled.select(key, _key(F.col("ending"), F.col("beginning")).alias("key"))
    bits = _bits(F.col("key"))
    possible = keys.filter(F.get(bloom_filter(listed, blocks), _block(F.col("key"), blocks)).bitwiseAND(bits) == bits)
    return possible.join(listed, "key").groupBy(key).agg(F.max("entry").alias("entry")).select(key, "entry.*")


def listed_hosts(urls: DataFrame, words: list[str]) -> DataFrame:
    """Block entries for all hosts among ``urls`` that have one of the words in their name."""
    found = urls.filter(F.col("host").rlike(r"(^|[.-])(" + "|".join(words) + r")([.-]|$)")).select("host").distinct()
    return found.select("host", F.lit("").alias("path"), F.lit(False).alias("first"), F.lit("block").alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by section rules first, then by listed hosts; other pages are allowed."""
    urls = with_canonical(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
    return judge_urls(urls)


def judge_urls(urls: DataFrame) -> DataFrame:
    rules = urls.sparkSession.createDataFrame([(h, p, True, v) for h, p, v in SECTION_RULES], "host string, path string, first boolean, verdict string")
    entries = rules.unionByName(listed_hosts(urls, HOST_WORDS))
    found = covering_entries(urls, entries).select("page_id", F.when(F.col("first"), F.col("rule")).alias("rule"), "verdict")
    return urls.join(found, "page_id", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
