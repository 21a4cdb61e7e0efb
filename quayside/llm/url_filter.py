"""URL rules and blocked URLs, looked up through a blocked Bloom filter.

Listed URLs and rules are keys in canonical form: host and path without scheme, query and
fragment. A URL is looked up by itself and by every parent host and folder. The Bloom filter
keeps all bits of a key in one short block, so a lookup touches one place; it sorts out
nearly all keys where the pages lie. Only possible hits go on to an exact hash join, which
removes false positives. Everything is expressed in built-in functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4  # of 64 bits in a block; a key sets one bit in each
BLOCK_KEYS = 16
MAX_BLOCKS = 1 << 17  # 4 MB; a longer list only lets more false positives through to the join
AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; '' if missing."""
    host = F.regexp_extract(url, AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str | Column) -> Column:
    """The path of a URL, without query and fragment; '' if missing."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def url_key(host: str | Column, path: str | Column) -> Column:
    """The key of one listed URL, which no rule's key can equal."""
    return F.concat(F.lit("#"), host, path)


def _bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The first word of a key's block, and its bit in each of the block's words."""
    spread = F.xxhash64(F.lit(1), key)
    return (F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int") * WORDS,
            [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63).cast("int"))
             for k in range(WORDS)])


def bloom_words(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the words of the Bloom filter of ``keys`` (key)."""
    first, bits = _bits(F.col("key"), blocks)
    slots = F.explode(F.array(*[F.struct((first + k).alias("slot"), bit.alias("bit")) for k, bit in enumerate(bits)]))
    used = keys.select(slots.alias("s")).groupBy(F.col("s.slot").cast("long").alias("id")).agg(F.bit_or("s.bit").alias("word"))
    words = keys.sparkSession.range(blocks * WORDS).join(used, "id", "left")
    listed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))
    return words.agg(listed.getField("word").alias("words"))


def possible_hits(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among ``keys``: all that are, and a few others."""
    blocks = min(MAX_BLOCKS, max(1, -(-keys.count() // BLOCK_KEYS)))
    words = bloom_words(keys, blocks).scalar()
    first, bits = _bits(F.col("key"), blocks)
    return rows.where(reduce(and_, [F.get(words, first + k).bitwiseAND(bit) != 0 for k, bit in enumerate(bits)]))


def _rule_keys(labels: int, folders: int) -> Column:
    """Keys of all rules that may fit (host, path): its last ``labels`` names at most, with the
    path's first ``folders`` folders at most, no path, and the whole path."""
    names, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                        lambda n: F.array_join(F.slice(names, -n, n), "."))
    last = F.least(F.size(parts) - 1, F.lit(folders))
    paths = F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    paths = F.array_union(paths, F.array(F.lit(""), F.col("path")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Judge the ``url`` of every page (page_id, url).

    ``rules`` has (host, path, verdict): a rule fits its host and all subdomains, if the URL's path
    is the same or lies below the rule's, which ends in a slash or is empty. The longest rule
    that fits decides ('block' before 'allow' if given twice). Other URLs are blocked if ``blocked``
    (url) lists them, whatever their scheme, query and fragment, and allowed if not. Returns one
    row per page, repeated ones too: ``page_id``, ``host``, ``path``, ``rule`` (its host and path, else
    null) and ``verdict``. A null URL, or one without ``://``, has an empty host and path, and is
    allowed. Rules with a null and listed URLs without a host count for nothing.
    """
    rules = rules.where("host is not null and verdict is not null").where(F.col("path").rlike("^(/|$)"))
    labels, folders = rules.select(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("host").alias("size"), "verdict").union(
        blocked.select(host_of("url").alias("host"), path_of("url").alias("path")).where("host != ''")
        .select(url_key("host", "path"), F.lit(0), F.lit("block"))).groupBy("key", "size").agg(F.max("verdict").alias("verdict"))
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    keys = F.array_append(_rule_keys(labels, folders) if labels else F.array().cast("array<string>"), url_key("host", "path"))
    looked_up = urls.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
    best = F.max(F.struct(F.col("size") > 0, F.length("key"), "size", "key", "verdict")).alias("best")
    found = (possible_hits(looked_up, listed.select("key")).join(listed, "key").groupBy("host", "path").agg(best)
             .select("host", "path", F.when(F.col("best.size") > 0, F.col("best.key")).alias("rule"), "best.verdict"))
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
