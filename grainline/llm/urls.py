"""Filtering pages by URL: host and path rules, and a list of blocked URLs.

The list may hold billions of URLs. A blocked Bloom filter of it, small enough to
send to every executor whatever the length of the list, lets most pages pass without a
shuffle; the few possible hits are joined with the list itself, so a false positive
never blocks a page. A longer list only means more possible hits.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.words import keeps_columns
from grainline.session import materialized

#: A filter block is four 64-bit words and serves about this many URLs.
URLS_PER_BLOCK = 16
#: Most blocks of a filter: 2 ** 18 blocks are 8 MB of bits.
MAX_BLOCKS = 2**18
WORDS = ("filter_0", "filter_1", "filter_2", "filter_3")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with
    A-Z in lower case; empty for a missing URL or one without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the URLs of a page: host without ``www.`` and default port, path without a
    trailing slash, query without tracking parameters, no scheme and no fragment."""
    host = F.regexp_replace(url_host(url), "^www[.]|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=|^$")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits, as struct(rule, verdict), else null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _place(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a key, and its two bits in each of the block's words."""
    bits = F.xxhash64(F.lit("bits"), key)

    def word(i: int) -> Column:
        bit = [F.shiftrightunsigned(bits, 12 * i + 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in (0, 1)]
        one = F.lit(1).cast("long")
        return F.call_function("shiftleft", one, bit[0]).bitwiseOR(F.call_function("shiftleft", one, bit[1]))

    return F.pmod(F.xxhash64(key), F.lit(blocks)), [word(i) for i in range(len(WORDS))]


def bloom_blocks(keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """A blocked Bloom filter of the keys: rows (block, w0..w3), and its number of blocks."""
    blocks = max(1, min(max_blocks, ceil(keys.count() / URLS_PER_BLOCK)))
    block, words = _place(F.col(key), blocks)
    placed = keys.select(block.alias("block"), *[w.alias(n) for w, n in zip(words, WORDS)])
    return placed.groupBy("block").agg(*[F.bit_or(n).alias(n) for n in WORDS]), blocks


def with_possible(rows: DataFrame, key: Column, bloom: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``: false only for rows whose key is surely not in the filter."""
    block, words = _place(key, blocks)
    # The filter has a fixed greatest size, so it can always be sent to every task.
    found = rows.withColumn("filter_block", block).join(
        F.broadcast(bloom.withColumnRenamed("block", "filter_block")), "filter_block", "left"
    )
    hit = F.lit(True)
    for word, name in zip(words, WORDS):
        hit = hit & (F.coalesce(F.col(name), F.lit(0)).bitwiseAND(word) == word)
    return found.withColumn("possible", hit).drop("filter_block", *WORDS)


@keeps_columns("page_id", "url")
def url_verdicts(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add host, path, rule and verdict to pages with a ``url``.

    The longest fitting rule decides. Without one, a page is blocked if its canonical URL is
    that of a row of ``listed`` (column ``url``), else allowed. Entries of the list need no scheme.
    A missing URL and one without a host are allowed, an empty list or entry blocks nothing,
    repeated pages and list entries are fine, and columns of the input named like an added one
    are replaced.
    """
    entry = F.when(F.col("url").contains("://"), F.col("url")).otherwise(F.concat(F.lit("://"), F.ltrim("url", F.lit("/"))))
    blocked = listed.select(canonical_url(entry).alias("listed_url")).where("listed_url <> ''").distinct()
    blocked = materialized(blocked, "listed-urls")
    bloom, blocks = bloom_blocks(blocked, "listed_url", max_blocks)

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (
        pages.withColumns({"host": host, "path": path})
        .withColumn("found_rule", first_rule(F.col("host"), F.col("path"), rules))
        .withColumn("canonical", F.coalesce(canonical_url(F.col("url")), F.lit("")))
    )
    probed = with_possible(judged, F.col("canonical"), bloom, blocks)
    hit = F.col("found_rule").isNull() & F.col("possible")
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]

    def shown(rows: DataFrame, verdict: Column) -> DataFrame:
        return rows.select(
            *columns, "host", "path", F.col("found_rule.rule").alias("rule"),
            F.coalesce(F.col("found_rule.verdict"), verdict).alias("verdict"),
        )

    possible = probed.where(hit).join(blocked, F.col("canonical") == F.col("listed_url"), "left")
    return shown(probed.where(~hit), F.lit("allow")).unionByName(
        shown(possible, F.when(F.col("listed_url").isNull(), "allow").otherwise("block"))
    )


def judged_pages(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    verdicts = url_verdicts(pages.select("page_id", "url"), listed, rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
