"""Allow and block rules for URLs, applied by a sort-merge range join.

Host names are written backwards ("www.example.org" becomes
"org.example.www."), so a rule for a host and all its subdomains covers one
interval of the sorted hosts.  URLs and rules are cut into the same key ranges,
sorted, and swept once: a stack holds the rules whose interval is open, each
nested in the one below.  A task keeps the stack and one batch of rows in
memory, whatever the number of URLs or rules.

Of the rules that fit, the longest (host and path together) decides, and of
equals the one with the longer host.  A URL that no rule fits gets the default
verdict.  A null URL, or one without "://", has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About how many keys are drawn to place the borders between ranges; they affect balance only.
BORDER_SAMPLE = 4096
LAST = "\U0010ffff"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _range_of(key: Column, borders: list[str]) -> Column:
    """How many of the sorted borders are at or below the key, by binary search."""
    if not borders:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    at = F.array(*[F.lit(b) for b in borders])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda n, s: F.when(
        (n + s <= len(borders)) & (F.element_at(at, F.least(n + s, F.lit(len(borders)))) <= key), n + s).otherwise(n))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by range and key, rules before the URLs they cover; one verdict row for each URL."""
    stack: list[tuple[str, dict[str, str]]] = []
    current = None
    for batch in batches:
        out = []
        for part, key, path, verdict, is_url in zip(
                batch["part"], batch["key"], batch["path"], batch["verdict"], batch["is_url"], strict=True):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1][path] = verdict
                continue
            best, found = (-1, -1), (None, None)
            for prefix, rules in stack:
                fit = next((path[:n] for n in sorted({len(r) for r in rules}, reverse=True) if path[:n] in rules), None)
                if fit is not None and (len(prefix) + len(fit), len(prefix)) > best:
                    best = (len(prefix) + len(fit), len(prefix))
                    found = (".".join(reversed(prefix[:-1].split("."))) + fit, rules[fit])
            out.append(found)
        urls = batch[batch["is_url"]]
        yield pd.DataFrame({"id": urls["id"], "host": urls["host"], "path": urls["path"],
                            "rule": pd.Series([r for r, _ in out], index=urls.index, dtype=object),
                            "verdict": pd.Series([v for _, v in out], index=urls.index, dtype=object)})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``; ``rules`` has verdict, host and path.

    If two rules share host and path, the verdict that sorts last decides.
    """
    spark = pages.sparkSession
    host = url_host(pages[url_col])
    spread = F.lower(F.hex(F.xxhash64(pages[id_col], pages[url_col])))  # cuts a host with very many pages
    urls = pages.select(pages[id_col].alias("id"), host.alias("host"), url_path(pages[url_col]).alias("path"),
                        F.concat(host_key(host), F.lit("\x01"), spread).alias("key"))
    share = int(min(1.0, BORDER_SAMPLE / max(pages.count(), 1)) * (1 << 40))
    sample = sorted(r.key for r in urls.select("key").where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < share).collect())
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    rule_key = host_key(F.lower("host"))
    opened = rules.groupBy(rule_key.alias("key"), "path").agg(F.max("verdict").alias("verdict"))
    opened = opened.select(F.explode(F.sequence(_range_of(F.col("key"), borders), _range_of(F.concat("key", F.lit(LAST)), borders)))
                           .alias("part"), "key", "path", "verdict", F.lit(False).alias("is_url"))
    rows = (urls.select("*", _range_of(F.col("key"), borders).alias("part"), F.lit(True).alias("is_url"))
            .unionByName(opened, allowMissingColumns=True))
    id_type = urls.schema["id"].dataType.simpleString()
    judged = (rows.repartition(ranges, "part").sortWithinPartitions("part", "key", "is_url")
              .mapInPandas(_sweep, f"id {id_type}, host string, path string, rule string, verdict string"))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
