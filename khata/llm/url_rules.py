"""Judges URLs by pattern rules, each found through its rarest literal token.

A rule names a host (with all its subdomains) and the beginning of a path. To
fit, a URL must hold every literal token of the rule, so a rule is filed under
the one that the fewest URLs hold. A URL's tokens fetch its candidate rules,
and only those are tried as regular expressions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host's pages whose path starts with ``path``.

    An empty host means every host, an empty path every path. ``*`` in the path
    stands for any characters.
    """

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        """Regular expression over host and path written together."""
        host = rf"(?:[^/]*\.)?{re.escape(self.host)}" if self.host else "[^/]*"
        path = ".*".join(re.escape(part) for part in self.path.split("*"))
        return f"(?s)^{host}(?![^/]){path}"

    def tokens(self) -> list[str]:
        """Whole tokens of every URL that fits; the empty one, which all URLs hold, if there are none."""
        text = self.text if self.path else self.text + "/"
        whole = [m[0] for m in re.finditer(TOKEN, text)
                 if text[m.end():m.end() + 1] not in ("", "*") and text[m.start() - 1:m.start()] != "*"]
        return whole or [""]


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of rows that the caller holds anyway."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each URL.

    Of several rules that fit, the longest decides; of equally long ones that
    with the longer host, then the blocking one. A URL that no rule fits is
    allowed and has a null rule; so is a null URL or one without ``://``, whose
    host and path are empty. Every row comes back, repeated ones too. Columns
    of ``pages`` named like the new ones are replaced. All columns given pass
    through one shuffle, so leave out page bodies.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    url = F.col(url_col)
    judged = pages.select(
        F.monotonically_increasing_id().alias("at"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
        host_of(url).alias("host"), path_of(url).alias("path"))
    address = F.concat("host", "path")
    tokens = F.array_union(F.array(F.lit("")), F.regexp_extract_all(address, F.lit(TOKEN), F.lit(0)))

    # Later rules win, so the place in this order is the rule's rank.
    ranked = sorted(set(rules), key=lambda r: (len(r.text), len(r.host), r.text, not r.allow))
    wanted = _rows(spark, [{"token": t} for t in sorted({t for r in ranked for t in r.tokens()})], "token string")
    # As small as the rule list, whatever the number of URLs.
    held = judged.select(F.explode(tokens).alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count().collect()
    urls = {row["token"]: row["count"] for row in held}
    index = _rows(spark, [
        {"token": min(r.tokens(), key=lambda t: (urls.get(t, 0), t)), "pattern": r.pattern(), "rank": rank,
         "rule": r.text, "verdict": "allow" if r.allow else "block"}
        for rank, r in enumerate(ranked)], "token string, pattern string, rank int, rule string, verdict string")

    candidates = judged.withColumn("token", F.explode(tokens)).join(F.broadcast(index), "token", "left")
    fits = F.rlike(address, F.col("pattern"))
    # Rows of one page lie together, so they become one before the shuffle.
    best = candidates.groupBy("at").agg(
        *[F.first(c).alias(c) for c in ("page", "host", "path")],
        F.max(F.when(fits, F.struct("rank", "rule", "verdict"))).alias("best"))
    return best.select(*[F.col(f"page.`{c}`") for c in kept], "host", "path", "best.rule",
                       F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
