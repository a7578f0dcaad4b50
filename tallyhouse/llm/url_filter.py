"""URL filters: pattern rules looked up by their rarest literal token.

A rule is a pattern of literal text with ``*`` for anything and ``^`` for the
edge of a token, matched against host and path whatever their case. Of its whole literal tokens, the one fewest URLs hold becomes
its key. The tokens of a URL fetch the rules filed under them, and only those
run their regular expressions; rules without a whole token always run.

Site rules (host and path) fit a host and all its subdomains if the path
starts with the rule's; the longest wins. Where none fits, any matching
pattern rule decides, else the URL is allowed. Of several that match, the longest
pattern decides, then the first in the alphabet. ``read_patterns`` loads lists
of blocking patterns from text files.

Defined results for odd input: a NULL URL, or one without ``://``, has an
empty host and path and is allowed; repeated rows are each judged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import table

TOKEN = re.compile(r"[^\W_]+")

# Host, path, verdict.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Hosts of advertising, gambling and other spam, and pages that carry no prose of their own.
PATTERN_RULES = [
    *(f"*^{word}^*/*" for word in ("ads", "adult", "bets", "casino", "doubleclick", "pills", "poker", "porn", "spam", "viagra", "xxx")),
    *(f"*/{page}^*" for page in ("calendar", "cart", "cgi-bin", "checkout", "feed", "login", "print", "search", "signup", "tag")),
    *(f"*.{kind}" for kind in ("json", "pdf", "xml", "zip")),
]


def read_patterns(spark: SparkSession, path: str) -> list[Rule]:
    """Blocking rules from text files with one pattern a line; empty lines and those that start with ``!`` are comments.

    The rules go to every task as one index, so a list must fit in a task's memory.
    """
    line = F.trim("value")
    found = spark.read.text(path).select(line.alias("pattern")).where((line != "") & ~line.startswith("!")).distinct()
    return [pattern_rule(r["pattern"]) for r in found.collect()]


@dataclass(frozen=True)
class Rule:
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains, and paths that start with ``path``."""
    # The path's last token may go on in a URL, so only those followed by something count.
    tokens = TOKEN.findall(host.lower()) + TOKEN.findall(re.sub(r"[^\W_]+$", "", path.lower()))
    return Rule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens), True)


def pattern_rule(pattern: str, verdict: str = "block") -> Rule:
    """A rule for URLs whose host and path match ``pattern`` from end to end."""
    edge = r"(?:(?<![^\W_])(?=[^\W_])|(?<=[^\W_])(?![^\W_]))"
    signs = {"*": ".*", "^": edge}
    body = "".join(signs.get(part) or re.escape(part) for part in re.split(r"([*^])", pattern.lower()))
    tokens = re.findall(r"(?<![*\w])[^\W_]+(?![*\w])", pattern.lower())
    return Rule(pattern, verdict, body + r"\Z", tuple(tokens), False)


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list] = {}
        self.always = []
        for rule in sorted(rules, key=lambda r: (not r.site, -len(r.name), r.name)):
            entry = (not rule.site, -len(rule.name), rule.name, rule.verdict, re.compile(rule.pattern, re.DOTALL))
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
                self.by_token.setdefault(rarest, []).append(entry)
            else:
                self.always.append(entry)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The site rule that decides, if any, and the verdict."""
        place = host + path
        lowered = place.lower()
        entries = list(self.always)
        for token in set(TOKEN.findall(lowered)):
            entries += self.by_token.get(token, ())
        for general, _, name, verdict, pattern in sorted(entries, key=lambda e: e[:3]):
            if pattern.match(lowered if general else place):
                return (None if general else name), verdict
        return None, "allow"


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) as page_id, host (A-Z in lower case) and path."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
        .withColumn("host", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, upper.lower()))
        .select("page_id", "host", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    )


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the site rule that decided (or NULL) and the verdict, for every row of ``pages``."""
    urls = split_url(pages)
    wanted = sorted({token for rule in rules for token in rule.tokens})
    spark = pages.sparkSession
    # How many URLs hold each token that some rule names: as many rows as the rules have tokens.
    tokens = urls.select(F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), r"[^\p{L}\p{N}]+"))).alias("token"))
    named = spark.createDataFrame([(t,) for t in wanted], "token string")
    counts = dict(map(tuple, tokens.join(F.broadcast(named), "token").groupBy("token").count().collect()))
    index = spark.sparkContext.broadcast(RuleIndex(rules, counts))

    @pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.value.judge(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    return urls.withColumn("j", judged("host", "path")).select("page_id", "host", "path", "j.rule", "j.verdict")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of the pages in ``folder``."""
    rules = [site_rule(*r) for r in SITE_RULES] + [pattern_rule(p) for p in PATTERN_RULES]
    return judge_urls(table(spark, folder, "pages"), rules)
