"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule holds for a host, all its subdomains, and all paths that start with the
rule's.  Written as the host's labels in reverse and then the path, the rule
is a prefix, and the keys that start with a prefix are an interval in sorted
order.  One sorted sweep over rules and URLs keeps the rule that started last
together with the rules around it (the stack of nested rules); the innermost
one that the URL's key starts with is the match.

The sweep runs in ranges of the sorted keys.  A range starts with the last
rule of the ranges before it, so no range depends on another one's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.tables import stored

RULES = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of ``url``; both empty without ``://``."""
    address = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(address, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(address, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed labels, each closed by a character below all others, then the path."""
    return F.concat(F.concat_ws("\x01", labels), F.lit("\x01\x02"), path)


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's ``key`` with ``stack``: itself and the rules around it, innermost first."""
    keyed = rules.select(
        _key(F.reverse(F.split("host", r"\.")), F.col("path")).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("rule"))
    keyed = keyed.groupBy("key").agg(F.max("rule").alias("rule"))
    prefixes = keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).select(
        "key", F.expr("left(key, n)").alias("prefix"))
    around = keyed.select(F.col("key").alias("prefix"), F.struct("key", "rule").alias("outer"))
    return prefixes.join(around, "prefix").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(F.length("prefix").alias("n"), "outer")), asc=False).alias("stack"))


def match_rules(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every distinct url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  Of
    several fitting rules the longest wins, then the one with the longer
    host, then a block.  Without a fitting rule, ``rule`` is null and
    ``verdict`` is ``default``.  A null url counts as an empty one, with an
    empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    distinct = urls.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
    pages = stored(distinct.select("url", host.alias("host"), path.alias("path")), "urls")
    # A url is looked up once for each domain that its host belongs to.
    labels = F.reverse(F.split("host", r"\."))
    lookups = (pages.where("host != ''").select("url", "path", labels.alias("labels"))
               .select("url", "path", "labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n"))
               .select("url", _key(F.expr("slice(labels, 1, n)"), F.col("path")).alias("key")))
    starts = _nested(rules)
    events = (lookups.withColumn("stack", F.lit(None).cast(starts.schema["stack"].dataType))
              .unionByName(starts.select(F.lit(None).cast("string").alias("url"), "key", "stack")))
    is_rule = F.col("stack").isNotNull()
    swept = stored(events.repartitionByRange("key", F.coalesce("url", F.lit("")))
                   .withColumn("range", F.spark_partition_id()), "url-ranges")
    last = swept.groupBy("range").agg(F.max_by("stack", F.when(is_rule, F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = last.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = (Window.partitionBy("range").orderBy("key", F.col("stack").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = (swept.repartitionByRange("range").withColumn("active", F.last("stack", ignorenulls=True).over(so_far))
              .where(F.col("stack").isNull()).join(F.broadcast(carried), "range")
              .withColumn("active", F.coalesce("active", "carried")))
    inner = F.filter("active", lambda r: F.col("key").startswith(r["outer"]["key"]))
    matches = (active.select("url", F.get(inner, F.lit(0))["outer"]["rule"].alias("best"))
               .where("best is not null").groupBy("url").agg(F.max("best").alias("best")))
    return pages.join(matches, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Rows that repeat a page or a url are all returned.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    return rows.join(match_rules(pages, rules, default), "url").drop("url")
