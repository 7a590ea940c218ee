"""Allowing and blocking URLs by host and path rules, as a sort-merge range join. Only built-in functions are used.

With its labels reversed, a host's key starts with the key of each of its parent domains. All keys
with one prefix form an interval, and such intervals nest. Sorting the URLs together with the ends
of the intervals, and keeping a stack of those that are open, matches all URLs against all rules in
one pass. A first sweep finds the ruled hosts around each URL, a second their rules around its path.

Neither side is broadcast, so the rules may be as many as the URLs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.layout import range_index, sample_range_bounds, stored

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Keys are swept as hexadecimal digits. These marks sort before and after every digit.
_BEFORE_DIGITS, _AFTER_DIGITS = "!", "~"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    """Such as ``com.example.www.``: every label ends with a dot, so only whole labels match."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack`` to ``points``: the ``value`` of each prefix that its ``key`` starts with, shortest first.

    ``points`` needs a ``key`` and a ``tie`` that differs between rows, ``prefixes`` a distinct ``key``
    and a ``value``. The sorted order is cut into cells, even in the middle of one key's points. An
    interval is repeated in each cell that it reaches into, so every cell is swept by itself.
    """
    tie = F.hex(F.xxhash64("tie"))
    points = points.select(
        F.concat_ws(_BEFORE_DIGITS, F.hex("key"), tie).alias("at"),
        F.struct("*").alias("point"),
    )
    opens = F.hex("key")
    closes = F.concat(F.hex("key"), F.lit(_AFTER_DIGITS))
    cuts = sample_range_bounds(
        points.select("at").unionAll(prefixes.select(opens)), "at"
    )

    ends = F.array(
        *[
            F.struct(at.alias("at"), F.lit(step).alias("step"))
            for at, step in ((opens, 1), (closes, -1))
        ]
    )
    reach = F.sequence(range_index(opens, cuts), range_index(closes, cuts))
    events = prefixes.withColumn("cell", F.explode(reach)).select(
        "cell", "value", F.inline(ends)
    )
    so_far = (
        Window.partitionBy("cell")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(so_far)
    deepest = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1

    # A push writes the slot at the new depth, and a pop only lowers the depth.
    located = points.withColumns(
        {"cell": range_index(F.col("at"), cuts), "step": F.lit(0)}
    )
    swept = events.unionByName(located, allowMissingColumns=True).withColumn(
        "depth", depth
    )
    pushes = [
        F.when((F.col("step") == 1) & (F.col("depth") == n + 1), F.col("value"))
        for n in range(deepest)
    ]
    slots = F.array(*[F.last(push, ignorenulls=True).over(so_far) for push in pushes])
    swept = swept.select(
        "point", "step", F.slice(slots, 1, F.col("depth").cast("int")).alias("stack")
    )
    return swept.filter("step = 0").select("point.*", "stack")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, the ``host`` and ``path`` of its ``url``, the ``rule`` and the ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case. The path
    follows up to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host
    and all subdomains, if the URL's path starts with the rule's. The longest rule wins, then the one
    with the longer host, then ``block``. Without a fitting rule the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null ids and repeated rows are
    judged like any other row. A rule's null path fits every path; a rule without a host or without
    a verdict of ``VERDICTS`` is ignored. A very long URL is judged whole, and other columns are ignored
    whatever their names. An empty table of pages gives no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = stored(urls.withColumn("tie", F.monotonically_increasing_id()), "urls")
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    rules = rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rules = stored(rules.agg(F.max("verdict").alias("verdict")), "url-rules")

    host_key = _reversed_host_key(F.col("host"))
    name = F.concat("host", "path")
    ruled_hosts = rules.select(
        host_key.alias("key"), host_key.alias("value")
    ).distinct()
    hosts = with_matching_prefixes(
        urls.select(host_key.alias("key"), "tie", "path"), ruled_hosts
    )
    probes = hosts.select("tie", "path", F.explode("stack").alias("ruled"))
    probes = stored(
        probes.select(F.concat_ws("/", "ruled", "path").alias("key"), "tie"),
        "ruled-urls",
    )

    ranked = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("labels"),
        name.alias("rule"),
        "verdict",
    )
    ruled_paths = rules.select(
        F.concat_ws("/", host_key, "path").alias("key"), ranked.alias("value")
    )
    paths = with_matching_prefixes(probes, ruled_paths)
    best = (
        paths.filter(F.size("stack") > 0)
        .groupBy("tie")
        .agg(F.max(F.element_at("stack", -1)).alias("best"))
    )
    return urls.join(best, "tie", "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
