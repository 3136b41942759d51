"""Allow or block URLs by host and path rules, with a sort-merge range join.

All keys that start with a prefix form one interval in sorted order, and two such intervals are either
nested or disjoint. Keys and interval endpoints are therefore sorted together and swept once, pushing a rule
where its interval opens and popping it where it closes. A host is keyed by its reversed labels, which
makes a domain a prefix of its subdomains. One sweep finds the rule hosts matching each URL, and a second finds
the matching path rules for those hosts. Rules are never broadcast or collected, so their number is unbounded.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    col,
    concat,
    desc,
    element_at,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from curvewatch.llm.columns import null_to_empty, unique_column_name
from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.operators.ordering import add_exclusive_prefix_sums

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_LAST_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` (or null) and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by host length.
    A rule listed with both verdicts blocks. Rules with no host or an unknown verdict are ignored.

    The host is everything between ``://`` and the path, with ASCII letters lowercased; ``bare_hosts`` also
    strips user info, the port and a trailing dot. A URL that is null or lacks ``://`` has an empty host and path
    and, like any unmatched URL, gets the ``default`` verdict. Duplicate rows are preserved, empty input
    produces empty output, and the four new columns replace existing columns of the same name.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    host = _lower_ascii(
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )
    if bare_hosts:
        host = regexp_replace(host, _HOST_CLEANUP_PATTERN, "")
    path = regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2)

    address_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "winner")
    parsed = pages.withColumn(
        address_col, struct(host.alias("host"), path.alias("path"))
    )
    best_matches = _find_best_matching_rules(
        parsed.select(f"{address_col}.*").distinct(), _normalize_rules(rules)
    ).toDF(address_col, match_col)
    is_blocked = col(match_col)["blocks"]
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return (
        skew_aware_lookup(parsed, best_matches, address_col)
        .withColumns(
            {"host": col(address_col)["host"], "path": col(address_col)["path"]}
        )
        .withColumns({"rule": col(match_col)["rule"], "verdict": verdict})
        .drop(address_col, match_col)
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing the prefixes that match each point's ``key``, shortest first.

    ``prefixes`` has a distinct, non-empty ``key`` and a ``flag``; each stack entry holds that key's
    ``length`` and ``flag``. Each stack level is a running total: an interval adds its encoded entry when it
    opens and subtracts it when it closes. Unlike a list, totals carry over from one range partition
    to the next, so the sweep runs in parallel and hot keys are spread across many tasks.
    """
    start = col("key").cast("binary")
    open_event = struct(start.alias("position"), lit(1).alias("step"))
    close_event = struct(
        concat(start, lit(_LAST_BYTE)).alias("position"), lit(-1).alias("step")
    )
    entry = 2 * length("key") + col("flag").cast("long")
    endpoints = prefixes.select(
        entry.alias("entry"), inline(array(open_event, close_event))
    )
    with_depth = add_exclusive_prefix_sums(
        endpoints, ["position"], {"n_open": col("step")}
    )
    endpoints = with_depth.select(
        *endpoints.columns, (col("n_open") + least("step", lit(0))).alias("level")
    )
    n_levels = (endpoints.agg(F.max("level")).first()[0] or 0) + 1

    point_events = points.select(
        struct("*").alias("point"), start.alias("position"), lit(0).alias("step")
    )
    level_deltas = {
        f"level_{level}": when(
            col("level") == level, col("step") * col("entry")
        ).otherwise(0)
        for level in range(n_levels)
    }
    events = endpoints.unionByName(point_events, allowMissingColumns=True)
    running_totals = add_exclusive_prefix_sums(
        events, ["position", desc("step"), xxhash64("point")], level_deltas
    )
    stack = transform(
        array_remove(array(*level_deltas), 0),
        lambda packed: struct(
            shiftright(packed, 1).cast("int").alias("length"),
            (packed % 2 == 1).alias("flag"),
        ),
    )
    return running_totals.filter(col("step") == 0).select(
        "point.*", stack.alias("stack")
    )


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each address with its highest-precedence matching rule, omitting unmatched addresses."""
    rule_hosts = rules.select(
        col("host_key").alias("key"), lit(False).alias("flag")
    ).distinct()
    host_matches = match_prefixes(
        addresses.withColumn("key", _host_key(col("host"))), rule_hosts
    )
    probes = host_matches.select(
        "host", "path", "key", explode("stack.length").alias("key_length")
    )
    probes = probes.withColumn("key", _path_key(left("key", "key_length"), col("path")))

    rule_paths = rules.select(
        _path_key(col("host_key"), col("path")).alias("key"),
        col("blocks").alias("flag"),
    )
    path_matches = match_prefixes(probes, rule_paths).filter(size("stack") > 0)
    longest_prefix = element_at("stack", -1)
    host_length = col("key_length") - 1
    path_length = longest_prefix["length"] - col("key_length") - 1
    candidate = struct(
        (host_length + path_length).alias("length"),
        host_length.alias("host_length"),
        concat(right("host", host_length), left("path", path_length)).alias("rule"),
        longest_prefix["flag"].alias("blocks"),
    )
    return (
        path_matches.groupBy("host", "path")
        .agg(F.max(candidate).alias("winner"))
        .select(struct("host", "path"), "winner")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    keys = _host_key(_lower_ascii(col("host"))).alias("host_key"), null_to_empty(
        "path"
    ).alias("path")
    return valid_rules.groupBy(*keys).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )


def _host_key(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``.

    The trailing dot prevents ``example`` from matching ``examples``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Concatenate a host key and path with ``?``. Hosts never contain it, so prefixes cannot match across hosts."""
    return concat(host_key, lit("?"), path)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
