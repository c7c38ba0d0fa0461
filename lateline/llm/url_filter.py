"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule against every URL.

Each rule is indexed by the rarest token that all its matches must contain. A URL's tokens look up a few candidate
rules, and only their regular expressions are evaluated. The index is a table, so it scales to any number of rules.

A rule is ``HOST/PATH``. It matches that host and its subdomains when the path starts with ``PATH``. A bare ``HOST``
also matches an empty path. ``*`` matches any sequence of characters within the host or the path, and a trailing ``$``
anchors the end of the path. Hosts are case-insensitive (ASCII only); paths are case-sensitive.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from lateline.llm.frames import join_skewed, nest_row, materialize, unnest_row

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude tokens next to a wildcard or at the end of an unanchored path, as they may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Catch-all token added to every URL. Rules with no complete token are indexed under it.
_ANY_URL = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every page.

    ``rules`` has the columns ``rule`` and ``verdict``; rows with a null in either are ignored. The longest matching
    rule takes precedence. Ties go to blocking rules, then to the last in alphabetical order. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path.
    """
    url = coalesce(url_col, lit(""))
    parsed = nest_row(
        pages,
        host=_lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    ).withColumn("address", concat("host", "path"))
    matches = candidate_rules(parsed.select("address"), rules).filter(
        regexp_like("address", "regex")
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    evaluated = join_skewed(
        parsed,
        best_matches.select("address", "best.rule", "best.verdict"),
        "address",
        "left",
    )
    evaluated = evaluated.withColumn("verdict", coalesce("verdict", lit(default)))
    return unnest_row(evaluated, ["host", "path", "rule", "verdict"])


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct ``address`` (host and path) to the rules indexed under its tokens."""
    tokens = array_union(
        regexp_extract_all("address", lit(_TOKEN), 0), array(lit(_ANY_URL))
    )
    url_tokens = materialize(addresses.distinct()).select(
        "address", explode(tokens).alias("token")
    )
    return join_skewed(
        url_tokens, materialize(_build_rule_index(rules, url_tokens)), "token"
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by whichever of its tokens occurs in the fewest addresses."""
    rule_tokens = (
        _compile_rules(rules)
        .withColumn("token", explode_outer("tokens"))
        .fillna({"token": _ANY_URL})
    )
    distinct_tokens = materialize(rule_tokens.select("token").distinct())
    frequencies = (
        join_skewed(url_tokens.select("token"), distinct_tokens, "token", "semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    with_counts = join_skewed(rule_tokens, frequencies, "token", "left")
    return with_counts.groupBy("rule", "verdict", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a regular expression and extract its complete tokens."""
    is_anchored = col("rule").endswith("$")
    pattern = regexp_replace("rule", r"\$\z", "")
    host = _lower_ascii(substring_index(pattern, "/", 1))
    path = substr(pattern, length(host) + 1)
    suffix = when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _as_regex(host, "[^/]*"),
        _as_regex(path, ".*"),
        suffix,
    )
    glob_pattern = concat(host, path, when(suffix == "", "*").otherwise(""))
    tokens = regexp_extract_all(glob_pattern, lit(_WHOLE_TOKEN), 0)
    return (
        rules.select("rule", "verdict")
        .dropna()
        .withColumns({"regex": regex, "tokens": tokens})
    )


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
