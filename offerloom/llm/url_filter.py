"""Allow or block pages using wildcard rules on their canonical URL, without a shuffle."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, regexp_extract, translate

from offerloom.llm.documents import text_or_empty
from offerloom.llm.wildcards import NO_MATCH, WildcardAutomaton, escape

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A wildcard ``pattern`` matched against the canonical URL, ``"." + host + path``.

    If several rules match, the highest ``priority`` applies, with ties going to the earliest rule.
    """

    name: str
    verdict: str
    pattern: str
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def build_site_rules(verdict: str, host: str, path: str = "") -> list[UrlRule]:
    """Build rules that match the ``path`` prefix on ``host`` and all its subdomains.

    The rules are named ``host + path``, and longer names have higher priority.
    """
    host = host.translate(_LOWER_CASE)
    if path and not path.startswith("/"):
        raise ValueError(f"A path starts with a slash: {path!r}")
    suffixes = [f"{escape(path)}**"] if path else ["", "/**"]
    name = host + path
    return [
        UrlRule(name, verdict, f"*.{escape(host)}{suffix}", len(name))
        for suffix in suffixes
    ]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII lower-cased) and path that follow the first ``://``.

    Both are empty if there is no ``://``. Any port or user name stays part of the host, and the
    query string and fragment are dropped.
    """
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the applied rule's name) and ``verdict`` columns.

    If no rule matches, ``rule`` is null and the verdict is ``default``. Null URLs and URLs without
    ``://`` get an empty host and path. URLs are never truncated, duplicate rows get the same
    verdict, empty input gives empty output, and existing columns with these names are overwritten.
    """
    sorted_rules = sorted(rules, key=lambda rule: -rule.priority)
    automaton = WildcardAutomaton([rule.pattern for rule in sorted_rules])
    outcomes = pa.array(
        [(rule.name, rule.verdict) for rule in sorted_rules] + [(None, default)],
        pa.struct([("rule", pa.string()), ("verdict", pa.string())]),
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_match(canonical_urls.to_pylist())
        rule_indices[rule_indices == NO_MATCH] = len(outcomes) - 1
        return outcomes.take(rule_indices)

    host, path = parse_host_and_path(text_or_empty(url))
    outcome = match_rules(concat(lit("."), host, path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )
