"""Spark column expressions for parsing URLs and matching them against allow/block rules."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Captures the host of an absolute or protocol-relative link. Relative links stay on their page's host.
_LINK_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts that a page links to."""
    return array_distinct(
        transform(regexp_extract_all(html, lit(_LINK_HOST)), _ascii_lower)
    )


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def longest_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null if none matches. Block rules win ties."""
    cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
