"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host with A-Z lower-cased, or '' if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or '' if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


class UrlRule(NamedTuple):
    """A verdict for a pattern such as ``example.com/de/``: a domain, and how paths start."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        """Check that the host is the rule's domain or a subdomain, and the path has its prefix."""
        domain, slash, prefix = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + prefix
        )


def longest_matching_rule(
    host: Column, path: Column, rules: Iterable[UrlRule]
) -> Column:
    """Return the longest matching rule as a struct, or null. Block rules take precedence in ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule)
    )
    cases = (when(rule.fits(host, path), struct(*map(lit, rule))) for rule in ranked)
    return coalesce(*cases, lit(None)).cast("struct<verdict: string, pattern: string>")
