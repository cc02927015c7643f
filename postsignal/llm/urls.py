"""Column expressions for parsing URLs and matching them against manual allow/block rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# All rules compile into a single expression, so they are meant for overrides rather than a full blocklist.
MAX_RULES = 2000

# Common second-level domains under country-code TLDs, such as co.uk and com.au.
COUNTRY_SUFFIX = r"\.(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}\z"

IP_ADDRESS = r"^(\[.*\]|\d+(\.\d+){3})\z"
IP_ADDRESS_SUFFIX = "#address"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first "://" up to "/", "?", "#" or the end. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*+)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from ``host``."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*+)?\z", "")


def domain_and_suffix(
    host: Column, public_suffixes: Collection[str] = ()
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix of a host name. An IP address is its own domain.

    The suffix is the longest match in ``public_suffixes``, falling back to ``COUNTRY_SUFFIX`` and then to the TLD.
    """
    is_ip = host.rlike(IP_ADDRESS)
    has_country_suffix = host.rlike(COUNTRY_SUFFIX)

    def extract_labels(n_extra: int) -> Column:
        result = F.when(has_country_suffix, F.substring_index(host, ".", -2 - n_extra))
        result = result.otherwise(F.substring_index(host, ".", -1 - n_extra))
        for n_labels in sorted(
            {suffix.count(".") + 1 for suffix in public_suffixes if "." in suffix}
        ):
            candidates = [
                suffix
                for suffix in public_suffixes
                if suffix.count(".") + 1 == n_labels
            ]
            is_match = F.substring_index(host, ".", -n_labels).isin(candidates)
            result = F.when(
                is_match, F.substring_index(host, ".", -n_labels - n_extra)
            ).otherwise(result)
        return result

    return F.when(is_ip, host).otherwise(extract_labels(1)), F.when(
        is_ip, IP_ADDRESS_SUFFIX
    ).otherwise(extract_labels(0))


def match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties are broken in favour of the longer host, then block over allow.
    """
    ranked = sorted(
        set(rules),
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
        reverse=True,
    )
    if len(ranked) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in ranked
    ):
        raise ValueError(
            f"There may be up to {MAX_RULES} rules, and each must {ALLOW} or {BLOCK}"
        )
    match_exprs = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
