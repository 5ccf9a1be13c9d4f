"""Allowing and blocking pages by their URL. Only SQL functions are used."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import bloom
from sectorloom.llm.corpus import materialize, sanitize_text

# Groups 1 to 3 are the host, the path and the query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that say where a visitor came from, not which page is meant.
TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)

# The percent escapes of letters, digits and - . _ ~, which mean the same as those characters.
_UNRESERVED_ESCAPE_PATTERN = r"(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"

# Words that mark a host of spam, gambling, adult content or advertising.
SUSPECT_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host and the path in one text."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(url, URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for all URLs of a page; null if there is no host.

    Scheme, user, ``www.``, default ports, fragment, tracking parameters, needless escapes, dot
    segments and doubled or final slashes go, and the other parameters are sorted.
    """
    escapes_kept = F.regexp_replace(
        F.trim(url), f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"
    )
    url = F.url_decode(F.replace(escapes_kept, F.lit("+"), F.lit("%2B")))
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")

    def descend(path: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), path)
            .when(segment == "..", F.regexp_replace(path, r"/[^/]*+\z", ""))
            .otherwise(F.concat_ws("/", path, segment))
        )

    path = F.aggregate(F.split(url_path(url), "/"), F.lit(""), descend)
    parameters = F.regexp_extract_all(
        F.regexp_extract(url, URL_PARTS_PATTERN, 3), F.lit("[^&]+"), 0
    )
    query = F.array_join(
        F.sort_array(F.filter(parameters, lambda p: ~p.rlike(TRACKING_PARAM_PATTERN))),
        "&",
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )


def find_suspect_urls(
    pages: DataFrame, words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Entries for a blocklist: the ``url`` of every page whose host has one of these words."""
    host_words = F.split(url_host(sanitize_text("url")), r"\W+")
    return pages.where(F.arrays_overlap(host_words, F.lit([*words]))).select("url")


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_filter_blocks: int = bloom.MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to pages.

    Both tables have a ``url``. The longest rule that fits decides, and of equally long ones a
    block. Without a rule, a page is blocked if its canonical URL is on the blocklist. A Bloom
    filter of the list clears most pages where they are read; only possible hits are shuffled to a
    hash join, which removes the false positives. The list may have any size.

    A null URL or one without ``://`` has an empty host and path, is never listed and is allowed.
    Repeated pages are each judged; repeated, null or hostless entries of the list change nothing.
    A very long URL is compared whole. Columns named like a result are replaced, and an empty table
    of pages stays empty.
    """
    url = sanitize_text("url")
    entries = blocklist.select(canonical_url(url).alias("canonical_url")).distinct()
    entries = materialize(entries.withColumn("listed", F.lit(True)))
    parsed = pages.drop("listed").withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    looked_up = bloom.bloom_filter_join(
        parsed,
        entries.hint("shuffle_hash"),
        "canonical_url",
        keep_unmatched=True,
        max_blocks=max_filter_blocks,
    )
    listed = F.col("listed").isNotNull()
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], F.when(listed, "block").otherwise("allow"))
    return looked_up.withColumns(
        {"listed": listed, "rule": rule["name"], "verdict": verdict}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if wrong := [rule for rule in rules if rule.verdict not in ("allow", "block")]:
        raise ValueError(f"a verdict is 'allow' or 'block': {wrong}")
    dotted_host = F.concat(F.lit("."), "host")
    outcomes = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name)
        )
    ]
    return F.coalesce(
        *outcomes, F.lit(None).cast("struct<name: string, verdict: string>")
    )
