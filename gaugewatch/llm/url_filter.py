"""Classify URLs using a small set of host and path rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007) with a few bits per entry.
Only URLs that the filter reports as possible matches are joined against the full blocklist.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.frames import broadcast_if_small
from gaugewatch.sources.folders import materialize_to_parquet

# A block is one cache line, and an entry sets one bit in each of the block's 64-bit words.
BLOCK_WORDS = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)="


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 12,
) -> DataFrame:
    """Classify each row of ``page_id`` and ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed``.

    The longest matching rule applies; ties go to the longer host, then to the block rule. If no rule matches, a page
    is blocked if and only if its canonical URL equals that of a ``url`` in ``blocklist``. ``bits_per_url`` trades Bloom
    filter size against extra exact lookups for false positives, and never changes a verdict.

    A page whose URL is null or lacks ``://`` has an empty host and path, and is allowed. Blocklist entries may omit
    the scheme, and those without a host are skipped. Duplicate pages and pages with null ids are classified normally.
    Other columns are ignored, and either input may be empty.
    """
    url = F.col("url")
    with_scheme = F.when(url.contains("://"), url).otherwise(
        F.concat(F.lit("://"), url)
    )
    entries = materialize_to_parquet(
        blocklist.select(canonicalize_url(with_scheme).alias("canonical"))
        .dropna()
        .distinct()
    )
    n_blocks = max(math.ceil(entries.count() * bits_per_url / (64 * BLOCK_WORDS)), 1)
    bloom_filter = broadcast_if_small(
        materialize_to_parquet(build_bloom_filter(entries, n_blocks)),
        8 * (BLOCK_WORDS + 1),
    )

    url_parts = {
        "host": host(url),
        "path": path(url),
        "canonical": canonicalize_url(url),
    }
    parsed = pages.select(
        "page_id", *(part.alias(name) for name, part in url_parts.items())
    )
    probed = materialize_to_parquet(probe_bloom_filter(parsed, bloom_filter, n_blocks))
    blocklist_lookup = entries.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    candidates = probed.where("possible_hit").join(
        blocklist_lookup, "canonical", "left"
    )
    all_pages = candidates.unionByName(
        probed.where(~F.col("possible_hit")), allowMissingColumns=True
    )

    rule = _best_matching_rule(rules)
    is_listed = F.isnotnull("is_listed")
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, "block").otherwise("allow"))
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("is_listed"),
    )


def host(url: Column) -> Column:
    """Extract the host: everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path: everything after the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Sorts the query parameters and strips the scheme, user info, ``www.``, default port, trailing dot and slashes,
    tracking parameters and fragment, none of which identify the page.
    """
    canonical_host = F.regexp_replace(host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        canonical_host != "",
        F.concat_ws(
            "?", F.concat(canonical_host, F.rtrim(path(url), F.lit("/"))), query
        ),
    )


def build_bloom_filter(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``canonical``, with one row of ``block`` and ``words`` per non-empty block."""
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in _bloom_bit_positions()
    ]
    return entries.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(
        F.array(*words).alias("words")
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``possible_hit``, which is false only if the row's ``canonical`` is not in the filter."""
    all_bits_set = reduce(
        and_,
        (
            F.getbit(F.col("words")[word_idx], bit) == 1
            for word_idx, bit in enumerate(_bloom_bit_positions())
        ),
    )
    joined = df.withColumn("block", _bloom_block_index(n_blocks)).join(
        bloom_filter, "block", "left"
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("possible_hit")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _bloom_block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "canonical"), F.lit(n_blocks))


def _bloom_bit_positions() -> list[Column]:
    return [
        F.shiftright(F.xxhash64("canonical"), 6 * word_idx).bitwiseAND(63).cast("int")
        for word_idx in range(BLOCK_WORDS)
    ]


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), outcome)

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, ranked_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
