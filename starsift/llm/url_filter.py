"""Filter URLs using host and path rules and an arbitrarily large blocklist.

The blocklist is summarised in a blocked Bloom filter (Putze et al., 2007) using two bytes per URL.
The filter rules out nearly all unlisted URLs. The remaining candidates are hash-joined against
the blocklist itself to remove false positives.

Everything runs in the JVM using built-in functions.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.functions.columns import ColumnOrName, with_pushdown_barrier, lookup
from starsift.llm.frames import prepare_join_side
from starsift.sources.storage import checkpointed

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source and don't affect page content.
TRACKING_PARAMETERS = "utm_[a-z]+|gclid|fbclid|msclkid|ref"

# A block is eight 64-bit words, the size of a cache line. A URL sets one bit in each word.
_BLOCK_WORDS = 8


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = _extract(url, "://([^/?#]*)")
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    repeated or trailing slashes. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: ~parameter.rlike(rf"^(({TRACKING_PARAMETERS})(=|\z)|\z)"),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every row.

    ``rule`` is the longest matching rule, with block rules winning ties, and determines the
    verdict. If no rule matches, a URL is blocked when it is ``listed``, meaning ``blocklist`` has
    a ``url`` with the same canonical form. ``bits_per_url`` only affects performance.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Such URLs and
    duplicates in the blocklist have no effect. Duplicate input rows are preserved. Existing
    columns with the five output names are overwritten and all others pass through.
    """
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed_df = pages.select(
        struct("*").alias("row"),
        with_pushdown_barrier(canonical_url(url_col)).alias("canonical"),
    )
    url = col("row")[url_col]
    flagged_df = _flag_blocklisted(packed_df, blocklist, bits_per_url).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )

    matched_rule = when(lit(False), lit(None).cast("string"))
    verdicts = {}
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        matched_rule = matched_rule.when(rule.fits(col("host"), col("path")), rule.name)
        verdicts.setdefault(rule.name, rule.verdict)
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    flagged_df = flagged_df.withColumn("rule", matched_rule)
    flagged_df = flagged_df.withColumn(
        "verdict", coalesce(lookup("rule", verdicts), blocklist_verdict)
    )

    added_cols = ("host", "path", "rule", "listed", "verdict")
    result = reduce(
        lambda acc, name: acc.withField(name, col(name)), added_cols, col("row")
    )
    return flagged_df.select(result.alias("row")).select("row.*")


def build_bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """Build a Bloom filter of the ``canonical`` URLs, with ``bits`` per non-empty ``block``."""
    words = [bit_or(mask) for mask in _bloom_bit_masks()]
    return urls.groupBy(_bloom_block_index(blocks).alias("block")).agg(
        array(*words).alias("bits")
    )


def probe_bloom_filter(urls: DataFrame, bloom_df: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``, which is false only if the ``canonical`` URL is definitely absent."""
    is_set = [
        col("bits")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_bloom_bit_masks())
    ]
    joined_df = urls.join(bloom_df, _bloom_block_index(blocks) == col("block"), "left")
    return joined_df.select(
        *urls.columns, reduce(and_, is_set).eqNullSafe(True).alias("possible")
    )


def _flag_blocklisted(
    urls: DataFrame, blocklist: DataFrame, bits_per_url: float
) -> DataFrame:
    canonical_df = blocklist.select(
        with_pushdown_barrier(canonical_url("url")).alias("canonical")
    )
    blocked_urls = checkpointed(canonical_df.dropna().distinct())
    blocks = max(
        1, math.ceil(blocked_urls.count() * bits_per_url / (64 * _BLOCK_WORDS))
    )
    bloom_df = prepare_join_side(
        build_bloom_filter(blocked_urls, blocks), 8 * _BLOCK_WORDS + 40
    )
    probed_df = probe_bloom_filter(urls, bloom_df, blocks)
    lookup_df = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates_df = probed_df.filter("possible").join(lookup_df, "canonical", "left")
    unlisted_df = probed_df.filter(~col("possible"))
    return candidates_df.unionByName(unlisted_df, allowMissingColumns=True).fillna(
        {"listed": False}
    )


def _bloom_block_index(blocks: int) -> Column:
    return pmod(xxhash64("canonical"), blocks)


def _bloom_bit_masks() -> list[Column]:
    """Return a one-bit mask per block word, each from a separate 6-bit slice of a second hash."""
    one = lit(1).cast("long")
    url_hash = xxhash64(lit(1), "canonical")
    positions = (
        shiftright(url_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]


def _extract(url: ColumnOrName, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))
