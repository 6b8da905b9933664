"""Filter URLs against allowlists and blocklists of any size, using a Bloom filter cascade instead of a join.

Each URL is expanded into the few candidate keys that a rule could match. The cascade is built over the universe of
all pages' candidate keys, so lookups are exact and the pages themselves are never shuffled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.bloom import (
    cascade_contains,
    build_cascade,
    estimate_cascade_bytes,
    digest,
)
from tillstar.llm.columns import (
    typed_literal,
    with_struct_fields,
    evaluate_once,
    lower_ascii,
    unique_column_name,
)
from tillstar.operators.frames import literal_table
from tillstar.schemas import TEXT, schema_of
from tillstar.scratch import materialize

# Host name keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_WORDS = tuple(
    "ads adult bets betting casino escort pills poker porn spam viagra xxx".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Append ``host``, ``path``, the matched ``rule`` or ``blocked_word``, and the ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both
    are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of "allow" or "block". A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The rule's path must be null, empty or start with a slash.
    Other rules, and those without a host or verdict, are ignored. The longest match takes precedence, with ties
    resolved as "block". If no rule matches, a host is blocked when it contains one of ``blocked_words`` delimited
    by dots, hyphens or digits, and allowed otherwise.

    ``pages`` is read more than once, so its URLs must be deterministic. A list whose cascade would exceed
    ``filter_bytes`` is hash-partitioned and applied in multiple passes.
    """
    spark = pages.sparkSession
    rules = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(
        "host rlike '^[^/]+$' and (path = '' or path like '/%') and verdict in ('allow', 'block')"
    )
    word_entries = literal_table(
        spark, ([f"word {word}"] for word in blocked_words), schema_of(key=TEXT)
    )
    entries = rules.select(
        F.concat("verdict", F.lit(" "), "host", "path").alias("key")
    ).union(word_entries)
    entry_digests = entries.select(digest(F.col("key")).alias("digest"))

    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = evaluate_once(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lower_ascii)
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_url = F.struct(host.alias("host"), path.alias("path"))
    candidates = evaluate_once(
        parsed_url,
        lambda parts: _candidate_rules(
            parts["host"], parts["path"], host_depths, path_lengths
        ),
    )
    candidate_digests = F.transform(
        candidates, lambda entry: digest(F.concat_ws(" ", entry["kind"], entry["key"]))
    )

    keys_col = unique_column_name(pages, "keys")
    hits_col = unique_column_name(pages, "hits")
    universe_size = pages.agg(F.sum(F.size(candidates))).first()[0] or 0
    pages = with_struct_fields(pages, F.struct(candidate_digests.alias(keys_col)))
    universe = pages.select(F.explode_outer(keys_col).alias("digest"))
    num_passes = max(
        1,
        math.ceil(
            estimate_cascade_bytes(entry_digests.count(), universe_size) / filter_bytes
        ),
    )
    for pass_index in range(num_passes):
        pass_digests = entry_digests.filter(
            F.pmod(F.xxhash64("digest"), F.lit(num_passes)) == pass_index
        )
        hits = cascade_contains(
            build_cascade(pass_digests, universe, universe_size, filter_bytes),
            F.col(keys_col),
        )
        if pass_index:
            pages = materialize(pages, "pages")
            hits = F.zip_with(
                hits_col, hits, lambda previous, current: previous | current
            )
        pages = with_struct_fields(pages, F.struct(hits.alias(hits_col)))

    def build_verdict(best_match: Column) -> Column:
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            F.when(best_match["kind"] != "word", best_match["key"]).alias("rule"),
            F.when(best_match["kind"] != "allow", "block")
            .otherwise("allow")
            .alias("verdict"),
            F.when(best_match["kind"] == "word", best_match["key"]).alias(
                "blocked_word"
            ),
        )

    matches = F.filter(candidates, lambda _, index: F.col(hits_col)[index])
    return with_struct_fields(
        pages, evaluate_once(F.array_max(matches), build_verdict)
    ).drop(keys_col, hits_col)


def _candidate_rules(
    host: Column, path: Column, host_depths: list[int], path_lengths: list[int]
) -> Column:
    """Return every list entry that could match a URL, as structs ordered so that the maximum takes precedence.

    Only host depths (label counts) and path lengths that occur in the rules need to be generated.
    """

    def build_entry(precedence: Column, kind: str, key: Column) -> Column:
        return F.struct(
            precedence.alias("precedence"), F.lit(kind).alias("kind"), key.alias("key")
        )

    def truncate_to_sizes(
        sizes: list[int], truncate: Callable[[Column], Column]
    ) -> Column:
        return F.array_distinct(
            F.transform(typed_literal(sorted(sizes), "array<int>"), truncate)
        )

    def expand_verdicts(rule: Column) -> Column:
        return F.array(
            build_entry(F.length(rule), "allow", rule),
            build_entry(F.length(rule), "block", rule),
        )

    domains = truncate_to_sizes(
        host_depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefixes = truncate_to_sizes(path_lengths, lambda length: F.left(path, length))
    rules = F.transform(
        domains,
        lambda domain: F.transform(prefixes, lambda prefix: F.concat(domain, prefix)),
    )
    words = F.transform(
        F.array_distinct(F.split(host, "[-.:@_0-9]+")),
        lambda word: build_entry(F.lit(-1), "word", word),
    )
    return F.concat(F.flatten(F.transform(F.flatten(rules), expand_verdicts)), words)
