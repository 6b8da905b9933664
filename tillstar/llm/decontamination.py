"""Detect benchmark contamination in training text using an FM-index of each corpus shard.

Each task indexes its documents one shard at a time and searches the index for every test phrase, so a single-block
benchmark needs one scan and no shuffle. Words are compared by value rather than by hash, so the result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    run_start_mask,
    apply_text_udf,
    concat_ranges,
    split_words,
    to_utf8_buffer,
)
from tillstar.llm.columns import (
    with_struct_fields,
    evaluate_once,
    replace_spans,
    unique_column_name,
    sanitized_text,
)
from tillstar.llm.fm_index import FMIndex
from tillstar.operators.dedupe import dedupe_keep_first
from tillstar.operators.frames import union_by_name
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import add_running_totals
from tillstar.scratch import materialize

WINDOW_WORDS = 10

# Symbol that separates documents in a shard's index. Word symbols are numbered after it.
_SEPARATOR = 1
_SPAN_TYPE = "struct<start: int, end: int, start_word: int, end_word: int>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Append columns describing each document's overlap with the ``text`` of the items in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's test phrases
    are all its n-grams of ``window`` words, or the whole item if it is shorter; an item without words has none.

    - ``n_words`` and ``n_hit``: the total and matched word counts. ``contaminated`` is ``n_hit > 0``.
    - ``spans``: the matches, merged where they overlap, as ``start`` and exclusive ``end`` in code points and
      as ``start_word`` and ``end_word``.
    - ``item_ids``: the sorted, distinct ids of matched items. An item with a null id matches but is not listed.

    An empty or null text has no words and is clean. The benchmark is broadcast in blocks of at most ``block_bytes``
    plus one item. Each block takes one pass over the documents, and only the hits are materialized. The result
    does not depend on ``shard_bytes`` or ``block_bytes``.
    """
    result_col = unique_column_name(documents, "found")
    sc = documents.sparkSession.sparkContext
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    search_exprs = (
        _find_occurrences(
            sc.broadcast(_extract_phrases(block, window)), item_type, shard_bytes
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    results_df = with_struct_fields(
        documents, F.struct(next(search_exprs).alias(result_col))
    )
    if extra_hits := [
        materialize(_find_hits(documents, search_expr), "hits")
        for search_expr in search_exprs
    ]:
        results_df = _merge_hits(results_df, result_col, union_by_name(extra_hits))

    result = F.col(result_col)
    n_hit = F.aggregate(
        result["spans"],
        F.lit(0),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    summary = F.struct(
        result["n_words"].alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        (F.size(result["spans"]) > 0).alias("contaminated"),
        result["spans"].alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact(result["item_ids"]))).alias(
            "item_ids"
        ),
    )
    return with_struct_fields(results_df, summary).drop(result_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents containing any test phrase, since a page that quotes a question often gives its answer too."""
    return (
        _find_contamination_by_row(documents, benchmark, window)
        .filter("not contaminated")
        .select("row.*")
    )


def redact_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Replace each contaminated span with ``[REMOVED]``. Clean texts, including nulls, are left unchanged."""
    redacted = replace_spans(
        F.make_valid_utf8("text"), F.col("spans"), lambda span: F.lit("[REMOVED]")
    )
    return _find_contamination_by_row(documents, benchmark, window).select(
        F.inline(F.array(F.col("row").withField("text", redacted)))
    )


def _find_contamination_by_row(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    return find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, window
    )


def _text_key() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("key")


def _find_hits(documents: DataFrame, search_expr: Column) -> DataFrame:
    """Return the ``key``, ``spans`` and ``item_ids`` of each distinct text with at least one match."""
    hits = documents.select(_text_key(), F.inline(F.array(search_expr))).filter(
        "size(spans) > 0"
    )
    return dedupe_keep_first(hits.drop("n_words"), "key", ["key"])


def _merge_hits(results_df: DataFrame, result_col: str, hits: DataFrame) -> DataFrame:
    """Merge ``hits`` from other passes into ``result_col``. Each pass contributes at most one row per text."""
    agg_exprs = (
        F.flatten(F.collect_list(field)).alias(field) for field in ("spans", "item_ids")
    )
    hits_by_text = materialize(
        hits.groupBy("key").agg(F.struct(*agg_exprs).alias("further")), "hits"
    )
    joined = lookup(
        results_df.select(_text_key(), F.struct("*").alias("row")), hits_by_text, "key"
    )
    current = F.col("row")[result_col]
    extra = F.col("further")
    merged = F.when(extra.isNull(), current).otherwise(_merge_findings(extra, current))
    return joined.select(F.inline(F.array(F.col("row").withField(result_col, merged))))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in blocks. Always yields at least one block."""
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    with_totals = add_running_totals(
        items, ["item_id", "text"], {"through": F.octet_length("text") + 8}
    )
    with_block_ids = materialize(
        with_totals.selectExpr(
            "item_id", "text", f"through div {block_bytes} as block"
        ),
        "items",
    )
    for block_id in sorted(with_block_ids.agg(F.collect_set("block")).first()[0]) or [
        0
    ]:
        yield with_block_ids.filter(F.col("block") == block_id).toArrow()


def _extract_phrases(items: pa.Table, window: int) -> dict:
    """Return the tokenized items, along with the word offset, length and item index of each test phrase."""
    data, bounds = to_utf8_buffer(items["text"].combine_chunks())
    words = split_words(data.lower(), bounds, ALPHANUMERIC)
    word_counts = np.diff(words.bounds)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    return {
        "vocabulary": words.vocabulary,
        "symbols": words.symbols,
        "starts": concat_ranges(words.bounds[:-1], phrase_counts),
        "lengths": np.minimum(word_counts, window).repeat(phrase_counts),
        "items": np.arange(len(items)).repeat(phrase_counts),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_occurrences(phrases: Broadcast, item_type: str, shard_bytes: int) -> Column:
    schema = f"n_words long, spans array<{_SPAN_TYPE}>, item_ids array<{item_type}>"
    return apply_text_udf(
        lambda texts: _search_shard(texts, phrases.value), schema, shard_bytes
    )


def _search_shard(texts: pa.Array, phrases: dict) -> dict:
    data, bounds = to_utf8_buffer(texts)
    words = split_words(data.lower(), bounds, ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.symbols + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
    )

    symbols = (
        pc.add(pc.index_in(phrases["vocabulary"], words.vocabulary), _SEPARATOR + 1)
        .fill_null(0)
        .to_numpy()
    )
    rows, counts = index.search(
        symbols[phrases["symbols"]], phrases["starts"], phrases["lengths"]
    )

    # Duplicate phrases have the same index rows and length, so locate each distinct phrase only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((phrases["lengths"][matched], rows[matched]))]
    group_bounds = np.append(
        np.flatnonzero(
            run_start_mask(rows[matched]) | run_start_mask(phrases["lengths"][matched])
        ),
        len(matched),
    )
    distinct = matched[group_bounds[:-1]]
    phrase_idx = np.arange(len(distinct)).repeat(counts[distinct])
    positions = index.locate(concat_ranges(rows[distinct], counts[distinct]))
    text_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    hit_text_idx, hit_phrase_idx = _distinct_pairs(text_idx, phrase_idx)
    group_sizes = np.diff(group_bounds)[hit_phrase_idx]
    hit_item_idx = phrases["items"][
        matched[concat_ranges(group_bounds[hit_phrase_idx], group_sizes)]
    ]
    item_text_idx, item_idx = _distinct_pairs(
        hit_text_idx.repeat(group_sizes), hit_item_idx
    )
    return {
        "n_words": np.diff(words.bounds),
        "spans": _build_merged_spans(
            positions - text_idx,
            phrases["lengths"][distinct][phrase_idx],
            words,
            data,
            bounds,
        ),
        "item_ids": to_list_array(
            phrases["item_ids"].take(item_idx),
            np.searchsorted(item_text_idx, np.arange(len(texts) + 1)),
        ),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _build_merged_spans(
    starts: np.ndarray,
    lengths: np.ndarray,
    words: Words,
    data: bytes,
    bounds: np.ndarray,
) -> pa.Array:
    """Build each text's merged spans from matches given as shard-level word offsets and lengths."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    fields = {
        "start": to_char_offsets(words.starts[starts])
        - to_char_offsets(bounds[text_idx]),
        "end": to_char_offsets(words.ends[ends - 1])
        - to_char_offsets(bounds[text_idx]),
        "start_word": starts - words.bounds[text_idx],
        "end_word": ends - words.bounds[text_idx],
    }
    spans = pa.StructArray.from_arrays(
        [pa.array(values, pa.int32()) for values in fields.values()], list(fields)
    )
    return to_list_array(spans, np.searchsorted(starts, words.bounds))


def _merge_findings(left: Column, right: Column) -> Column:
    """Combine the results of two passes, merging overlapping spans."""

    def merge_spans(sorted_spans: Column) -> Column:
        by_start = sorted_spans["by_start"]
        by_end = sorted_spans["by_end"]

        def is_span_start(idx: Column) -> Column:
            return F.coalesce(
                F.get(by_start, idx)["start"] >= F.get(by_end, idx - 1)["end"],
                F.lit(True),
            )

        return F.zip_with(
            F.filter(by_start, lambda _, idx: is_span_start(idx)),
            F.filter(by_end, lambda _, idx: is_span_start(idx + 1)),
            lambda first, last: first.withField("end", last["end"]).withField(
                "end_word", last["end_word"]
            ),
        )

    spans = F.concat(left["spans"], right["spans"])
    by_end = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("start", "start_word"))
    )
    merged = evaluate_once(
        F.struct(F.sort_array(spans).alias("by_start"), by_end.alias("by_end")),
        merge_spans,
    )
    return right.withField("spans", merged).withField(
        "item_ids", F.concat(left["item_ids"], right["item_ids"])
    )
