"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

A *window* is any ``min_bytes``-byte substring of a text. Each window selects an *anchor* (its
minimizer position) based only on its content, so equal windows have anchors at the same offset,
and about 70 adjacent windows share one. Sorting only the anchored suffixes therefore finds the same
matches as a full suffix array. A *seed* starts at an anchor and is one third of a window long.

1. Count seeds by hash and drop those that occur once, as they cannot be part of a repeated window.
2. Each task sorts its remaining suffixes, truncated to the length needed for comparison, into one
   front-coded run per bucket. Suffixes with equal seeds go to the same bucket.
3. Merge each bucket's runs with a loser tree, which also yields the longest common prefix (LCP) of
   adjacent suffixes. The LCPs and the bytes before each anchor identify equal windows exactly.

To prevent bucket skew, each task deduplicates (suffix, context) pairs before the shuffle. If a seed
is still too frequent, each window becomes its own anchor and is partitioned by its full content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tillbook.distributed.joins import join_null_safe
from tillbook.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from tillbook.llm.sorted_runs import RunEntry, front_code, merge_runs
from tillbook.llm.workers import prepare_workers, iter_rows, get_shuffle_partitions
from tillbook.workspace import materialize

MIN_BYTES = 200
SUFFIXES_PER_BUCKET = 200_000
# Batch sizes that bound per-task memory for sorting, comparison and anchor selection.
SUFFIXES_PER_SORT = 100_000
SUFFIXES_PER_COMPARISON = 8192
WINDOWS_PER_SLAB = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_FIELDS = [("doc_id", pa.int64()), ("variant", pa.int64())]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_SEEDS_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("seed", pa.int64()), ("occurrences", pa.int64())]
)
_SPAN_TYPE = pa.struct([*_KEY_FIELDS, *_SPAN_FIELDS])
_ENTRY_TYPE = pa.struct(
    [
        *((name, pa.int32()) for name in ("shared", "tail_bytes", "context_bytes")),
        *_KEY_FIELDS,
        ("anchor", pa.int32()),
        ("repeated", pa.bool_()),
    ]
)
# ``text`` holds the entries' tails and contexts. ``settled`` holds known duplicate spans.
_RUN_TYPE = pa.struct(
    [
        ("bucket", pa.int32()),
        ("entries", pa.list_(_ENTRY_TYPE)),
        ("text", pa.binary()),
        ("settled", pa.list_(_SPAN_TYPE)),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("spans", pa.list_(pa.struct(_SPAN_FIELDS))),
        ("kept", pa.binary()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns one row per input row with ``doc_id, n_bytes``, the maximal removed ``spans`` as
    ``start, end`` byte offsets, and the remaining bytes in ``kept``. Texts are treated as UTF-8
    bytes, so a span boundary may split a character. All occurrences are removed, including those
    that overlap within a text. Matches never cross document boundaries. ``suffixes_per_bucket``
    controls task size and does not affect the result.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Duplicate rows
    count as repeats. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    prepare_workers(docs.sparkSession)
    windows = AnchorSelector(min_bytes)
    texts = docs.select(*key_columns(), text_or_empty().cast("binary").alias("content"))

    seeds = materialize(_find_repeated_seeds(texts, windows, suffixes_per_bucket))
    n_suffixes = seeds.agg(F.sum(F.size("seeds"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession), n_suffixes // suffixes_per_bucket
    )
    spans = (
        join_null_safe(texts, seeds, DOCUMENT_KEY)
        .mapInArrow(
            partial(_sort_into_runs, windows=windows, buckets=buckets),
            _schema(_RUN_TYPE),
        )
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_merge_buckets, windows=windows), _schema(_SPAN_TYPE))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans"))
    )
    texts_with_spans = join_null_safe(texts, spans, DOCUMENT_KEY, "left").select(
        "doc_id", "content", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _schema(_RESULT_TYPE))


@dataclass(frozen=True)
class AnchorSelector:
    """Selects a content-defined anchor for each window of ``length`` bytes."""

    length: int

    @property
    def seed_bytes(self) -> int:
        """The seed length in bytes. A seed fits inside every window that selects its anchor."""
        return (self.length + 2) // 3

    @property
    def choices(self) -> int:
        """The number of candidate anchor offsets in a window."""
        return self.length - self.seed_bytes + 1

    def anchors(self, content: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (anchor offset, seed hash, first window start, last window start) tuples."""
        seed_bytes = self.seed_bytes
        for start in range(0, len(content) - self.length + 1, WINDOWS_PER_SLAB):
            offsets = self._picks(
                content[start : start + WINDOWS_PER_SLAB + self.length - 1]
            )
            boundaries = (np.flatnonzero(offsets[1:] != offsets[:-1]) + 1).tolist()
            run_starts = [0, *boundaries]
            for offset, first, end in zip(
                offsets[run_starts].tolist(), run_starts, [*boundaries, len(offsets)]
            ):
                anchor = start + offset
                seed = xxh3_64_intdigest(content[anchor : anchor + seed_bytes]) >> 1
                yield anchor, seed, start + first, start + end - 1

    def _picks(self, chunk: bytes) -> np.ndarray:
        """Return each window's leftmost position that minimizes the hash of the seed's prefix."""
        n_positions = len(chunk) - self.seed_bytes + 1
        ranks = (
            np.ndarray(n_positions, "<u8", chunk + bytes(8), strides=1)
            * _HASH_MULTIPLIER
        )
        ranks <<= np.uint64(8 * max(0, 8 - self.seed_bytes))
        ranks &= np.uint64(0xFFFFFFFF00000000)
        ranks |= np.arange(n_positions, dtype=np.uint64)
        covered = 1
        while step := min(covered, self.choices - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered += step
        return ranks.astype(np.uint32)


def _schema(row_type: pa.StructType):
    return from_arrow_schema(pa.schema(row_type))


def _to_record_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _find_repeated_seeds(
    texts: DataFrame, windows: AnchorSelector, hot_threshold: int
) -> DataFrame:
    """Return the repeated ``seeds`` and their ``hot`` subset for each text that has any."""
    seed_counts = texts.mapInArrow(
        partial(_extract_seeds, windows=windows), from_arrow_schema(_SEEDS_SCHEMA)
    )
    seeds = materialize(seed_counts)
    totals = (
        seeds.groupBy("seed")
        .agg(F.sum("occurrences").alias("total"))
        .where("total > 1")
    )
    return (
        join_null_safe(seeds, totals, ["seed"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set("seed").alias("seeds"),
            F.collect_set(F.when(F.col("total") > hot_threshold, F.col("seed"))).alias(
                "hot"
            ),
        )
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], windows: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds, occurrences, seeds_per_doc = [], [], []
        for content in batch["content"].to_pylist():
            counts = Counter(map(itemgetter(1), windows.anchors(content)))
            seeds += counts
            occurrences += counts.values()
            seeds_per_doc.append(len(counts))
        keys = batch.select(DOCUMENT_KEY).take(
            np.repeat(np.arange(len(batch)), seeds_per_doc)
        )
        yield pa.record_batch([*keys.columns, seeds, occurrences], schema=_SEEDS_SCHEMA)


def _iter_suffixes(
    content: bytes, seeds: set[int], hot_seeds: set[int], windows: AnchorSelector
) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield (partition hash, anchor offset, suffix, reversed left context) tuples.

    Together, the context and suffix cover exactly the windows that selected the anchor.
    """
    for anchor, seed, first, last in windows.anchors(content):
        if seed in hot_seeds:
            for start in range(first, last + 1):
                window = content[start : start + windows.length]
                yield xxh3_64_intdigest(window), start, window, b""
        elif seed in seeds:
            yield seed, anchor, content[anchor : last + windows.length], content[
                first:anchor
            ][::-1]


def _sort_into_runs(
    batches: Iterator[pa.RecordBatch], windows: AnchorSelector, buckets: int
) -> Iterator[pa.RecordBatch]:
    locations, duplicate_spans = {}, []
    for doc_id, variant, content, seeds, hot_seeds in iter_rows(batches):
        for partition_hash, anchor, suffix, context in _iter_suffixes(
            content, set(seeds), set(hot_seeds), windows
        ):
            location = [doc_id, variant, anchor, False]
            first_location = locations.setdefault(
                (partition_hash % buckets, suffix, context), location
            )
            if first_location is not location:
                first_location[-1] = True
                _append_or_merge_span(
                    duplicate_spans,
                    (doc_id, variant, anchor - len(context), anchor + len(suffix)),
                )
            if len(locations) + len(duplicate_spans) >= SUFFIXES_PER_SORT:
                yield _encode_runs(locations, duplicate_spans, buckets)
                locations, duplicate_spans = {}, []
    yield _encode_runs(locations, duplicate_spans, buckets)


def _append_or_merge_span(spans: list[tuple], span: tuple) -> None:
    """Append a ``(..., start, end)`` span, or merge it into the last if they overlap or touch."""
    if (
        spans
        and spans[-1][:-2] == span[:-2]
        and spans[-1][-2] <= span[-2] <= spans[-1][-1]
    ):
        spans[-1] = (*spans[-1][:-1], max(spans[-1][-1], span[-1]))
    else:
        spans.append(span)


def _encode_runs(
    locations: dict, duplicate_spans: list[tuple], buckets: int
) -> pa.RecordBatch:
    suffixes_by_bucket = defaultdict(list)
    spans_by_bucket = defaultdict(list)
    for (bucket, suffix, context), location in locations.items():
        suffixes_by_bucket[bucket].append((suffix, context, location))
    for index, span in enumerate(duplicate_spans):
        spans_by_bucket[(duplicate_spans[0][1] + index) % buckets].append(span)
    runs, compressor = [], zstandard.ZstdCompressor()
    for bucket in suffixes_by_bucket.keys() | spans_by_bucket.keys():
        run = sorted(suffixes_by_bucket[bucket], key=itemgetter(0))
        entries, text = [], []
        for (lcp, tail), (_, context, location) in zip(
            front_code(map(itemgetter(0), run)), run
        ):
            entries.append((lcp, len(tail), len(context), *location))
            text += (tail, context)
        runs.append(
            (
                bucket,
                entries,
                compressor.compress(b"".join(text)),
                spans_by_bucket[bucket],
            )
        )
    return _to_record_batch(runs, _RUN_TYPE)


def _iter_struct_rows(structs: pa.StructArray) -> Iterator[tuple]:
    return iter_rows([pa.RecordBatch.from_struct_array(structs)])


def _decode_run(entries: pa.StructArray, compressed: bytes) -> Iterator[RunEntry]:
    text = zstandard.decompress(compressed)
    suffix = b""
    end = 0
    for lcp, tail_bytes, context_bytes, *location in _iter_struct_rows(entries):
        tail_end = end + tail_bytes
        suffix = suffix[:lcp] + text[end:tail_end]
        end = tail_end + context_bytes
        yield lcp, suffix, (text[tail_end:end], *location)


def _merge_buckets(
    batches: Iterator[pa.RecordBatch], windows: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, bucket_rows in groupby(rows, key=lambda row: row[0].as_py()):
        runs, spans = [], []
        for _, entries, text, duplicate_spans in bucket_rows:
            runs.append(_decode_run(entries.values, text.as_py()))
            spans.append(duplicate_spans.values)
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(spans))
        chunk = []
        for entry in merge_runs(runs):
            if len(chunk) >= SUFFIXES_PER_COMPARISON and entry[0] < windows.seed_bytes:
                yield _find_repeated_spans(chunk, windows)
                chunk = []
            chunk.append(entry)
        if chunk:
            yield _find_repeated_spans(chunk, windows)


def _find_repeated_spans(
    chunk: list[RunEntry], windows: AnchorSelector
) -> pa.RecordBatch:
    """Return the span covered by repeated windows for each suffix in a suffix array chunk.

    Two windows that start ``offset`` bytes before their anchors are equal when their contexts share
    at least ``offset`` bytes and their suffixes share the rest of the window.
    """
    lcps, suffixes, payloads = zip(*chunk)
    contexts, doc_ids, variants, anchors, is_repeated = zip(*payloads)
    lcps = np.array(lcps)
    anchors = np.array(anchors)
    is_repeated = np.array(is_repeated)
    count = len(chunk)
    context_order = sorted(range(count), key=contexts.__getitem__)
    context_lcps = np.array(
        [lcp for lcp, _ in front_code(contexts[i] for i in context_order)]
    )
    context_rank = np.argsort(context_order)
    min_offset = windows.length - np.fromiter(map(len, suffixes), int)
    max_offset = np.fromiter(map(len, contexts), int)

    starts = np.zeros(count, np.int32)
    ends = np.zeros(count, np.int32)
    for offset in range(windows.choices):
        candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        suffix_class = (lcps < windows.length - offset).cumsum()[candidates]
        context_class = (context_lcps < offset).cumsum()[context_rank[candidates]]
        _, window_class, class_sizes = np.unique(
            suffix_class * (count + 1) + context_class,
            return_inverse=True,
            return_counts=True,
        )
        duplicates = candidates[
            (class_sizes[window_class] > 1) | is_repeated[candidates]
        ]
        starts[duplicates] = anchors[duplicates] - offset
        ends[duplicates] = np.maximum(
            ends[duplicates], starts[duplicates] + windows.length
        )
    spans = pa.record_batch(
        [doc_ids, variants, starts, ends], schema=pa.schema(_SPAN_TYPE)
    )
    return spans.filter(ends > 0)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for doc_id, content, unmerged_spans in iter_rows([batch]):
            spans = []
            for span in unmerged_spans or ():
                _append_or_merge_span(spans, tuple(span))
            bounds = [0, *(bound for span in spans for bound in span), len(content)]
            retained = b"".join(
                content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            results.append((doc_id, len(content), spans, retained))
        yield _to_record_batch(results, _RESULT_TYPE)
