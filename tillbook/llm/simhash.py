"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. Each segment is therefore indexed once per bit, with that bit
masked out, so an equi-join finds the candidate pairs. For k = 3 the join keys have 31 bits, versus
16 with exact segment matching, which produces far fewer false positives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.graphs import connected_components
from tillbook.distributed.joins import join_null_safe
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    filter_documents_by_key,
    key_columns,
    let,
    lower_ascii,
    build_shingles,
    text_or_empty,
    split_words,
)
from tillbook.llm.workers import prepare_workers, get_shuffle_partitions
from tillbook.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
# Fingerprints that share a signature are compared in tiles of roughly TILE_SIZE x TILE_SIZE.
TILE_SIZE = 512
# Batch sizes that bound per-task memory.
PAIRS_PER_STEP = 1 << 20
HASHES_PER_STEP = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group texts into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id, variant, fingerprint``, the ``component_id`` (the
    smallest document id in the component), and ``kept``, which flags the representative row.

    Null and blank texts have fingerprint 0, which is matched like any other value. A null id is the
    representative only if the component has no other id. Rows with the same id and text get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_df = materialize(fingerprints(docs, shingle_words))
    # Both lookup tables grow with the corpus, so use sort-merge joins to avoid broadcasting them.
    components = connected_components(
        build_near_duplicate_edges(fingerprint_df, max_distance)
    ).hint("merge")
    joined = join_null_safe(
        fingerprint_df,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    representatives = (
        members.groupBy("root").agg(F.min(sort_key).alias("leader")).hint("merge")
    )
    return join_null_safe(members, representatives, ["root"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns."""
    return filter_documents_by_key(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` columns and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, including
    repeats. ASCII letters are lowercased first. A text shorter than a shingle forms one shingle.
    """
    prepare_workers(docs.sparkSession)
    shingles = let(
        split_words(lower_ascii(text_or_empty())),
        lambda words: F.when(
            F.size(words).between(1, shingle_words - 1),
            F.array(F.concat_ws(" ", words)),
        ).otherwise(build_shingles(words, shingle_words)),
    )
    hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
    hashed = docs.select(*key_columns(), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _compute_fingerprints, "doc_id long, variant long, fingerprint long"
    )


def build_near_duplicate_edges(
    fingerprint_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return fingerprint edges ``a, b`` with the same components as the full near-duplicate graph.

    Fingerprints are deduplicated first. Frequent signatures are split into tiles to distribute the
    work across tasks. Every candidate pair is verified, and each task emits a spanning forest of
    its matches.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    prepare_workers(fingerprint_df.sparkSession)
    # Use a fixed partition count because each of these small rows explodes into dozens.
    n_partitions = get_shuffle_partitions(fingerprint_df.sparkSession)
    distinct = fingerprint_df.select("fingerprint").distinct().repartition(n_partitions)
    signatures = _build_signatures(distinct, max_distance)
    left_count = F.count_if(~F.col("is_right"))
    right_count = F.count_if("is_right")
    tile_counts = (
        signatures.groupBy("signature", "is_whole")
        .agg(left_count.alias("height"), right_count.alias("width"))
        .filter("least(height, width) > int(is_whole)")
        .selectExpr(
            "signature",
            f"ceil(height / {tile_size}) ys",
            f"ceil(width / {tile_size}) xs",
        )
    )
    salt = F.expr("pmod(xxhash64(fingerprint), IF(is_right, xs, ys))").alias("strip")
    # Spark estimates the signatures' size from their fingerprints and would broadcast them all.
    salted_groups = materialize(
        join_null_safe(signatures, tile_counts.hint("merge"), ["signature"])
        .groupBy("signature", "ys", "xs", "is_right", salt)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    left_df = salted_groups.filter("NOT is_right").selectExpr(
        "signature",
        "strip AS y",
        "explode(sequence(0, xs - 1)) AS x",
        "members AS left",
    )
    right_df = salted_groups.filter("is_right").selectExpr(
        "signature",
        "explode(sequence(0, ys - 1)) AS y",
        "strip AS x",
        "members AS right",
    )
    tiles = left_df.join(right_df.hint("merge"), ["signature", "y", "x"]).select(
        "left", "right"
    )
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _build_signatures(fingerprint_df: DataFrame, max_distance: int) -> DataFrame:
    """Generate each fingerprint's signatures and assign each to a side of the join.

    For a deletion variant, the masked bit's value determines the side, so only segments that differ
    in that bit match. Equal segments match once on the full-segment signature, which is emitted on
    both sides.
    """
    n_segments = max_distance // 2 + 1
    variants = []
    for start, end in pairwise(BITS * i // n_segments for i in range(n_segments + 1)):
        segment_mask = (1 << end) - (1 << start)
        variants += [(segment_mask, 0, 0), (segment_mask, 0, 1)]
        variants += [
            (segment_mask ^ 1 << bit, 1 << bit, 0) for bit in range(start, end)
        ]
    variant_arrays = np.array(variants, np.uint64).view(np.int64).T
    exploded_variants = F.inline(F.arrays_zip(*map(F.lit, variant_arrays))).alias(
        "kept", "blanked", "side"
    )
    return fingerprint_df.select("fingerprint", exploded_variants).selectExpr(
        "fingerprint",
        "xxhash64(kept, fingerprint & kept) AS signature",
        "(fingerprint & blanked | side) <> 0 AS is_right",
        "blanked = 0 AS is_whole",
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, hash_counts = _flatten_list_array(batch["hashes"])
        hashes = hashes.view(np.uint8).reshape(-1, 8)
        bit_counts = np.zeros((len(batch), BITS), np.int64)
        for row, (first, end) in enumerate(
            pairwise([0, *hash_counts.cumsum().tolist()])
        ):
            for start in range(first, end, HASHES_PER_STEP):
                bits = np.unpackbits(hashes[start : min(end, start + HASHES_PER_STEP)])
                bit_counts[row] += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        simhashes = np.packbits(2 * bit_counts > hash_counts[:, None]).view(np.int64)
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(simhashes)
        )


def _flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_sizes), (right, right_sizes) = _flatten_list_array(
            batch["left"]
        ), _flatten_list_array(batch["right"])
        candidate_counts = np.repeat(right_sizes, left_sizes)
        right_offsets = np.repeat(right_sizes.cumsum() - right_sizes, left_sizes)
        split_points = (
            np.flatnonzero(np.diff(candidate_counts.cumsum() // PAIRS_PER_STEP)) + 1
        )
        forests = []
        for rows in np.split(np.arange(len(left)), split_points):
            counts = candidate_counts[rows]
            shift = np.repeat(right_offsets[rows] + counts - counts.cumsum(), counts)
            pairs = np.stack(
                [np.repeat(left[rows], counts), right[np.arange(len(shift)) + shift]]
            )
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            forests.append(_spanning_forest(pairs[:, is_match]))
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(forests))), names=["a", "b"]
        )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges linking each component's smallest node to its others."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]
