"""Exact deduplication by deterministic naming, using only DataFrame operations.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and the position of the first
becomes their shared integer id (``name``). Adjacent ids are then paired and each distinct pair gets
a new id, level by level, until each text has a single id. Hashes are only used to partition blocks,
so collisions cannot cause false matches. The text is shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    filter_documents_by_key,
    key_columns,
    let,
    lower_ascii,
    text_or_empty,
)
from tillbook.llm.workers import get_shuffle_partitions
from tillbook.workspace import materialize

BLOCK_BYTES = 1024
# A block with more copies than this is salted across tasks, and its ids are merged afterwards.
COPIES_PER_SALT = 256
# Caps the broadcast list of salted blocks. An unlisted block fills under 1/16 of a partition.
SALTED_BLOCKS_PER_PARTITION = 16


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing and mark the largest id as kept.

    Returns ``doc_id, variant, keep_id, group_size, kept, text_sha256`` for every row.
    ``text_sha256`` is a digest of the lowercased text for auditing and is not used for grouping.

    Null and empty texts form one group. A null id sorts lowest. If several case variants share
    the largest id, one of them is kept. Rows with the same id and text are each counted and
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select(
        *key_columns(), F.sha2(_lowercase_text(), 256).alias("text_sha256")
    )
    keyed_docs = materialize(
        join_null_safe(keyed_docs, _build_dedup_keys(docs, block_bytes), DOCUMENT_KEY)
    )
    groups = keyed_docs.groupBy("level", "name").agg(
        _canonical_key(), F.count("*").alias("group_size")
    )
    return join_null_safe(keyed_docs, groups, ["level", "name"]).select(
        *DOCUMENT_KEY,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.struct(*DOCUMENT_KEY) == F.col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``find_exact_duplicates`` group."""
    groups = (
        _build_dedup_keys(docs, block_bytes)
        .groupBy("level", "name")
        .agg(_canonical_key())
    )
    return filter_documents_by_key(docs, groups.select("keeper.*"))


def _lowercase_text() -> Column:
    return lower_ascii(text_or_empty())


def _build_dedup_keys(docs: DataFrame, block_bytes: int) -> DataFrame:
    return assign_content_ids(
        docs.select(*key_columns(), _lowercase_text().alias("text")), block_bytes
    )


def _canonical_key() -> Column:
    return F.max(F.struct(*DOCUMENT_KEY)).alias("keeper")


def assign_content_ids(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each ``DOCUMENT_KEY`` a ``level, name`` pair that is equal exactly when texts are.

    A text is excluded from later levels once it is reduced to one id, so the levels shrink
    quickly. The number of levels is logarithmic in the block count of the longest text.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    levels = [_assign_block_ids(_split_into_blocks(texts, block_bytes))]
    max_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_merge_adjacent_ids(levels[-1].filter("parts > 1")))
    content_ids = [
        level_ids.filter("parts = 1").select(
            *DOCUMENT_KEY, F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, content_ids).distinct()


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` of UTF-8 bytes. Empty text produces one empty block."""

    def split_bytes(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, block_bytes)
        )

    chunked = texts.select(
        *DOCUMENT_KEY, let(F.col("text").cast("binary"), split_bytes).alias("blocks")
    )
    with_counts = chunked.withColumn("parts", F.size("blocks"))
    return with_counts.select(
        *DOCUMENT_KEY, "parts", F.posexplode_outer("blocks").alias("place", "block")
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    keyed_blocks = _add_shuffle_keys(blocks)
    block_window = Window.partitionBy("route", "block")
    block_ids = materialize(
        keyed_blocks.repartition("route")
        .sortWithinPartitions("route", "block")
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumn("name", F.min("serial").over(block_window))
        .withColumn("sample", F.expr("IF(salted AND serial = name, block, NULL)"))
        .select(*DOCUMENT_KEY, "parts", "place", "name", "sample")
    )
    canonical_id = F.min("name").over(Window.partitionBy("sample")).alias("merged")
    id_mapping = materialize(
        block_ids.filter("sample IS NOT NULL").select("name", canonical_id)
    )
    return join_null_safe(block_ids, id_mapping, ["name"], "left").select(
        *DOCUMENT_KEY, "parts", "place", F.coalesce("merged", "name").alias("name")
    )


def _add_shuffle_keys(blocks: DataFrame) -> DataFrame:
    """Add the hash-based shuffle key ``route``. Frequent blocks are ``salted`` to avoid skew."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    hashed = blocks.withColumn("hash", F.xxhash64("block"))
    num_salts = F.least(F.ceil(F.col("count") / COPIES_PER_SALT), F.lit(num_partitions))
    hot_keys = materialize(
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") > COPIES_PER_SALT)
        .orderBy(F.desc("count"), "hash")
        .limit(SALTED_BLOCKS_PER_PARTITION * num_partitions)
        .select("hash", num_salts.alias("salts"))
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64(*DOCUMENT_KEY, "place"), F.col("salts")), F.lit(0)
    )
    return hashed.join(F.broadcast(hot_keys), "hash", "left").select(
        *blocks.columns,
        F.col("hash").bitwiseXOR(salt).alias("route"),
        F.col("salts").isNotNull().alias("salted"),
    )


def _merge_adjacent_ids(names: DataFrame) -> DataFrame:
    """Replace each pair of adjacent ids with one new id, padding an incomplete pair with null."""
    pair_cols = [
        F.expr("(parts + 1) DIV 2").alias("parts"),
        F.expr("place DIV 2").alias("pair"),
    ]
    pairs = names.groupBy(*DOCUMENT_KEY, *pair_cols).agg(
        F.expr("max(IF(place % 2 = 0, name, NULL))").alias("first"),
        F.expr("max(IF(place % 2 = 1, name, NULL))").alias("second"),
    )
    pair_ids = (
        pairs.select("first", "second")
        .distinct()
        .sortWithinPartitions("first", "second")
        .withColumn("name", F.monotonically_increasing_id())
    )
    encoded = join_null_safe(pairs, pair_ids, ["first", "second"])
    return materialize(
        encoded.select(*DOCUMENT_KEY, "parts", F.col("pair").alias("place"), "name")
    )
