"""Store token ids in compressed binary shards with random access by document.

The output folder contains one ``seekable_zstd`` file per ``doc_id`` range and a Parquet manifest
with one row per file. The manifest is committed last, so readers never see partial output.
"""

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.distributed.ranking import partition_in_order
from tillbook.llm.documents import DOCUMENT_KEY, valid_utf8_text, key_columns
from tillbook.llm.seekable_zstd import FrameReader, FrameWriter
from tillbook.llm.shared_files import (
    create_file,
    create_output_folder,
    open_file,
    qualified,
)
from tillbook.llm.word_memo import WordEncodingCache, split_into_words
from tillbook.llm.workers import (
    from_byte_buffers,
    to_byte_buffers,
    prepare_workers,
    iter_rows,
    get_shuffle_partitions,
)

MANIFEST_FILE = "manifest.parquet"
MANIFEST_SCHEMA = "shard long, documents long, tokens long, first_id long, last_id long"
# Shard index layout: bytes per token, the count of leading null doc ids, then the non-null doc ids.
INDEX_HEADER = struct.Struct("<qq")
TOKENS_PER_BATCH = 1 << 20
MEMO_BYTES = 64 << 20
# Tokenizer throughput peaks at about this many words per text.
WORDS_PER_TEXT = 64


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write shards sorted by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` file that every executor can read. ``folder`` must not
    contain any files. Writes at most ``shards`` files, by default one per shuffle partition.

    A null or empty text is stored as just ``end_id``. Null doc ids sort first, and rows with the
    same id are all kept, ordered by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = create_output_folder(spark, folder)
    write_fn = partial(
        _write_shard, folder=folder, tokenizer_path=tokenizer_path, end_id=end_id
    )
    texts = docs.select(*key_columns(), valid_utf8_text().alias("text"))
    (
        partition_in_order(texts, DOCUMENT_KEY, shards or get_shuffle_partitions(spark))
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(write_fn, MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/{MANIFEST_FILE}")
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    wanted: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the global token offset.

    If ``wanted`` is given, only frames for the documents in its ``doc_id`` column are read; null
    and unknown ids are ignored. ``ids`` is an array or, if ``packed``, a binary value of
    little-endian 32-bit integers. A frame checksum mismatch fails the job.
    """
    prepare_workers(spark)
    folder = qualified(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST_FILE}")
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards = manifest.select("shard", start_offset.alias("start"))
    if wanted is None:
        requests = shards.withColumn("doc_ids", F.lit(None).cast("array<long>"))
    else:
        requests = shards.join(_group_ids_by_shard(wanted, manifest), "shard")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return requests.repartition(get_shuffle_partitions(spark), "shard").mapInArrow(
        partial(_read_shards, folder=folder, packed=packed), schema
    )


def get_shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/tokens-{shard:06d}.zst"


class TextEncoder:
    """Encodes full texts with a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer always starts a token at a space after a visible character, and at
    a period or comma after a letter. For these tokenizers, texts are split at those boundaries and
    each distinct word is encoded once. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and all(
                re.fullmatch(r"[\w<>|/\[\]]+", token.content, re.ASCII)
                and not (token.lstrip or token.rstrip)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.vocabulary_size = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        encode_fn = self._encode_words if self._by_word else self._encode_each
        self._memo = WordEncodingCache(encode_fn, MEMO_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        words = split_into_words(texts, self._word_starts)
        ids, word_offsets = words.gather(self._memo.look_up(words.distinct))
        return ids, word_offsets[words.bounds]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data), bool)
        if self._by_word:
            prev_byte, byte = data[:-1], data[1:]
            after_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~"))
            # Include two-byte UTF-8 characters from U+00C0 up, none of which are whitespace.
            after_visible[1:] |= (prev_byte[:-1] >= 0xC3) & (prev_byte[:-1] <= 0xDF)
            after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
            is_punctuation = (byte == ord(".")) | (byte == ord(","))
            is_word_start[1:] = (
                after_visible & (byte == ord(" ")) | after_letter & is_punctuation
            )
        return is_word_start

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("i", enc.ids).tobytes() for enc in encodings], pa.large_binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where token boundaries allow, which halves the cost."""
        ends_with_space = pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))
        is_standalone = pc.or_(pc.invert(pc.starts_with(words, " ")), ends_with_space)
        data, word_offsets = to_byte_buffers(words.filter(pc.invert(is_standalone)))
        texts = from_byte_buffers(
            data, np.append(word_offsets[:-1:WORDS_PER_TEXT], len(data))
        )
        ids, _ = to_byte_buffers(self._encode_each(texts.cast(pa.large_string())))
        token_ends = self._token_bytes[ids.view(np.int32)].cumsum()
        batched_ids = from_byte_buffers(
            ids, 4 * token_ends.searchsorted(word_offsets, "right")
        )
        results = pa.concat_arrays(
            [batched_ids, self._encode_each(words.filter(is_standalone))]
        )
        return results.take(pc.sort_indices(pc.sort_indices(is_standalone)))


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_path: str) -> TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_path)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = _get_encoder(tokenizer_path)
    byte_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    doc_ids, num_docs, num_tokens = [], 0, 0
    with create_file(get_shard_path(folder, shard)) as out:
        writer = FrameWriter(out)
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(f"<u{byte_width}"), offsets[1:], end_id)
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist()):
                writer.add(ids[start:end].tobytes())
            doc_ids += batch["doc_id"].drop_null().to_pylist()
            num_docs, num_tokens = num_docs + len(batch), num_tokens + len(ids)
        header = INDEX_HEADER.pack(byte_width, num_docs - len(doc_ids))
        writer.finish(header + np.array(doc_ids, "<i8").tobytes())
    entry = {"shard": shard, "documents": num_docs, "tokens": num_tokens}
    entry.update(
        first_id=min(doc_ids, default=None), last_id=max(doc_ids, default=None)
    )
    yield pa.record_batch(
        {name: pa.array([value], pa.int64()) for name, value in entry.items()}
    )


def _group_ids_by_shard(wanted: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group requested doc ids by shard id range. Only one range per shard is sent to executors."""
    ranges = manifest.select("shard", "first_id", "last_id").dropna().orderBy("shard")
    shards, first_ids, last_ids = (
        column.to_numpy() for column in ranges.toArrow().columns
    )

    @F.arrow_udf("array<long>")
    def find_shards(doc_ids: pa.Array) -> pa.Array:
        bounds = zip(
            last_ids.searchsorted(doc_ids), first_ids.searchsorted(doc_ids, "right")
        )
        return pa.array(
            [shards[start:end] for start, end in bounds], pa.list_(pa.int64())
        )

    requested_ids = wanted.select(F.col("doc_id").cast("long")).dropna()
    ids_with_shard = requested_ids.withColumn("shard", F.explode(find_shards("doc_id")))
    return ids_with_shard.groupBy("shard").agg(F.collect_set("doc_id").alias("doc_ids"))


def _read_shards(
    requests: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard, shard_start, requested_ids in iter_rows(requests):
        with open_file(get_shard_path(folder, shard)) as source:
            yield from _read_shard(
                FrameReader(source), shard_start, requested_ids, packed
            )


def _read_shard(
    reader: FrameReader, shard_start: int, wanted: list[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    byte_width, num_null_ids = INDEX_HEADER.unpack_from(reader.index)
    non_null_ids = np.frombuffer(reader.index, "<i8", offset=INDEX_HEADER.size)
    doc_ids = pa.concat_arrays(
        [pa.nulls(num_null_ids, pa.int64()), pa.array(non_null_ids)]
    )
    token_counts = reader.plain_sizes // byte_width
    start_offsets = shard_start + token_counts.cumsum() - token_counts
    if wanted is None:
        frame_indices = np.arange(len(token_counts))
    else:
        frame_indices = num_null_ids + np.flatnonzero(np.isin(non_null_ids, wanted))
    batch_numbers = token_counts[frame_indices].cumsum() // TOKENS_PER_BATCH
    for indices in np.split(frame_indices, np.flatnonzero(np.diff(batch_numbers)) + 1):
        ids = np.frombuffer(
            b"".join(map(reader.read, indices.tolist())), f"<u{byte_width}"
        ).astype("<i4")
        offsets = np.append(0, token_counts[indices].cumsum())
        if packed:
            ids_column = from_byte_buffers(ids, 4 * offsets).cast(pa.binary())
        else:
            ids_column = pa.ListArray.from_arrays(offsets, ids)
        columns = [
            doc_ids.take(indices),
            start_offsets[indices],
            token_counts[indices],
            ids_column,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
