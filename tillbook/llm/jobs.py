"""Predefined jobs that each apply one operator to a full table in ``data_dir``.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``pages.parquet`` (page_id, url, html). Vocabulary files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
Files are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import warc_archive
from tillbook.llm.exact_copies import find_exact_duplicates
from tillbook.llm.lexicon import Lexicon
from tillbook.llm.mixing import Mixture, plan_mixture, assign_cyclic_weights
from tillbook.llm.quality_rules import evaluate_quality
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.sentence_pieces import encode_pieces
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.token_shards import read_token_shards, write_token_shards
from tillbook.llm.toxicity import learn_lexicon, score_toxicity
from tillbook.llm.url_filter import apply_url_rules, write_url_rules
from tillbook.llm.warc_source import read_warc
from tillbook.workspace import generate_temp_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0

MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Independent DuckDB reference queries for the output of two of the jobs.
EXACT_COPIES_SQL = f"""
    WITH folded AS (
        SELECT
            doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents
    )
    SELECT
        doc_id,
        max(doc_id) OVER same AS keep_id,
        count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept,
        sha256(text) AS text_sha256
    FROM folded
    WINDOW same AS (PARTITION BY text)
"""
URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    parts AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                '{ascii_uppercase}', '{ascii_lowercase}'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT
        page_id, p.host, p.path,
        arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
        coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
    FROM parts p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY page_id, p.host, p.path
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, which must be the same on every machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset and checksum."""
    output = output or generate_temp_path(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    write_token_shards(docs, output, tokenizer_path, END_OF_DOCUMENT_ID)
    stored_docs = read_token_shards(spark, output, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "variant"
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage removal counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and deviation from its language's baseline."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labelled ``docs``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a lexicon trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_lexicon(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "matches"
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5x the corpus size, weighted by ``MIX_WEIGHTS``, capped at two epochs."""
    return plan_mixture(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE, MIX_MAX_EPOCHS
    )


def report_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to the mixture and its source's target size."""
    documents = build_default_mixture(
        read_table(spark, data_dir, "documents")
    ).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether it round-trips."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))


def url_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index ``URL_RULES`` and return the applied rule and verdict for each page."""
    output = output or generate_temp_path(spark, "url-rules")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    write_url_rules(rules, output)
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), output)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back each page's record.

    Size and digest are computed from the payload for response records. Revisit records have no
    payload, so both values come from their headers.
    """
    output = output or generate_temp_path(spark, "warc")
    warc_archive.write_warc(read_table(spark, data_dir, "pages"), output)
    records = read_warc(spark, output).filter(
        F.col("record_type").isin("response", "revisit")
    )
    payload = F.col("payload")
    is_response = F.col("record_type") == "response"

    def get_long_header(header: str) -> Column:
        return F.col("headers")[header.lower()].cast("long")

    size = F.when(is_response, F.length(payload)).otherwise(
        get_long_header(warc_archive.PAYLOAD_LENGTH_HEADER)
    )
    header_digest = F.substring_index("payload_digest", ":", -1)
    digest = F.when(is_response, warc_archive.base32_sha1(payload)).otherwise(
        header_digest
    )
    return records.select(
        get_long_header(warc_archive.PAGE_ID_HEADER).alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        get_long_header(warc_archive.REFERS_TO_PAGE_ID_HEADER).alias("refers_to"),
    )
