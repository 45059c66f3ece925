"""Pipeline that filters, deduplicates, mixes and encodes raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null texts are treated as empty, ids may be null or
duplicated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs
from tillbook.llm.exact_copies import drop_exact_duplicates
from tillbook.llm.mixing import build_mixed_documents
from tillbook.llm.sentence_pieces import encode_pieces
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.workspace import generate_temp_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in ``sf_dir``."""
    training_docs = jobs.read_table(spark, sf_dir, "documents")
    return drop_toxic(docs, jobs.train_toxicity_lexicon(training_docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus so that each source contributes its target share of words.

    A document appears once per epoch in which it is sampled, so zero to two times. If only some of
    its blocks are sampled, its text is reduced to their words. Texts with no words are never sampled.
    """
    mixed_df = build_mixed_documents(docs, jobs.build_default_mixture(docs))
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as its n-best SentencePiece segmentations, with a round-trip check."""
    return encode_pieces(docs, jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = generate_temp_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
