"""Build a tokenized training mix from raw documents: filter by language, remove near-duplicates, mix sources, encode.

Every stage takes a SparkSession, the previous stage's output, and the table directory. All stages but the last
preserve their input columns, regardless of column names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.llm.batches import sanitize_text
from tidewheel.llm.bpe import encode_and_decode
from tidewheel.llm.language_id import fit_language_model, filter_by_language
from tidewheel.llm.mixing import mix_sources
from tidewheel.llm.near_dedup import drop_near_duplicates
from tidewheel.llm.queries import BYTE_TOKENIZER, MIXTURE
from tidewheel.session import materialize
from tidewheel.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one of the languages learned from the labelled documents.

    Unlabelled documents are classified like any other. Null texts and texts without letters are dropped. If no
    document has a label, all documents are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the smallest id in each group.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null is treated as a separate source. Repeated documents keep their id.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they decode back to its text. Null texts produce no ids."""
    return encode_and_decode(docs, BYTE_TOKENIZER).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == sanitize_text("text")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
