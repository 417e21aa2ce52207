"""Queries that run the corpus operators with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.llm.batches import sanitize_text
from tidewheel.llm.bpe import encode_and_decode
from tidewheel.llm.language_id import fit_language_model, identify_languages
from tidewheel.llm.minhash import MinHashSettings
from tidewheel.llm.mixing import Mixture, plan_mix
from tidewheel.llm.near_dedup import find_near_duplicates
from tidewheel.llm.neighbours import build_index, search_index
from tidewheel.llm.pitman_yor import PitmanYorModel
from tidewheel.llm.token_counts import build_length_table, count_tokens
from tidewheel.llm.token_records import read_token_records, write_token_records
from tidewheel.llm.url_filter import ALLOW, BLOCK, classify_urls
from tidewheel.session import create_literal_table, make_scratch_path
from tidewheel.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 1024
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
N_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def token_record_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token records and return each record's token offset, length and checksum."""
    path = make_scratch_path(spark, "token-records")
    write_token_records(
        read_table(spark, sf_dir, "documents"), path, WORD_TOKENIZER, END_ID
    )
    records = read_token_records(spark, path, packed=True)
    return records.select(
        "doc_id", "start", _count_packed_ids(), F.crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, sf_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to ``MIXTURE``, with its source's size and target."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on four-word shingles, and flag one per cluster to keep."""
    settings = MinHashSettings(shingle_words=4, similarity=0.8)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), settings).drop(
        "row_hash"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, sf_dir, "documents"), BYTE_TOKENIZER, packed=True
    ).select(
        "doc_id",
        _count_packed_ids(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents, then label all documents and their spans."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed ``TOKEN_LIMIT``."""
    docs = read_table(spark, sf_dir, "documents")
    return count_tokens(docs, build_length_table(docs, BYTE_TOKENIZER)).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the Pitman-Yor model on six sevenths of the documents, then score all documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = PitmanYorModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.predictor.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 inner-product neighbours of every 20th one, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_index(
        build_index(embeddings), queries, N_NEIGHBOURS, skip_own_id=True
    )


def _is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the third of ``folds`` folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _count_packed_ids() -> Column:
    return F.expr("length(token_ids) div 4 AS n_tokens")
