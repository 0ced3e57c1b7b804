"""Queries that run the operators on the corpus tables with production settings.

Each query takes a Spark session and the directory containing `documents`, `labels`, `pages` and
`embeddings` as `<name>.parquet`. Large outputs are summarised by their sizes and digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lienhouse.llm.bpe import BpeCodec
from lienhouse.llm.curve_search import approximate_top_k
from lienhouse.llm.kd_search import exact_top_k, quantize
from lienhouse.llm.packing import tokenize_and_chunk, pack_chunks
from lienhouse.llm.quality import QualityModel, train_quality_model
from lienhouse.llm.repeats import remove_repeated_passages
from lienhouse.llm.simhash import find_near_duplicate_groups
from lienhouse.llm.text_encoders import ID_BYTES
from lienhouse.llm.token_files import read_token_files, write_token_files
from lienhouse.llm.tokens import resolve_tokenizer_path
from lienhouse.llm.url_filter import extract_alias_links, judge_urls
from lienhouse.llm.warc import read_warc, resolve_revisits, write_warc
from lienhouse.session import scratch_folder
from lienhouse.sources.tables import create_small_dataframe, table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_QUALITY = 0.7
REPEAT_WINDOW = 20
SEQUENCE_TOKENS = 2048

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# URL filter rules as (action, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its first column if it has fewer partitions than cores."""
    df = spark.read.parquet(table_path(tables, name))
    parallelism = spark.sparkContext.defaultParallelism
    has_enough_partitions = df.select().rdd.getNumPartitions() >= parallelism
    return df if has_enough_partitions else df.repartition(parallelism, df[0])


def train_corpus_quality_model(documents: DataFrame, tables: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the 25% holdout set."""
    labels = documents.sparkSession.read.parquet(table_path(tables, "labels"))
    return train_quality_model(documents, labels.filter(f"NOT ({_IS_HELD_OUT})"))


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents with end token 0, chunk them to fit a sequence, and add checksums."""
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, tables, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC and read back their record types, payload sizes and digests."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(
        spark.read.parquet(table_path(tables, "pages")), warc_dir, revisit_bytes=1000
    )
    records = read_warc(spark, warc_dir).filter("page_id IS NOT NULL")
    payload_stats = records.selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved = resolve_revisits(payload_stats, ["payload_bytes", "payload_digest"])
    return resolved.drop("record_id", "refers_to_record")


def approximate_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, tables, "documents")
    return documents.select(
        "doc_id",
        expr(f"{_IS_HELD_OUT} AS held_out"),
        train_corpus_quality_model(documents, tables).score("text").alias("score"),
    ).withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL or an alias."""
    pages = read_corpus_table(spark, tables, "pages")
    rules = create_small_dataframe(
        spark, URL_RULES, "action string, host string, path string"
    )
    verdicts = judge_urls(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sequence id and offset assigned to every document chunk."""
    chunks = build_training_chunks(read_corpus_table(spark, tables, "documents"))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of the remaining text."""
    documents = spark.read.parquet(table_path(tables, "documents")).select(
        "doc_id", "text"
    )
    normalized_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    )
    return remove_repeated_passages(documents, REPEAT_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write token files with end token 2; read back each document's offset, length and checksum."""
    token_dir = scratch_folder(spark, "tokens")
    documents = spark.read.parquet(table_path(tables, "documents"))
    write_token_files(
        documents, token_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    codec = BpeCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    documents = read_corpus_table(spark, tables, "documents")
    return documents.select(
        "doc_id", codec.round_trip("text").alias("coded")
    ).selectExpr(
        "doc_id",
        f"length(coded.ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.text, 256) AS decoded_sha256",
    )


def exact_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the exact top 5 by inner product for every 50th embedding, quantized to 1/256 steps."""
    vectors = quantize(spark.read.parquet(table_path(tables, "embeddings")), scale=256)
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
