"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing `documents.parquet` and `labels.parquet`. Each stage takes a
SparkSession, the previous stage's output and that directory. Every stage treats null text as empty
and returns an empty result for empty input. All stages except the last preserve their input
columns, regardless of column names.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lienhouse.llm import queries
from lienhouse.llm.packing import pack_chunks
from lienhouse.llm.repeats import remove_repeated_passages
from lienhouse.llm.simhash import drop_near_duplicates
from lienhouse.session import build_session, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Only the text is scored, so duplicates get the same result."""
    return docs.filter(
        queries.train_corpus_quality_model(docs, sf_dir).score("text")
        >= queries.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Also drop duplicate rows and null IDs."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence; duplicate rows count as later occurrences.

    `n_chars` is recomputed when the text changes. Documents that have all their words removed are
    dropped, as are rows with a null ID.
    """
    nested_df = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    cleaned_df = remove_repeated_passages(nested_df, queries.REPEAT_WINDOW)
    updated_columns = {
        "text": col("text"),
        "n_chars": expr("IF(n_removed > 0, length(text), rest.n_chars)"),
    }
    return cleaned_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs, sequence and offset, skipping null document IDs."""
    packed_df = pack_chunks(
        queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
