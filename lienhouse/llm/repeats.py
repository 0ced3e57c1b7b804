"""Passage-level deduplication of a corpus using sharded Aho-Corasick automata.

Documents are partitioned once into shards of a few megabytes, and every step reuses that shuffle:

1. Compute a seed (minimizer) for each word window: the minimum hash of its short n-grams. Identical
   windows have the same seed and adjacent windows usually share one, so the corpus-wide count
   covers only an eighth as many seeds as words.
2. Compare windows with duplicate seeds by hash to find each duplicate's first occurrence. Merge
   adjacent windows into passages when their first occurrences are also adjacent.
3. Fetch each passage's words from its first occurrence and send them to the shards that repeat it.
4. Compile each shard's passages into automata and scan all of the shard's documents with them.

Words are removed only on an exact match with earlier text, never on a hash match alone. Each shard
emits a seed or window once regardless of how often it occurs there, so even a passage shared by a
third of the documents produces only one row per shard.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from lienhouse.errors import InvalidInputError
from lienhouse.llm import phrase_shards
from lienhouse.llm.ordering import with_prefix_sum
from lienhouse.llm.phrase_shards import Shard
from lienhouse.llm.tasks import map_batches, map_cogroups, ship_library
from lienhouse.operators.joins import lookup_join
from lienhouse.session import checkpoint

# Above this occurrence count, a seed's windows are spread across all tasks to avoid skew.
COMMON_SEED = 2000
# Passages are split after about this many windows, at the same boundaries for every shard.
PASSAGE_WINDOWS = 256

# Per-row overhead added to the text size when sizing shards.
_ROW_BYTES = 100
_RESULT_COLUMNS = ("n_words", "n_removed", "removed")


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, *, shard_bytes: int = 4_000_000
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that has an earlier occurrence.

    An occurrence is earlier if, in the original input, it starts in a document with a smaller
    `doc_id` or at a lower offset in the same document. Words are split on ASCII whitespace and
    compared without normalization. Removed words also lose their trailing whitespace; all other
    text is unchanged. Adds `n_words`, `n_removed` and `removed` (end-exclusive word index spans).

    A null text has no words and stays null. Ties on `doc_id` are broken by text order, so a
    repeated row counts as a duplicate. Rows with a null id are dropped. Other columns are preserved
    unless their names collide with the added ones. Empty input returns an empty result.
    """
    if window < 2:
        raise InvalidInputError("A window needs at least two words")
    documents = documents.filter("doc_id IS NOT NULL").drop(*_RESULT_COLUMNS)
    rows = shard_documents(documents, shard_bytes)

    def deduplicate_shard(texts, passages):
        shard = Shard(texts, window)
        return shard.remove_passages(passages).append_column("rest", shard.rows["rest"])

    schema = StructType.fromDDL(phrase_shards.REMOVAL_DDL).add(rows.schema["rest"])
    cleaned = map_cogroups(
        rows, _passages_by_shard(rows, window), ["shard"], deduplicate_shard, schema
    )
    return cleaned.select(
        *(c if c == "text" else col("rest")[c].alias(c) for c in documents.columns),
        "n_words",
        expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        "removed",
    )


def shard_documents(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Return `(shard, doc_id, text, rest)`, hashing ids into shards of about `shard_bytes`.

    Rows of a skewed id that would overflow a shard are sorted and range-partitioned into additional
    shards. For a given id, a lower-numbered shard therefore always holds the earlier texts.
    """
    rows = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text", "struct(* EXCEPT (text)) AS rest"
    )
    sized = rows.withColumn(
        "bytes", expr(f"coalesce(octet_length(text), 0L) + {_ROW_BYTES}")
    )
    id_stats = sized.groupBy("doc_id").agg(
        expr("sum(bytes) AS total"),
        expr(f"count(*) > 1 AND sum(bytes) > {shard_bytes} AS is_crowded"),
    )
    unskewed_bytes, num_skewed_ids = id_stats.selectExpr(
        "sum(total) FILTER (WHERE NOT is_crowded)", "count_if(is_crowded)"
    ).first()
    num_hash_shards = math.ceil((unskewed_bytes or 1) / shard_bytes)
    hash_shard_expr = f"pmod(hash(doc_id), {num_hash_shards}) AS shard"
    if not num_skewed_ids:
        return rows.selectExpr(hash_shard_expr, "*")

    flagged = lookup_join(
        sized, checkpoint(id_stats.filter("is_crowded")), ["doc_id"], salt_by=["text"]
    )
    # A unique tiebreaker lets the range sort split identical rows across partitions.
    skewed = flagged.filter("is_crowded").withColumn(
        "serial", monotonically_increasing_id()
    )
    with_offsets, _ = with_prefix_sum(
        checkpoint(skewed), ["doc_id", "text", "serial"], "bytes", "before"
    )
    range_shard_expr = f"int({num_hash_shards} + before DIV {shard_bytes}) AS shard"
    hash_sharded = flagged.filter("is_crowded IS NULL").selectExpr(
        hash_shard_expr, *rows.columns
    )
    return hash_sharded.union(with_offsets.selectExpr(range_shard_expr, *rows.columns))


def _passages_by_shard(rows: DataFrame, window: int) -> DataFrame:
    """Return the phrase and first occurrence of every duplicate passage in each shard."""
    passage_refs = _merge_runs(_find_duplicate_windows(rows, window), window)
    passage_texts = map_cogroups(
        rows,
        passage_refs.selectExpr(
            "source_shard AS shard", "source_start", "words"
        ).distinct(),
        ["shard"],
        lambda texts, passages: Shard(texts, window).quote_passages(passages),
        phrase_shards.PASSAGE_DDL,
    )
    return passage_refs.join(
        passage_texts, ["source_shard", "source_start", "words"], "left"
    )


def _find_duplicate_seeds(rows: DataFrame, window: int) -> DataFrame:
    ship_library(rows.sparkSession)
    seed_counts = rows.groupBy("shard").applyInArrow(
        lambda texts: Shard(texts, window).count_seeds(), phrase_shards.SEED_DDL
    )
    return (
        seed_counts.withColumn(
            "total", expr("sum(occurrences) OVER (PARTITION BY seed)")
        )
        .filter("total > 1")
        .selectExpr("shard", "seed", f"total > {COMMON_SEED} AS is_common")
    )


def _find_duplicate_windows(rows: DataFrame, window: int) -> DataFrame:
    candidates = map_cogroups(
        rows,
        _find_duplicate_seeds(rows, window),
        ["shard"],
        lambda texts, seeds: Shard(texts, window).list_candidates(seeds),
        phrase_shards.CANDIDATE_DDL,
    )
    position_cols = ["doc_id", "shard", "start"]
    partitioned = candidates.repartition("route").sortWithinPartitions(
        "route", *position_cols
    )
    return map_batches(
        partitioned, phrase_shards.trace_sources, phrase_shards.DUPLICATE_DDL
    )


def _merge_runs(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge window runs that are contiguous both within their `stretch` and at their source."""
    group_keys = ["shard", "stretch", "source_shard", "shift"]
    running_total = (
        f"sum(windows) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY start)"
    )
    return (
        duplicates.withColumn("shift", expr("source_start - start"))
        .withColumn("skipped", expr(f"start + windows - {running_total}"))
        .groupBy(*group_keys, "skipped", expr(f"source_start DIV {PASSAGE_WINDOWS}"))
        .agg(
            expr("min(source_start) AS source_start"),
            expr(f"int(sum(windows) + {window - 1}) AS words"),
        )
        .select("shard", "source_shard", "source_start", "words")
    )
