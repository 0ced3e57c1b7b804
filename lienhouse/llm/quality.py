"""Text quality classifier using an SVM with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between high-quality (positive) and
low-quality (negative) documents, which Spark computes over all labelled data. A linear SVM is then
trained on a bounded sample and calibrated by fitting a sigmoid to its cross-validated margins.

See Wang and Manning, "Baselines and Bigrams" (2012).
"""

from dataclasses import astuple, dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lienhouse.errors import InvalidInputError
from lienhouse.llm.linear_svm import Example, fit_hinge_loss, fit_sigmoid, sigmoid
from lienhouse.llm.ngram_features import NUM_FEATURES, extract_binary_features
from lienhouse.llm.tasks import Batches, iter_byte_slices, map_batches, map_bytes
from lienhouse.operators.joins import lookup_join
from lienhouse.operators.ranking import top_per_group
from lienhouse.session import checkpoint, store
from lienhouse.sources.tables import create_small_dataframe

# Minimum document frequency. Rarer n-grams would only let the model memorise labelled documents.
MIN_DOCUMENTS = 3
NUM_FOLDS = 3
# The number of known n-grams at which a text's margin and the class prior have equal weight.
EVEN_EVIDENCE = 10

_NUM_COUNT_BLOCKS = 256
_COUNTS_DDL = "block int, counts binary"
_MODEL_DDL = (
    "ratios binary, weights binary, bias double, slope double, intercept double, "
    "base_log_odds double"
)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus the calibration from margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0
    base_log_odds: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        ratios, weights, *scalars = astuple(self)
        row = ratios.astype("<f4").tobytes(), weights.astype("<f4").tobytes(), *scalars
        create_small_dataframe(spark, [row], _MODEL_DDL).write.parquet(
            path, compression="zstd"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the model saved at `path`. It produces the same scores as the original."""
        model_df = spark.read.parquet(path)
        if model_df.columns != [field.name for field in fields(cls)]:
            raise InvalidInputError(f"{path} holds no quality model")
        ratios, weights, *scalars = model_df.first()
        return cls(
            np.frombuffer(ratios, "<f4"), np.frombuffer(weights, "<f4"), *scalars
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability that a document is high quality, based only on its full text.

        Texts with fewer known n-grams are shrunk more strongly towards the class prior. Null or
        empty text scores exactly the prior.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_bytes(
            text, lambda texts: pa.array(broadcast_model.value.chances(texts)), "double"
        )

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the positive-class probability of each UTF-8 encoded text."""
        rows, features = extract_binary_features(texts)
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(rows, values * values, len(texts)))
        dot_products = np.bincount(rows, values * self.weights[features], len(texts))
        margins = dot_products / np.where(norms, norms, 1) + self.bias
        num_known = np.bincount(rows, values != 0, len(texts))
        weighted_log_odds = num_known * (self.slope * margins + self.intercept)
        return sigmoid(
            (weighted_log_odds + EVEN_EVIDENCE * self.base_log_odds)
            / (num_known + EVEN_EVIDENCE)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8000,
    sample_bytes: int = 32_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on `(doc_id, text)` documents and their `quality` labels (1 high, 0 low).

    Ratios are computed over all labelled documents. Weights are fitted to a pseudo-random sample
    of at most `sample_rows` full texts totalling at most `sample_bytes`, selected by `doc_id`
    hash. The sample has one text per id and skips texts that exceed the remaining byte budget, so
    an oversized document cannot displace the rest.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored, as
    are all other columns. For the ratios, labels are deduplicated but documents are not. Null text
    is treated as empty. If the sample lacks either class, including for empty input, every text
    gets the same score: the class prior with add-one smoothing.
    """
    valid_labels = checkpoint(
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(min(quality)) AS label"), expr("max(quality) AS highest"))
        .filter("label = highest")
        .drop("highest")
    )
    texts = documents.select("doc_id", "text")
    joined = lookup_join(texts, valid_labels, ["doc_id"], salt_by=["text"], how="inner")
    # The labelled rows are read three times; materialize them to scan the corpus only once.
    labelled = store(
        joined.selectExpr("xxhash64(doc_id) AS draw", "label", "text"), "labelled"
    )
    counts = _count_features(labelled)
    features, is_positive = _sample_training_data(labelled, sample_rows, sample_bytes)
    base_log_odds = float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)))
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, 0.0, base_log_odds=base_log_odds)

    # Assign stratified folds round-robin. The only example of a class is never held out.
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % NUM_FOLDS
    )
    is_singleton = np.where(is_positive, is_positive.sum(), (~is_positive).sum()) == 1
    margins = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        model = _fit(
            counts, features, is_positive, (folds == fold) & ~is_singleton, cost
        )
        for row in np.flatnonzero(folds == fold):
            example = _build_example(features[row], is_positive[row], model.ratios)
            margins[row] = model.weights[example.features] @ example.values + model.bias
    model = _fit(counts, features, is_positive, np.zeros_like(is_positive), cost)
    slope, intercept = fit_sigmoid(margins, is_positive)
    return replace(model, slope=slope, intercept=intercept, base_log_odds=base_log_odds)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log ratio of normalised positive (row 1) to negative (row 0) counts."""
    is_known = counts.sum(axis=0) >= MIN_DOCUMENTS
    negative, positive = (row[is_known].astype(np.float32) + 1 for row in counts)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_known] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    return ratios


def _fit(
    counts: np.ndarray,
    features: list[np.ndarray],
    is_positive: np.ndarray,
    is_held_out: np.ndarray,
    cost: float,
) -> QualityModel:
    """Fit a model, excluding held-out sample documents from both the ratios and the weights."""
    counts = counts.copy()
    for row in np.flatnonzero(is_held_out):
        counts[int(is_positive[row]), features[row]] -= 1
    ratios = log_count_ratios(counts)
    examples = [
        _build_example(features[r], is_positive[r], ratios)
        for r in np.flatnonzero(~is_held_out)
    ]
    weights, bias = fit_hinge_loss(examples, NUM_FEATURES, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _build_example(
    features: np.ndarray, is_positive: bool, ratios: np.ndarray
) -> Example:
    """Build an L2-normalised, ratio-scaled example so long and short texts have equal weight."""
    values = ratios[features]
    return Example(
        features, values / (np.linalg.norm(values) or 1), 1 if is_positive else -1
    )


def _count_features(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per class. Tasks emit dense partial sums."""
    partial_sums = map_batches(
        labelled.select("label", "text"), _count_partition_features, _COUNTS_DDL
    )
    sums = map_batches(
        partial_sums.repartition("block"), _merge_count_blocks, _COUNTS_DDL
    )
    return _sum_count_blocks(sums.toArrow().to_batches()).reshape(2, NUM_FEATURES)


def _count_partition_features(batches: Batches) -> Batches:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in batches:
        for batch_slice, texts in iter_byte_slices(batch["text"]):
            rows, features = extract_binary_features(texts)
            np.add.at(
                counts,
                batch["label"][batch_slice].to_numpy()[rows] * NUM_FEATURES + features,
                1,
            )
    return _serialize_count_blocks(counts.reshape(_NUM_COUNT_BLOCKS, -1))


def _merge_count_blocks(batches: Batches) -> Batches:
    return _serialize_count_blocks(_sum_count_blocks(batches))


def _sum_count_blocks(batches: Batches) -> np.ndarray:
    blocks = np.zeros(
        (_NUM_COUNT_BLOCKS, 2 * NUM_FEATURES // _NUM_COUNT_BLOCKS), np.int64
    )
    for batch in batches:
        for block_id, counts in zip(
            batch["block"].to_pylist(), batch["counts"], strict=True
        ):
            blocks[block_id] += np.frombuffer(counts.as_buffer(), np.int64)
    return blocks


def _serialize_count_blocks(blocks: np.ndarray) -> Batches:
    nonzero_ids = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    counts = pa.array(
        [blocks[block_id].tobytes() for block_id in nonzero_ids], pa.binary()
    )
    yield pa.record_batch({"block": nonzero_ids, "counts": counts})


def _sample_training_data(
    labelled: DataFrame, max_rows: int, byte_budget: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels for the documents with the lowest id hashes, within both limits."""
    sizes = labelled.groupBy("draw").agg(
        expr("coalesce(max(octet_length(text)), 0) AS bytes")
    )
    sample_keys = []
    for id_hash, text_bytes in sizes.orderBy("draw").limit(max_rows).collect():
        if text_bytes <= byte_budget:
            sample_keys.append((id_hash,))
            byte_budget -= text_bytes
    keys_df = create_small_dataframe(labelled.sparkSession, sample_keys, "draw bigint")
    texts = top_per_group(
        labelled.join(broadcast(keys_df), "draw"), ["draw"], "text", 1, "place"
    )
    sample = map_batches(
        texts.selectExpr("xxhash64(draw, text) AS draw", "label", "text"),
        _extract_features,
        "draw bigint, label int, features binary",
    ).toArrow()
    features = [
        np.frombuffer(value.as_buffer(), np.int32) for value in sample["features"]
    ]
    is_positive = sample["label"].to_numpy() == 1
    order = np.argsort(sample["draw"].to_numpy())
    return [features[row] for row in order], is_positive[order]


def _extract_features(batches: Batches) -> Batches:
    for batch in batches:
        for batch_slice, texts in iter_byte_slices(batch["text"]):
            rows, features = extract_binary_features(texts)
            features_per_text = np.split(
                features.astype(np.int32), rows.searchsorted(np.arange(1, len(texts)))
            )
            serialized = pa.array(
                [indices.tobytes() for indices in features_per_text], pa.binary()
            )
            yield batch[batch_slice].select(["draw", "label"]).append_column(
                "features", serialized
            )
