"""Cluster lenders into peer groups by product mix and denial share for scorecard comparisons."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from lienhouse.errors import DataQualityError
from lienhouse.operators.measures import COUNTS, IS_APPLICATION
from lienhouse.operators.parallel import map_concurrently
from lienhouse.session import checkpoint

NUM_PEER_GROUPS = 4
# Below this volume, a lender's shares are dominated by sampling noise.
MIN_APPLICATIONS = 20

# Each feature is the share of a lender's applications that match the predicate.
SHARE_FEATURES = {
    "purchase_share": "loan_purpose = '1'",
    "refinance_share": "loan_purpose IN ('31', '32')",
    "improvement_share": "loan_purpose = '2'",
    "denied_share": COUNTS["denials"],
}

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = (1, 2, 3)
MAX_PASSES = 2_000


def peer_groups(records: DataFrame) -> DataFrame:
    """Return each eligible lender's shares and k-means `peer_group`, using equal weights."""
    lenders = checkpoint(
        records.filter(IS_APPLICATION)
        .groupBy("lei")
        .agg(
            expr("count(*) AS application_volume"),
            *(
                expr(f"count_if({predicate}) / count(*) AS {name}")
                for name, predicate in SHARE_FEATURES.items()
            ),
        )
        .filter(f"application_volume >= {MIN_APPLICATIONS}")
        .sortWithinPartitions("lei")
    )
    num_clusters = (
        lenders.select(*SHARE_FEATURES).distinct().limit(NUM_PEER_GROUPS).count()
    )
    if num_clusters < 2:
        return lenders.withColumn("peer_group", lit(0))
    features = lenders.withColumn("features", array_to_vector(array(*SHARE_FEATURES)))

    def fit(seed: int) -> KMeansModel:
        # Initialization must find a centroid per cluster; iterate until assignments stop changing.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=MAX_PASSES,
            tol=1e-12,
        )
        model = kmeans.setPredictionCol("peer_group").fit(features)
        if model.summary.numIter >= MAX_PASSES:
            raise DataQualityError(
                f"The peer groups did not converge in {MAX_PASSES} passes"
            )
        return model

    models = map_concurrently(records.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
