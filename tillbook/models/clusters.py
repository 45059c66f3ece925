"""Customer clustering based on purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize

_FEATURES = ("log1p(orders)", "log1p(revenue)", "avg_quantity", "avg_discount")

# Below this standard deviation, a feature is constant apart from floating-point error.
_MIN_STDDEV = 1e-12

# K-means can hit a local optimum, so restart if the within-cluster share of variance exceeds this.
ACCEPTABLE_SPREAD = 0.4
MAX_STARTS = 3


def build_customer_profiles(fact: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, and mean line quantity and discount per non-null customer."""
    return (
        fact.filter("customer_name IS NOT NULL")
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                orders="count(DISTINCT order_id)",
                revenue="sum(sales)",
                avg_quantity="avg(quantity)",
                avg_discount="avg(greatest(0, least(1, discount)))",
            )
        )
    )


def cluster_customers(fact: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Add a ``cluster_id`` to each customer profile using k-means on standardised features."""
    profiles = materialize(build_customer_profiles(fact))
    num_customers, *feature_stats = profiles.selectExpr(
        "count(*)",
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES),
    ).first()
    scaled_features = [
        F.expr(f"({feature} - {mean}D) / {stddev}D")
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    models = []
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=30, tol=0.01, predictionCol="cluster_id"
        )
        models.append(kmeans.fit(features_df))
        if models[-1].summary.trainingCost <= ACCEPTABLE_SPREAD * num_customers * len(
            scaled_features
        ):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
