"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.sources.tables import Shop

FEATURES = ("recency_days", "orders", "revenue")
# K-means can hit a local minimum, so restart while the unexplained variance ratio exceeds this.
GOOD_FIT_THRESHOLD = 1 / 3
MAX_STARTS = 5


def segment_customers(shop: Shop, num_segments: int = 5) -> DataFrame:
    """Return each buyer's RFM metrics and k-means ``segment``.

    The metrics are long-tailed, so they are log-transformed and standardized first. Otherwise
    the guest account would form its own segment and mask the differences between other buyers.
    """
    buyers = compute_rfm_metrics(shop)
    log_features = array(*(expr(f"log1p(greatest({name}, 0))") for name in FEATURES))
    buyer_count, has_variance = buyers.agg(
        count("*"), F.min(log_features) < F.max(log_features)
    ).first()
    if not has_variance:
        return buyers.withColumn("segment", lit(0))
    features = buyers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    features = scaler.fit(features).transform(features)
    kmeans = KMeans(k=num_segments, tol=0.01, predictionCol="segment")
    models = []
    for seed in range(MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(features))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * len(FEATURES) * (
            buyer_count - 1
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*buyers.columns, "segment")
