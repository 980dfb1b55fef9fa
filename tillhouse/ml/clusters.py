"""K-means customer segmentation by purchase behaviour, for comparison with declared segments."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage

# Maps each feature to its source column. The feature is the z-score of log1p of that column.
FEATURES = {
    "z_recency": "recency_days",
    "z_orders": "nb_orders",
    "z_revenue": "revenue",
}


def _log_transform(col_name: str) -> Column:
    return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))


def _standardize(customers: DataFrame, scaling: dict[str, list[float]]) -> DataFrame:
    return customers.withColumns(
        {
            name: (
                (_log_transform(FEATURES[name]) - mean) / stddev
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in scaling.items()
        }
    )


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model: per-feature mean and standard deviation, and the cluster centres."""

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, n_clusters: int = 5, seed: int = 0
    ) -> "Segmentation":
        """Fit k-means on the output of :func:`tillhouse.analytics.customers.customer_activity`."""
        moments = []
        for name, source_col in FEATURES.items():
            value = _log_transform(source_col)
            stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
                0.0
            )
            moments.append(F.array(F.avg(value), stddev).alias(name))
        scaling = customers.agg(F.count("*").alias("count"), *moments).first().asDict()
        if not scaling.pop("count"):
            return cls(scaling, [[0.0] * len(FEATURES)])
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        features_df = assembler.transform(_standardize(customers, scaling))
        model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        return cls(
            scaling, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load a saved segmentation from ``folder``."""
        return cls(**storage.read_json(spark, f"{folder}/segmentation.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaling parameters and centres so that new customers can be assigned later."""
        storage.write_json(spark, f"{folder}/segmentation.json", asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Return each customer's standardized features and nearest ``cluster``."""
        distances = F.array(
            *(
                sum((F.col(name) - value) ** 2 for name, value in zip(FEATURES, centre))
                for centre in self.centres
            )
        )
        nearest = F.array_position(distances, F.array_min(distances)).cast("int") - 1
        scaled_df = _standardize(customers, self.scaling)
        return scaled_df.select("customer_id", *FEATURES, nearest.alias("cluster"))
