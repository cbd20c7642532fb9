"""K-means clustering of pickup locations and assignment of pickups to the nearest center."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, when

from skyhail import folders
from skyhail.functions.numbers import is_finite
from skyhail.operators.lineage import checkpoint, prevent_filter_pushdown
from skyhail.schemas import CENTER
from skyhail.sources.tables import read_table, create_local_df
from skyhail.sources.versions import VersionedFolder

# Default k-means hyperparameters.
NUM_CLUSTERS = 10
MAX_ITERATIONS = 10
KMEANS_SEED = 1

# Centers are inlined into the query as literals, so larger models require an explicit opt-in.
MAX_CENTERS = 1000


class Center(NamedTuple):
    cid: int
    clat: float
    clon: float


def filter_valid_coordinates(pickups: DataFrame) -> DataFrame:
    """Return the pickups with a finite latitude and longitude."""
    return pickups.where(is_finite("lat") & is_finite("lon"))


@dataclass(frozen=True)
class LocationModel:
    """Cluster centers ordered by ``cid``. Distance is Euclidean in degrees, which suits one city."""

    centers: tuple[Center, ...]
    max_centers: int = field(default=MAX_CENTERS, compare=False)

    def __post_init__(self) -> None:
        if len(self.centers) > self.max_centers:
            raise ValueError(
                f"the model has over {self.max_centers} centres; raise max_centers"
            )
        values = [value for center in self.centers for value in center]
        if not all(value is not None and math.isfinite(value) for value in values):
            raise ValueError("every centre needs a number and a finite position")

    @classmethod
    def fit(
        cls,
        pickups: DataFrame,
        clusters: int = NUM_CLUSTERS,
        max_iterations: int = MAX_ITERATIONS,
        seed: int = KMEANS_SEED,
    ) -> LocationModel:
        """Fit k-means, returning fewer centers only if there are too few distinct coordinates.

        Coordinates repeat heavily, so pickups are pre-aggregated and k-means runs on points
        weighted by count. The number of points is bounded by the city's area, not by trip volume.
        """
        counts_df = (
            filter_valid_coordinates(pickups)
            .groupBy("lat", "lon")
            .count()
            .sortWithinPartitions("lat", "lon")
        )
        features = array_to_vector(array("lat", "lon")).alias("features")
        points_df = checkpoint(counts_df.select(features, "count"))
        first_rows = points_df.take(clusters + 1)
        if len(first_rows) <= clusters:
            return cls._numbered((row.features for row in first_rows), clusters)
        kmeans = KMeans(
            k=clusters, maxIter=max_iterations, seed=seed, weightCol="count"
        )
        centers = kmeans.fit(points_df).clusterCenters()
        if len(centers) < clusters:
            # A few distant outliers can leave the default initialization with too few candidates.
            centers = kmeans.setInitMode("random").fit(points_df).clusterCenters()
        return cls._numbered(centers, clusters)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_centers: int = MAX_CENTERS
    ) -> LocationModel:
        """Load a table of centers, as written by ``save``, or a saved Spark ML ``KMeansModel``."""
        if folders.exists(spark, folders.join_path(path, "metadata")):
            return cls._numbered(KMeansModel.load(path).clusterCenters(), max_centers)
        rows = read_table(spark, path, CENTER).orderBy("cid").take(max_centers + 1)
        return cls(tuple(Center(*row) for row in rows), max_centers)

    @classmethod
    def _numbered(cls, coordinates, max_centers: int) -> LocationModel:
        centers = (
            Center(cid, float(lat), float(lon))
            for cid, (lat, lon) in enumerate(coordinates)
        )
        return cls(tuple(centers), max_centers)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, replacing any existing model."""
        with VersionedFolder(spark, path).replacing() as output_dir:
            self.table(spark).coalesce(1).write.parquet(output_dir)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame with columns cid, clat and clon."""
        return create_local_df(spark, self.centers, CENTER)

    def assign(self, pickups: DataFrame) -> DataFrame:
        """Add the nearest center's cid, clat and clon to a batch or streaming DataFrame.

        Ties go to the lowest cid. All three columns are null unless both coordinates are finite.
        The centers are inlined into a compiled expression, so no join is needed.
        """
        distances_sql = ", ".join(
            f"(lat - {clat!r}D) * (lat - {clat!r}D) + (lon - {clon!r}D) * (lon - {clon!r}D)"
            for _, clat, clon in self.centers
        )
        centers_sql = ", ".join(
            f"({cid}L, {clat!r}D, {clon!r}D)" for cid, clat, clon in self.centers
        )
        nearest_index = when(
            is_finite("lat") & is_finite("lon"),
            expr("int(array_position(_distances, array_min(_distances)))"),
        )
        distances_df = pickups.selectExpr(
            "*", f"array({distances_sql})::array<double> AS _distances"
        )
        assigned_df = prevent_filter_pushdown(
            distances_df.select(*pickups.columns, nearest_index.alias("_place")),
            "_place",
        )
        nearest_center_sql = f"get(CAST(array({centers_sql}) AS array<{CENTER.simpleString()}>), _place - 1)"
        return assigned_df.selectExpr("*", f"{nearest_center_sql} AS _center").select(
            *pickups.columns, "_center.*"
        )
