"""Tests for location model fitting, persistence and nearest-center assignment."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from skyhail.ml.locations import (
    MAX_CENTERS,
    Center,
    LocationModel,
    filter_valid_coordinates,
)
from skyhail.plans import pickups
from skyhail.plans.dataset import table
from skyhail.plans.dataset_sql import PARSED_PICKUP_LINES
from tests.building import CENTERS, make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    find_nearest_center,
    get_physical_plan,
    collect_rows,
)

POSITION_SCHEMA = "lat double, lon double"
MODEL = LocationModel(tuple(Center(*center) for center in CENTERS))


def generate_clustered_points(
    centers, points_per_center: int = 20
) -> list[tuple[float, float]]:
    rng = random.Random(6)
    return [
        (rng.gauss(lat, 0.1), rng.gauss(lon, 0.1))
        for lat, lon in centers * points_per_center
    ]


def sum_squared_distances(positions) -> float:
    """Return the sum of squared distances from each position to the centroid."""
    return float(np.var(positions, axis=0).sum() * len(positions))


def test_assign_finds_nearest_center_without_join_or_python_udf(spark):
    positions = generate_clustered_points([(10.0, 21.0), (11.9, 21.0), (-80.0, 170.0)])
    assigned_df = MODEL.assign(make_df(spark, POSITION_SCHEMA, positions))
    assert_same_rows(
        assigned_df,
        [(*point, *find_nearest_center(point, CENTERS)) for point in positions],
    )
    assert "Join" not in get_physical_plan(
        assigned_df
    ) and "Python" not in get_physical_plan(assigned_df)


def test_assign_breaks_ties_by_lowest_cid_and_returns_null_for_invalid_positions(spark):
    positions = [(10.0, 21.0), (None, 21.0), (math.nan, 21.0), (10.0, math.inf)]
    assigned_df = MODEL.assign(make_df(spark, POSITION_SCHEMA, positions)).select(
        "cid", "clat", "clon"
    )
    assert collect_rows(assigned_df) == [CENTERS[0], *[(None, None, None)] * 3]


def test_model_compiles_at_max_centers_and_rejects_more(spark):
    centers = tuple(Center(cid, cid / 2, 0.0) for cid in range(MAX_CENTERS + 1))
    positions_df = spark.range(3).selectExpr("id * 7D AS lat", "1D AS lon")
    assigned_df = LocationModel(centers[:-1]).assign(positions_df)
    assert collect_rows(assigned_df.select("cid")) == [(0,), (14,), (28,)]
    with pytest.raises(ValueError):
        LocationModel(centers)


def test_fit_weights_positions_by_frequency(spark):
    rows = [(0.0, 0.0)] * 9 + [
        (0.0, 1.0),
        (50.0, 50.0),
        (50.0, 52.0),
        (math.nan, 0.0),
        (0.0, None),
    ]
    model = LocationModel.fit(make_df(spark, POSITION_SCHEMA, rows), clusters=2)
    assert_same_rows(
        [center[1:] for center in model.centers], [(0.0, 0.1), (50.0, 51.0)]
    )


def test_fit_caps_center_count_at_distinct_position_count(spark):
    model = LocationModel.fit(
        make_df(spark, POSITION_SCHEMA, [(1.0, 2.0), (3.0, 4.0)] * 9)
    )
    assert {center[1:] for center in model.centers} == {(1.0, 2.0), (3.0, 4.0)}
    assert LocationModel.fit(make_df(spark, POSITION_SCHEMA, [])).centers == ()


def test_save_overwrites_existing_model(spark, tmp_path):
    LocationModel((Center(5, 0.0, 0.0),)).save(spark, str(tmp_path))
    MODEL.save(spark, str(tmp_path))
    assert LocationModel.load(spark, str(tmp_path)) == MODEL


def test_loaded_spark_ml_model_assigns_same_clusters(spark, tmp_path):
    positions_df = make_df(
        spark,
        POSITION_SCHEMA,
        generate_clustered_points([(0.0, 0.0), (0.0, 0.5), (3.0, 3.0)]),
    )
    features_df = VectorAssembler(
        inputCols=["lat", "lon"], outputCol="features"
    ).transform(positions_df)
    kmeans_model = KMeans(k=3, maxIter=2, seed=1).fit(features_df)
    kmeans_model.save(str(tmp_path / "model"))
    assigned_df = LocationModel.load(spark, str(tmp_path / "model")).assign(
        positions_df
    )
    assert_same_rows(
        assigned_df.drop("clat", "clon"),
        kmeans_model.transform(features_df).drop("features"),
    )


def test_fit_pickup_centers_reports_counts_and_costs_for_ten_clusters(spark, data_dir):
    cluster_stats = collect_rows(pickups.fit_pickup_centers(spark, data_dir))
    centers = sorted(row[:3] for row in cluster_stats)
    positions = collect_rows(
        filter_valid_coordinates(table(spark, data_dir, "pickups")).select("lat", "lon")
    )
    counts, costs = Counter(), Counter()
    for position in positions:
        center = find_nearest_center(position, centers)
        counts[center] += 1
        costs[center] += math.dist(position, center[1:]) ** 2
    assert [cid for cid, *_ in centers] == list(range(10))
    assert_same_rows(
        cluster_stats,
        [(*center, counts[center], float(costs[center])) for center in centers],
    )
    assert costs.total() < sum_squared_distances(positions) / 4


def test_clustering_job_assigns_every_pickup_with_coordinates(spark, data_dir):
    clustered_df = pickups.pickup_clustering_job(spark, data_dir)
    expected_sql = f"SELECT * FROM {PARSED_PICKUP_LINES} WHERE lat + lon IS NOT NULL"
    assert_matches_sql(
        clustered_df.drop("split", "cid", "clat", "clon"), expected_sql, data_dir
    )

    rows = collect_rows(
        clustered_df.select("split", "lat", "lon", "cid", "clat", "clon")
    )
    centers = sorted({row[3:] for row in rows})
    assert len(centers) == 10 and all(
        row[3:] == find_nearest_center(row[1:3], centers) for row in rows
    )
    train_rows = [row for row in rows if row[0] == "train"]
    assert len(train_rows) / len(rows) == pytest.approx(0.7, abs=0.03)
    cost = sum(math.dist(row[1:3], row[4:]) ** 2 for row in train_rows)
    assert cost < sum_squared_distances([row[1:3] for row in train_rows]) / 4
