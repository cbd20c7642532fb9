"""Test the delay classifier's features, tuning and accuracy on held-out flights."""

import math
import random
from dataclasses import replace

import pytest
from skyhail.ml.imported import load_classifier
from skyhail.plans.dataset import table
from tests.building import make_flight, make_flights_df, write_table

FLIGHTS_PER_GROUP = 12

# Evening flights are delayed, except for carrier ZC3, whose morning flights are delayed instead.
TRAINING_FLIGHTS = [
    make_flight(
        _id=f"{carrier} {hour} {number}",
        carrier=carrier,
        crsdephour=hour,
        dofw=1 + number % 3,
        depdelay=60.0 * ((hour > 12) != (carrier == "ZC3")),
    )
    for carrier in ("ZA1", "ZB2", "ZC3")
    for hour in (6, 20)
    for number in range(90)
]
EDGE_CASE_FLIGHTS = [
    make_flight(_id="unseen", carrier="new", origin="QNEW", dofw=9),
    make_flight(_id="no carrier", carrier=None),
    make_flight(_id="no hour", crsdephour=None),
    make_flight(_id="no distance", dist=math.nan),
]


def test_load_classifier_raises_for_missing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, str(tmp_path))
