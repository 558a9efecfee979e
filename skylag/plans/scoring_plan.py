"""Batch scoring of flight requests with a saved delay model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylag.operators import scoring
from skylag.plans.training import ModelBundle
from skylag.sources import requests as requests_src

REQUEST_TEXT = ["airline_code", "origin_airport", "destination_airport"]


def score_requests(requests: DataFrame, bundle: ModelBundle | None) -> DataFrame:
    """Probability, delay flag and risk band for every valid request.

    Requests are validated, encoded with the bundle's own vocabularies (an
    unseen value takes the vocabulary's size) and scored by the bundle's
    model.  Without a bundle there is nothing to score with, so it fails.
    """
    if bundle is None:
        raise RuntimeError("no saved delay model: train one before scoring")
    valid = requests_src.valid_requests(requests)
    encoded = bundle.encode(valid, keep=["request_id", *REQUEST_TEXT])
    scored = bundle.score(encoded)
    return scoring.responses(scored, "probability", bundle.threshold)
