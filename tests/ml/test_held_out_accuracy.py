"""Tests that evaluate models trained on the sample tables against held-out flights."""

import numpy as np
import pandas as pd
import pytest

from flightops.plans import streams
from flightops.plans.inputs_sql import VALID_EVENTS
from tests.compare import assert_matches_sql
from tests.ml.scores import auc

KEY_COLUMNS = "flightdate, reporting_airline, origin, dest, deptimeblk"


def test_streaming_predictions_meet_minimum_auc(spark, sample):
    scored_df = streams.stream_score_events(spark, sample)
    assert_matches_sql(
        scored_df.drop("delay_probability"),
        sample,
        f"SELECT record_id, arr_delay FROM ({VALID_EVENTS})",
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.delay_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    assert auc(labelled_pdf.delay_probability, labelled_pdf.arr_delay >= 15) >= 0.58
