"""Tests for the windowed job's ordered scans: sort volume and correctness of optimizations."""

import math
import random

import pytest
from reeltally.operators.event_time import with_event_time
from reeltally.operators.windows import Tumbling
from reeltally.sources.schemas import CATALOGUE
from tests import samples
from tests.samples import at, deliver, make_record
from tests.support import collect_tuples


def test_fills_missing_event_times_within_and_across_offset_blocks(spark):
    rng, rows, expected = random.Random(2), [], []
    for partition in range(3):
        offset, max_time = -1500, -math.inf
        for i in range(300):
            offset += rng.choice([1, 1, 1, 1, 40, 300, 5000])
            time = None if i < 2 or rng.random() < 0.3 else i - rng.randrange(30)
            rows.append((partition, offset, None if time is None else at(time)))
            time = max_time if time is None else time
            max_time = max(max_time, time)
            if math.isfinite(time):
                expected.append((partition, offset, at(time)))
    input_df = samples.make_df(
        spark, "source BIGINT, place BIGINT, rated_at TIMESTAMP", rows
    )
    result_df = with_event_time(input_df, ["source"], ["place"], dense=True)
    assert collect_tuples(result_df, "source", "place", "event_time") == expected
