"""Tests for repairing rejected records, using synthetic, deliberately corrupted payloads."""

import json
import math

from reeltally.plans.records import salvage_rejects
from tests import samples
from tests.samples import at
from tests.support import collect_tuples

VALID_PAYLOAD = '{"movieId":7,"rating":6.5,"movie":"A, B","time":"20-02-2024 01:00:00"}'

REPAIRABLE_CASES = [
    (f"[{VALID_PAYLOAD}]", "wrapped_in_list", 6.5),
    (json.dumps(VALID_PAYLOAD), "encoded_twice", 6.5),
    (VALID_PAYLOAD.replace('"', "'"), "single_quotes", 6.5),
    (VALID_PAYLOAD.replace("6.5", "-Infinity"), "bare_non_finite", -math.inf),
    (VALID_PAYLOAD.replace("6.5", '"6,5"'), "decimal_comma", 6.5),
    (
        VALID_PAYLOAD.replace("20-02-2024 01:00:00", "2024-02-20T03:00:00+02:00"),
        "iso_time",
        6.5,
    ),
]
UNCHANGED_PAYLOADS = [
    VALID_PAYLOAD,
    VALID_PAYLOAD[:23],
    f"[{VALID_PAYLOAD},{VALID_PAYLOAD}]",
    '[{"movie":"no id"}]',
    VALID_PAYLOAD.replace("6.5", '"6,500"'),
    VALID_PAYLOAD.replace("20-02-2024 01:00:00", "2024-02-20T01:00:00"),
    VALID_PAYLOAD.replace("20-02-2024 01:00:00", "2024-02-30T01:00:00Z"),
    "",
]


def test_repairs_only_unambiguous_errors(spark, tmp_path):
    payloads = [payload for payload, _, _ in REPAIRABLE_CASES] + UNCHANGED_PAYLOADS
    records = [
        (0, offset, at(0), None, payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    repaired_df = salvage_rejects(
        spark, samples.write_tables(tmp_path, rating_records=records)
    )
    assert collect_tuples(repaired_df) == [
        (0, offset, repair, 7, rating, at(3600))
        for offset, (_, repair, rating) in enumerate(REPAIRABLE_CASES)
    ]
