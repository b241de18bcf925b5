"""Receipts, which tell a retry from other rows under a batch number that a caller has chosen."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reeltally.functions.sql import identifier

_log = logging.getLogger(__name__)


class Receipt(NamedTuple):
    """The number of some rows, and a checksum that doesn't depend on their order."""

    rows: int
    checksum: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Receipt":
        """Read the rows now."""
        values = ", ".join(
            f"{name}, {name} IS NULL" for name in map(identifier, rows.columns)
        )
        checksum = f"sum(CAST(xxhash64({values}) AS DECIMAL(38, 0)))"
        count, total = rows.selectExpr("count(*)", checksum).first()
        return cls(count, int(total or 0))

    def confirm_retry(
        self, saved: Sequence[int] | None, place: str, batch_id: int
    ) -> None:
        """Fail unless the batch that a place already has under this number had the same rows."""
        if saved is None or tuple(saved) != self:
            raise ValueError(
                f"{place} has other rows as batch {batch_id}; choose a new number"
            )
        _log.warning("%s has had these rows as batch %d before", place, batch_id)
