"""State that jobs persist across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.functions.sql import aggregate, let, lookup_int
from reeltally.functions.times import is_valid_event_time
from reeltally.jobs.maintain import DEFAULT_VIEW, open_totals_view
from reeltally.operators.event_time import with_event_time, with_partition_time
from reeltally.operators.fold import Fold, fold_by_key
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.pieces import Max
from reeltally.operators.totals import (
    attach_names,
    merge_totals,
    compute_running_totals,
    aggregate_totals_by_key,
)
from reeltally.sources.folders import Workspace
from reeltally.sources.outputs import KeyedTable, BatchMetadata

_DEFAULT_TIME_RULE = "coalesce(rated_at, partition_time)"
_INITIAL_PROGRESS = {"last_offset": {}, "first_valid_offset": {}, "micros": {}}


class PartitionProgress:
    """Track the latest offset and timestamp of each source partition.

    ``rule`` is a SQL expression for a record's event time and may reference ``partition_time``. A
    record's own timestamp is the rule evaluated with a null ``partition_time``, and partition time
    is the maximum such timestamp so far. Like stream offsets, this state is only a few numbers per
    partition and is stored alongside the stream's progress.
    """

    def __init__(self, spark: SparkSession, state_dir: str, rule: str | None = None):
        self.marks = BatchMetadata(spark, f"{state_dir}/clocks")
        self.rule = rule or _DEFAULT_TIME_RULE
        self.own_time = (
            let(rule, partition_time="CAST(NULL AS TIMESTAMP)") if rule else "rated_at"
        )

    def advance(
        self,
        decoded: DataFrame,
        batch_id: int,
        workspace: Workspace,
        timed: bool = True,
    ) -> tuple[DataFrame, int]:
        """Save the batch's progress and return its valid records and its unfiltered row count.

        Valid records are well-formed and have a valid ``event_time``. If ``timed`` is false, that
        column may be omitted to avoid a sort.
        """
        previous = self.marks.read(before=batch_id).get("clocks", _INITIAL_PROGRESS)
        progress, size = self._moved_on(previous, decoded)
        self.marks.save(batch_id, {"rule": self.rule, "clocks": progress})
        df = decoded.filter("well_formed").drop("record_key", "record_value", "problem")
        prev_time = (
            f"timestamp_micros({lookup_int('partition_id', previous['micros'])})"
        )
        if "partition_time" in self.rule.lower() and "partition_time" not in df.columns:
            if self.rule != _DEFAULT_TIME_RULE:
                df = workspace.store(
                    with_partition_time(df, self.own_time, prev_time, size)
                )
            elif timed:
                by_offset = (["partition_id"], ["record_offset"], self.own_time)
                return (
                    with_event_time(
                        df, *by_offset, prev_time, workspace.store, dense=True
                    ),
                    size,
                )
            else:
                first_valid = lookup_int("partition_id", progress["first_valid_offset"])
                is_valid = f"coalesce({is_valid_event_time('rated_at')}, {first_valid} < record_offset)"
                return df.filter(is_valid), size
        timestamped = df.selectExpr("*", f"{self.rule} AS event_time")
        return timestamped.filter(is_valid_event_time("event_time")), size

    def offsets(self, before: int) -> DataFrame:
        """Return the last offset read from each partition by batches with IDs below ``before``."""
        metadata = self.marks.read(before)
        if metadata.get("rule") != self.rule:
            raise ValueError(
                f"{self.marks.folder.path} has no offsets read under this time rule"
            )
        last_offsets = metadata["clocks"]["last_offset"]
        rows = [(int(partition), offset) for partition, offset in last_offsets.items()]
        return self.marks.spark.createDataFrame(
            rows, "partition_id BIGINT, saved_offset BIGINT"
        )

    def _moved_on(self, previous: dict, decoded: DataFrame) -> tuple[dict, int]:
        prev_exprs = {
            name: lookup_int("partition_id", values)
            for name, values in previous.items()
        }
        record_time = f"IF(well_formed, {self.own_time}, NULL)"
        first_valid = (
            f"min(IF({is_valid_event_time(record_time)}, record_offset, NULL))"
        )
        partition_stats = aggregate(
            decoded,
            ["partition_id"],
            "count(*) AS size",
            f"greatest(max(record_offset), {prev_exprs['last_offset']}) AS last_offset",
            f"least({first_valid}, {prev_exprs['first_valid_offset']}) AS first_valid_offset",
            f"greatest(unix_micros(max({record_time})), {prev_exprs['micros']}) AS micros",
        ).collect()
        progress = {
            name: values
            | {str(row["partition_id"]): row[name] for row in partition_stats}
            for name, values in previous.items()
        }
        return progress, sum(row["size"] for row in partition_stats)


class TotalsView:
    """A named view of per-movie totals that also serves as the job's state.

    If ``strict``, a rating for a movie missing from the catalogue fails the batch before the view
    changes. If ``timed``, ratings must have an ``event_time``, and the view stores the maximum as
    ``update_time``.
    """

    def __init__(
        self,
        catalogue: DataFrame,
        output_dir: str,
        name: str = DEFAULT_VIEW,
        strict: bool = False,
        timed: bool = False,
    ):
        extra_columns = "update_time TIMESTAMP" if timed else ""
        self.view = open_totals_view(
            catalogue.sparkSession, output_dir, name, extra_columns
        )
        self.catalogue = catalogue
        self.strict = strict
        self.timed = timed

    def add(self, ratings: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Upsert the totals of the movies rated in a batch."""
        self.view.upsert(batch_id, self._merged(ratings, batch_id, workspace))

    def add_and_recall(
        self, ratings: DataFrame, batch_id: int, workspace: Workspace
    ) -> DataFrame:
        """Upsert as ``add`` does, and return the affected movies' names and previous totals."""
        measures = [
            "rating_count",
            "rating_sum",
            *(["update_time"] if self.timed else []),
        ]
        previous_columns = (f"old.{name} AS earlier_{name}" for name in measures)
        changed = workspace.store(
            self._merged(ratings, batch_id, workspace, *previous_columns)
        )
        self.view.upsert(batch_id, changed)
        output_columns = (f"earlier_{name} AS {name}" for name in measures)
        return changed.selectExpr("movie_id", "movie_name", *output_columns)

    def add_one_by_one(
        self,
        ratings: DataFrame,
        order_by: Sequence[str],
        batch_id: int,
        workspace: Workspace,
        size: int | None = None,
    ) -> DataFrame:
        """Upsert as ``add`` does, and return the running totals computed by ``versions``."""
        initial_totals = self.add_and_recall(ratings, batch_id, workspace)
        return self.versions(ratings, order_by, initial_totals, size)

    def versions(
        self,
        ratings: DataFrame,
        order_by: Sequence[str],
        initial_totals: DataFrame,
        size: int | None,
    ) -> DataFrame:
        """Return each rating with its movie's running totals, starting from ``initial_totals``."""
        extra_aggregates = {"update_time": Max("event_time")} if self.timed else {}
        return compute_running_totals(
            ratings, order_by, initial_totals, size, **extra_aggregates
        )

    def _merged(
        self, ratings: DataFrame, batch_id: int, workspace: Workspace, *extra_exprs: str
    ) -> DataFrame:
        key_filter = BatchKeyFilter(ratings, workspace)
        batch_exprs = ["max(event_time) AS update_time"] if self.timed else []
        merge_exprs = (
            ["greatest(old.update_time, new.update_time) AS update_time"]
            if self.timed
            else []
        )
        batch_totals = aggregate_totals_by_key(ratings, extra=batch_exprs)
        enriched = attach_names(
            batch_totals, key_filter(self.catalogue), strict=self.strict
        )
        previous = self.view.read(before=batch_id, narrow=key_filter)
        return merge_totals(
            previous, enriched, changed_only=True, extra=[*merge_exprs, *extra_exprs]
        )


class FoldedView:
    """A ``view`` of a fold's state per key. ``key_column`` is the key's name and type in DDL."""

    def __init__(self, spark: SparkSession, path: str, key_column: str, fold: Fold):
        (self.key,) = StructType.fromDDL(key_column).fieldNames()
        self.view = KeyedTable(spark, path, f"{key_column}, {fold.schema}", [self.key])
        self.fold = fold

    def add(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value: str,
        batch_id: int,
        workspace: Workspace,
    ) -> None:
        """Fold a batch's values into the per-key state."""
        previous = self.view.read(
            before=batch_id, narrow=BatchKeyFilter(df, workspace, [self.key])
        )
        folded = fold_by_key(
            df, self.key, order_by, value, self.fold, previous, workspace
        )
        self.view.upsert(batch_id, folded)
