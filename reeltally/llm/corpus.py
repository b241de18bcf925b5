"""Corpus table schemas, row keys and helpers shared by the corpus operators.

Operators accept any DataFrame with ``doc_id`` and ``text``, and read only the columns they specify,
so other columns may have any name. Null text is treated as empty. Ids should be unique and
non-null, but this isn't required: rows are identified by the composite key of ``doc_id`` and
``text_hash``, and rows with the same key get the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.session import fallback_settings
from reeltally.sources.folders import Workspace

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

TEXT = "coalesce(text, '')"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"
IDENTITY_COLUMNS = ("doc_id", f"xxhash64({TEXT}) AS text_hash")
# Struct fields compare null-safely, so this join key also matches rows with a null id. It is cast
# to the stored key's type up front, because a cast in a join would hide its output partitioning.
ROW_KEY = f"CAST(struct({', '.join(IDENTITY_COLUMNS)}) AS STRUCT<doc_id: LONG, text_hash: LONG>) AS row_key"

_NARROW_ROWS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchWorkspace(Workspace):
    """A workspace that cleans up a table's shuffle files as soon as the table is written."""

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with fallback_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            return super().store(df, partition_by)

    def store_narrow(self, df: DataFrame, size: int) -> DataFrame:
        """Store about ``size`` narrow numeric rows, coalescing to avoid small tasks and files.

        The session's shuffle partition count is tuned for text and is far too high for such tables.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return self.store(df.coalesce(max(cores, size // _NARROW_ROWS_PER_TASK)))


def materialize_result(df: DataFrame) -> DataFrame:
    """Write a result that must outlive an operator's scratch workspace, and read it back."""
    return ScratchWorkspace(df.sparkSession).store(df)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its corpus schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deterministic_uniform(salt: str, seed: int, *exprs: str) -> str:
    """Return SQL for a uniform value in the open interval (0, 1), derived only from the arguments.

    Unlike ``rand``, it is stable across task retries. Draws with different salts are independent.
    """
    bits = f"shiftrightunsigned(xxhash64('{salt}', {seed}L, {', '.join(exprs)}), 12)"
    return f"(({bits} + 0.5D) / {2**52})"


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Return the documents listed in ``labels``, sampled by hash to at most ``max_ids`` ids.

    The limit allows the ids to be broadcast, which avoids shuffling the text.
    """
    ids = labels.join(documents, "doc_id", "left_semi").select("doc_id").distinct()
    sampled_ids = materialize_result(ids.orderBy(F.xxhash64("doc_id")).limit(max_ids))
    return documents.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def filter_by_verdicts(
    documents: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents marked as ``kept`` in ``verdicts``, with all their columns.

    Rows are matched on ``doc_id`` and ``text_hash``. With ``once``, rows with the same id and text
    are deduplicated, keeping the one whose JSON sorts first. Text is shuffled at most once.
    """
    kept_keys = verdicts.filter("kept").selectExpr(
        "struct(doc_id, text_hash) AS row_key"
    )
    df = documents.selectExpr(ROW_KEY, "struct(*) AS document")
    df = df.join(kept_keys, "row_key", "left_semi")
    if once:
        row_number = F.expr("row_number() OVER (PARTITION BY row_key ORDER BY content)")
        # Sort by JSON because every column type is serializable, but not every type is orderable.
        content = F.to_json(F.col("document").dropFields("text"))
        df = (
            df.withColumn("content", content)
            .withColumn("place", row_number)
            .filter("place = 1")
        )
    return df.select("document.*")
