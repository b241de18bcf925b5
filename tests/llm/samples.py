"""Small test corpora. All texts, including insults and addresses, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "address bucket bytes chunk coin component content copies count digest document draw edge"
    " fingerprint host kept mask path place rate recipe row_key rule score shard size slot"
    " source_key spans target text_hash token_ids verdict weight _piece _input0 _old a.b"
).split()


def generate_prose(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate synthetic sentences, one per line, with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tus", "é", "pa", "ul", "dor", "ni"]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))

    line_lengths = (
        min(words_per_line, num_words - start)
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(
        " ".join(generate_word() for _ in range(length)) + "."
        for length in line_lengths
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [
        {"doc_id": doc_id, "text": text, "source": rest[0] if rest else "web"}
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a labels DataFrame from ``(doc_id, quality, toxic)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, ties, duplicate rows and duplicate IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "web"),
        (4, "one", "books"),
        (5, "ONE", "books"),
        (6, "Ünï\u00a0code 😀\x00 \x1c x\u2028y", "Ünï"),
        (7, generate_prose(1, 60), None),
        (7, generate_prose(1, 60), None),
        (8, generate_prose(1, 60), "web"),
        (9, generate_prose(2, 70), "web"),
        (9, generate_prose(3, 80), "books"),
        (None, generate_prose(4, 50), "web"),
        (None, generate_prose(2, 70), ""),
        (-(2**63), generate_prose(5, 70_000), "books"),
        (2**63 - 1, "x" * 300_000, "web"),
    ]
