import pyarrow as pa
import pytest
from xxhash import xxh64_digest

from reeltally.llm.fingerprints import compare_versions, fingerprint_documents
from tests.llm import samples
from tests.llm.support import get_physical_plan
from tests.support import collect_rows


def digests(text):
    lines = (text or "").replace("\r\n", "\n").split("\n")
    non_blank_lines = (line.encode() for line in lines if line.strip(" \t\r"))
    return {
        int.from_bytes(xxh64_digest(line, 42), signed=True) for line in non_blank_lines
    }


def make_numbered_paragraphs(start, stop):
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def compare_text_pairs(spark, pairs):
    old, new = (pa.array(texts, pa.string()) for texts in zip(*pairs))
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(pairs)), "text": old, "new": new})
    )
    results = compare_versions(samples.with_conflicting_columns(df), ["new"])
    return sorted(collect_rows(results), key=lambda row: row["doc_id"])


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = [
        (None, ""),
        (None, "a"),
        ("a", None),
        ("a\na\nb", "b\r\na\n \n"),
        ("😀\nb", "b\nc"),
    ]
    pairs += [
        (
            make_numbered_paragraphs(0, size),
            make_numbered_paragraphs(size // 3, size + 2),
        )
        for size in range(1, 60)
    ]
    pairs += [
        (make_numbered_paragraphs(0, 20_000), make_numbered_paragraphs(9_000, 25_000)),
        ("x" * 300_000, "x" * 299_999),
    ]
    for (old, new), row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        before = digests(old)
        after = digests(new)
        diff = row["new"]
        assert diff["removed"] == sorted(before - after)
        assert diff["added"] == sorted(after - before)
        jaccard = len(before & after) / len(before | after) if before | after else 1
        assert diff["likeness"] == pytest.approx(jaccard)
        assert (row["fingerprint"] == diff["fingerprint"]) == (before == after)


def test_cell_count_scales_with_diff_size_not_text_size(spark):
    text = make_numbered_paragraphs(0, 5_000)
    small_diff, large_diff = compare_text_pairs(
        spark,
        [
            (text, make_numbered_paragraphs(1, 5_001)),
            (text, make_numbered_paragraphs(300, 5_000)),
        ],
    )
    assert small_diff["new"]["cells"] == 24
    assert 300 < large_diff["new"]["cells"] < 2_000


def test_edge_case_rows_get_fixed_length_fingerprints(odd_documents, no_documents):
    rows = collect_rows(fingerprint_documents(odd_documents))
    by_id = {row["doc_id"]: row["fingerprint"] for row in rows}
    assert len(rows) == len(samples.make_edge_case_rows())
    assert {len(row["fingerprint"]) for row in rows} == {768}
    assert by_id[1] == by_id[2] == "0" * 768
    assert by_id[7] == by_id[8] != by_id[9]
    assert fingerprint_documents(no_documents).isEmpty()


def test_comparison_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(compare_versions(documents, ["lang"]))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
