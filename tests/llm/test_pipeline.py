import pytest

import corpus_pipeline
from reeltally.llm import bpe
from reeltally.llm.queries import load_default_vocabulary
from reeltally.sources.folders import store
from tests.llm import samples
from tests.llm.support import collect_multiset


def write_data_dir(spark, path, documents, labels):
    samples.make_documents(spark, documents).write.parquet(f"{path}/documents.parquet")
    samples.make_labels(spark, labels).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality = [(n, samples.generate_prose(n, 300)) for n in range(60)]
    low_quality = [
        (n, samples.generate_prose(n, 300).replace(" ", " $$$ ")) for n in range(60, 70)
    ]
    duplicates = [
        (70, high_quality[0][1]),
        (71, high_quality[1][1].replace("ka", "KA")),
    ]
    labels = [(n, int(n not in range(60, 70)), 0) for n in range(72)]
    tokens = corpus_pipeline.run(
        spark,
        write_data_dir(
            spark, tmp_path, high_quality + low_quality + duplicates, labels
        ),
    )
    mixed = collect_multiset(
        bpe.decode(tokens, load_default_vocabulary()), "doc_id", "text"
    )
    assert set(mixed) == {*high_quality[1:], duplicates[0]}
    assert set(mixed.values()) == {1, 2} and 75 < mixed.total() < 105


# Mixing samples no rows from the null source, because its only remaining text is empty.
@pytest.mark.parametrize(
    "rows, survivors", [(samples.make_edge_case_rows(), [14, 11, 9, 8]), ([], [0] * 4)]
)
def test_each_stage_preserves_schema_on_edge_case_input(
    spark, tmp_path, rows, survivors
):
    data_dir = write_data_dir(spark, tmp_path, [], [])
    documents = input_df = samples.with_conflicting_columns(
        samples.make_documents(spark, rows)
    )
    *upstream_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), distinct_count in zip(upstream_stages, survivors, strict=True):
        documents = store(stage(spark, documents, data_dir))
        assert documents.dtypes == input_df.dtypes
        assert len(collect_multiset(documents, "doc_id", "text")) == distinct_count
    assert collect_multiset(
        tokenize(spark, documents, data_dir), "doc_id"
    ) == collect_multiset(documents, "doc_id")
