import json

import pytest

from reeltally.cli import main
from reeltally.jobs.maintain import open_totals_view
from reeltally.sources.schemas import TOTALS
from tests import samples
from tests.samples import at


def test_publish_totals_and_lookup_end_to_end(spark, tmp_path, capsys):
    ratings = [
        (seq, 1, rating, None, at(seq), at(seq))
        for seq, rating in enumerate([4.0, 7.0])
    ]
    data_dir = samples.write_tables(tmp_path, ratings=ratings, movies=[(1, "One")])

    def run_cli(command: str) -> list[dict]:
        main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    topic_arg = f"--topic {data_dir}/topic"
    output_arg = f"--output {data_dir}/out"
    run_cli(f"publish --ratings {data_dir}/ratings.parquet {topic_arg} --batch 0")
    path_args = f"{topic_arg} --catalogue {data_dir}/movies.parquet {output_arg} --state {data_dir}/state"
    run_cli(f"totals {path_args}")
    assert run_cli(f"reconcile {path_args}") == []
    totals = dict(
        movie_id=1, rating_count=2, rating_sum=11, rating_average=5.5, movie_name="One"
    )
    assert (
        run_cli(f"scan {output_arg}")
        == run_cli(f"lookup {output_arg} --movie-id 1")
        == [totals]
    )
    assert run_cli(f"lookup {output_arg} --movie-id 2") == []
    assert run_cli(f"query --name count_sum_average --data {data_dir}") == [totals]
    with pytest.raises(SystemExit, match="no view other"):
        run_cli(f"scan {output_arg} --view other")


def test_scan_prints_every_movie(spark, tmp_path, capsys):
    totals_df = samples.make_df(
        spark, TOTALS, [(movie_id, 1) for movie_id in range(1_001)]
    )
    open_totals_view(spark, tmp_path).replace(0, totals_df)
    main(["scan", "--output", str(tmp_path)])
    assert len(capsys.readouterr().out.splitlines()) == 1_001


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "Each movie's all-time count, sum, average and name." in capsys.readouterr().out
    )
