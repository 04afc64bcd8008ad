import pytest

from hubscape import cli
from hubscape.functions.geo import TravelModel
from hubscape.plans.stores import store_pairs_within_reach
from hubscape.sources.outputs import Output
from tests.support import assert_same_rows, records


def test_passes_options_to_job_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "store_pairs_within_reach",
            tiny_dir,
            "--output-dir",
            str(tmp_path),
            "--minutes",
            "3",
            "--show",
            "2",
        ]
    )
    stored_df = Output(spark, str(tmp_path))["results"][
        "store_pairs_within_reach"
    ].read_table()
    assert_same_rows(
        records(stored_df),
        records(store_pairs_within_reach(spark, tiny_dir, TravelModel(minutes=3))),
    )
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_help_describes_the_jobs():
    assert "Find each district's three busiest hours" in " ".join(
        cli.build_parser().format_help().split()
    )


@pytest.mark.parametrize(
    "options", [["--speed-kmh", "0"], ["--conf", "no-value"], ["--district", "x"]]
)
def test_rejects_invalid_options_before_spark_starts(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["store_hub_placement", "unused", *options])
