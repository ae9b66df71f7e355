import re
from pathlib import Path

import pytest

from tests.comparing import query
from trailmill import cli
from trailmill.jobs import JOBS


def test_prints_job_result(spark, sample_dir, capsys):
    cli.main(["dataset_counts", sample_dir])
    (point_count,) = query(sample_dir, "SELECT count(*) FROM trackpoints").fetchone()
    assert f"|{point_count}" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, sample_dir, tmp_path):
    cli.main(
        [
            "top_users_by_activity_count",
            sample_dir,
            "--n",
            "3",
            "--output",
            str(tmp_path / "top.parquet"),
        ]
    )
    assert query(tmp_path, "SELECT count(*) FROM top").fetchone() == (3,)


def test_streaming_jobs_accept_streaming_options():
    options = cli.build_parser().parse_args(
        ["stream_gap_alerts", "in", "--every-seconds", "5", "--target", "out"]
    )
    assert (options.every_seconds, options.target, options.gap_seconds) == (
        5,
        "out",
        300,
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", jobs_doc, re.MULTILINE))
    assert documented == {
        name: job.__doc__.splitlines()[0].replace("``", "`")
        for name, job in JOBS.items()
    }
