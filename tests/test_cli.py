from types import SimpleNamespace

import pytest

from leadloom import cli
from leadloom.session import get_shared_dir


def test_runs_job_with_options_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--inputs", awkward_dir, "--output", str(tmp_path)]
    cli.main(
        [
            "open_deals_daily",
            *path_args,
            "--run-time",
            "2023-06-12",
            "--option",
            "first_day=2023-06-11",
            "--save",
        ]
    )
    (commit_dir,) = (tmp_path / "result_of_open_deals_daily").glob("commit=*")
    assert {row.day.day for row in spark.read.parquet(str(commit_dir)).collect()} == {
        11,
        12,
    }
    assert "entered_today" in capsys.readouterr().out
    cli.main(["outputs", "--output", str(tmp_path)])
    assert capsys.readouterr().out.split() == [
        "result_of_open_deals_daily",
        "current",
        str(commit_dir),
    ]


def test_fetch_requires_client(capsys):
    with pytest.raises(SystemExit):
        cli.main(["remote_page_fetch", "--inputs", "in", "--output", "out"])
    assert "needs --client" in capsys.readouterr().err


def test_offboarding_requires_project_ids(capsys):
    with pytest.raises(SystemExit):
        cli.main(["project_offboarding", "--inputs", "in", "--output", "out"])
    assert "needs --option project_ids" in capsys.readouterr().err


def test_shared_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
