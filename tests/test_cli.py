from datetime import date

import pytest

from adweave import cli
from adweave.plans.graph.communities import CommunitySettings
from tests.support import event, rows, session


def test_cli_options_map_to_job_parameters():
    args = cli.build_parser().parse_args(
        ["app_community_map", "in", "--run-date", "2024-01-02", "--no-resume"]
        + ["--settings", '{"dimensions": 50}']
    )
    assert (args.data_dir, args.run_date) == ("in", date(2024, 1, 2))
    assert args.resume is False and args.settings == CommunitySettings(dimensions=50)


def test_run_date_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["campaign_activity_report", "in"])
    assert "--run-date" in capsys.readouterr().err


def test_job_runs_end_to_end(tables, spark, out):
    tables.add("won_sessions", [session(1, event("app_install"))])
    cli.main(
        [
            "audience_segment_export",
            tables.dir,
            "--run-date",
            "2024-03-11",
            "--out-dir",
            str(out),
        ]
        + ["--rules", '[["app_install", 2, 7]]', "--save", f"{out}/result"]
    )
    assert rows(spark.read.parquet(f"{out}/result")) == [("T1", 7, "u1", "u1|ns-7")]
