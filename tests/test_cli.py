import inspect

import pytest

from outreach import DateWindow
from outreach.cli import build_parser, discover_jobs, main
from outreach.model import QUICK_FOREST
from outreach.plans import previews
from outreach.plans.workspace import Workspace
from tests.support import data_dir


def test_options_are_parsed_to_declared_types():
    split = "early,2023-06-01..2023-08-31,2023-09"
    arguments = [
        "end_to_end_run",
        "raw",
        "--train",
        split,
        "--settings",
        '{"n_rounds": 7}',
    ]
    options = build_parser().parse_args(arguments)
    assert options.train.labels == DateWindow.parse("2023-09-01..2023-09-30")
    assert (options.settings.n_rounds, options.settings.seed) == (7, 42)


def test_job_runs_and_saves_result(spark, tmp_path):
    main(
        [
            "age_histogram",
            data_dir("sf0.001"),
            "--bins",
            "4",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_preview_supports_model_dependent_jobs(spark, tmp_path):
    main(
        [
            "preview",
            "budget_allocation",
            data_dir("sf0.001"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert (
        sum(row.n_customers for row in spark.read.parquet(f"{tmp_path}/out").collect())
        == 400
    )
    assert discover_jobs([previews]).keys() <= discover_jobs().keys()
    with pytest.raises(ValueError, match="no preview"):
        main(["preview", "age_histogram", data_dir("sf0.001")])


@pytest.mark.parametrize("name", discover_jobs([previews]))
def test_preview_runs_matching_job_with_quick_forest_settings(spark, monkeypatch, name):
    def stub_job(
        spark, data_dir, workspace=None, settings=None, model_dir=None, **kwargs
    ):
        return (
            data_dir,
            settings or Workspace(spark, data_dir, workspace or model_dir).settings,
        )

    monkeypatch.setattr(inspect.getmodule(discover_jobs()[name]), name, stub_job)
    monkeypatch.setattr(Workspace, "trained_model", lambda self: self.folder)
    assert getattr(previews, name)(spark, "raw") == ("raw", QUICK_FOREST)
