import shutil
from pathlib import Path

import pytest
from kerbflow.jobs import refresh, stages
from kerbflow.jobs.outputs import MissingOutputError, OutputFolder
from kerbflow.settings import DEFAULTS, apply_overrides
from tests import samples
from tests.comparison import assert_same_rows

ROWS = samples.make_tickets(
    [
        *samples.generate_town_tickets(1600, days=30),
        {"created_datetime": None, "junction_name": "Undated"},
    ]
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    filters = [{"filter_id": 1, "vehicle_types": ["CAR"]}]
    data_dir = samples.write_tables(
        tmp_path_factory.mktemp("input"), violations=ROWS, saved_filters=filters
    )
    return f"{data_dir}/violations.parquet"


@pytest.fixture(scope="module")
def unbroken(spark, source, tmp_path_factory):
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("unbroken")))
    assert tuple(refresh.refresh(source, folder)) == refresh.STAGE_NAMES
    return folder


@pytest.fixture
def finished(unbroken, folder):
    shutil.copytree(unbroken.root, folder.root)
    return folder


def test_writes_all_outputs(unbroken):
    row_counts = samples.collect_as_dict(
        refresh.summarize_outputs(unbroken), "output_name", "row_count"
    )
    junction_count = len({row["junction_name"] for row in ROWS})
    cell_count = len(
        {
            (round(row["latitude"] / 0.001), round(row["longitude"] / 0.001))
            for row in ROWS
        }
    )
    assert row_counts == {
        "scored": len(ROWS),
        "stress": junction_count - 1,
        "graph": junction_count,
        "priorities": junction_count,
        "attribution": len(ROWS) - 1,
        "scenarios": 20,
        "anomalies": len(ROWS),
        "hotspots": cell_count,
        "roi": junction_count,
        "roster": 21,
    }


def test_downstream_stages_use_predicted_stress(unbroken):
    predicted_stress = samples.collect_as_dict(
        unbroken.read("stress"), "junction_name", "predicted_stress_next_h"
    )
    assert samples.collect_as_dict(
        unbroken.read("priorities"), "junction_name", "stress"
    ) == predicted_stress | {"Undated": 0.0}


def test_rerun_rebuilds_only_incomplete_outputs(source, finished):
    assert refresh.refresh(source, finished) == {}
    Path(finished.path("roster"), "_SUCCESS").unlink()
    assert list(refresh.refresh(source, finished)) == ["returns"]


def test_restart_after_failure_matches_uninterrupted_run(
    source, folder, unbroken, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise RuntimeError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(stages, "write_node_link", simulate_cluster_failure)
        refresh.refresh(source, folder)
    assert not folder.is_written("priorities")
    assert tuple(refresh.refresh(source, folder)) == refresh.STAGE_NAMES[2:]
    for stage in refresh.STAGES:
        for output_name in stage.publishes:
            assert_same_rows(folder.read(output_name), unbroken.read(output_name))


def test_stages_rerun_when_input_or_settings_change(source, finished, tmp_path):
    assert list(
        refresh.refresh(
            source,
            finished,
            apply_overrides(DEFAULTS, {"patrol": {"officers": 1}}),
            ["priorities"],
        )
    )
    assert set(
        samples.values(finished.read("priorities"), "officer_assigned", "priority_rank")
    ) == {1, None}
    subset_path = (
        samples.write_tables(tmp_path / "smaller", violations=ROWS[:50])
        + "/violations.parquet"
    )
    assert list(refresh.refresh(subset_path, finished, only=["score", "stress"])) == [
        "score",
        "stress",
    ]
    assert (
        sum(
            samples.values(finished.read("stress"), "total_violations", "junction_name")
        )
        == 50
    )


def test_setting_change_reruns_only_dependent_stages(source, finished):
    assert list(
        refresh.refresh(
            source, finished, apply_overrides(DEFAULTS, {"economics": {"base_fine": 1}})
        )
    ) == ["returns"]


def test_rebuilds_missing_or_overwritten_outputs(spark, source, finished):
    Path(finished.path("graph_edges"), "_SUCCESS").unlink()
    assert list(refresh.refresh(source, finished, only=["score", "graph"])) == ["graph"]
    stages.write_scored(samples.make_raw_df(spark, [{}]), finished)
    assert list(refresh.refresh(source, finished, only=["score"])) == ["score"]
    assert finished.read("scored").count() == len(ROWS)


def test_single_stage_raises_when_upstream_output_is_missing(source, folder):
    with pytest.raises(MissingOutputError, match="needs stage 'score'"):
        refresh.refresh(source, folder, only=["graph"])
