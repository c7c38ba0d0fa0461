import subprocess
import sys
from pathlib import Path

import pytest

import lateline
from lateline.cli import build_parser, main, parse_source, table_jobs
from lateline.models.tree.store import TreeStore
from lateline.sources.feeds import KafkaTopic, LiveFolder, StoredFeed
from lateline.sources.tables import VersionedTable


def stream(command, source, output_dir, *options):
    path_args = [
        "--output",
        f"{output_dir}/out",
        "--checkpoint",
        f"{output_dir}/checkpoint",
    ]
    return main([command, "--source", source, *path_args, "--until", "end", *options])


def test_parses_source_uris():
    assert parse_source("kafka://a:9092,b:9092/reports") == KafkaTopic(
        "a:9092,b:9092", "reports"
    )
    assert parse_source("kafka://a/reports?minPartitions=64").options == {
        "minPartitions": "64"
    }
    assert parse_source("lines:hdfs://feed") == LiveFolder("hdfs://feed", "text")
    assert parse_source("hdfs://archive") == StoredFeed("hdfs://archive")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert set(table_jobs()) <= set(capsys.readouterr().out.split())


def test_run_applies_job_options_and_writes_report(awkward_dir, folder):
    assert (
        main(
            [
                "run",
                "worst_stops_per_route",
                "--data",
                awkward_dir,
                "--output",
                folder.path,
                "--places",
                "2",
            ]
        )
        == 0
    )
    assert {
        row.place for row in VersionedTable(folder).read({"place": "int"}).collect()
    } == {1, 2}


@pytest.mark.parametrize(
    "reaction", ["--fail-on-divergence", "--no-fail-on-divergence"]
)
def test_divergence_returns_nonzero_exit_code(awkward_dir, folder, reaction):
    source = f"{awkward_dir}/observation_messages.parquet"
    assert (
        stream(
            "refine-and-learn",
            source,
            folder,
            "--no-standardise",
            "--weight-limit",
            "1e9",
            reaction,
        )
        == 1
    )


def test_missing_table_prints_single_line_error(folder, capsys):
    assert main(["run", "decode_examples", "--data", folder.path]) == 2
    assert (
        capsys.readouterr().err
        == f"lateline: error: there is no table at {folder}/example_messages.parquet\n"
    )


def test_tree_command_respects_max_depth(awkward_dir, folder):
    assert (
        stream(
            "tree",
            f"{awkward_dir}/observation_messages.parquet",
            folder,
            "--max-depth",
            "1",
        )
        == 0
    )
    assert TreeStore(folder / "out/model").load().nodes.count() == 3


def test_jobs_run_without_package_installed_on_workers(awkward_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(lateline.__file__).parent.parent)!r})
from lateline.cli import table_jobs
from lateline.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for name in sys.argv[1:]:
    assert table_jobs()[name](spark, {awkward_dir!r}).collect()
"""
    jobs = ["tree_train_and_score", "saved_tree_prune", "online_settings_sweep"]
    jobs += ["per_route_regression", "per_route_online_models"]
    subprocess.run(
        [sys.executable, "-c", script, *jobs], cwd=tmp_path, check=True, timeout=600
    )
