import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import notecast
from notecast.cli import main
from notecast.queries.index import QUERIES
from tests.support import by_hand
from tests.support.odd_tables import NOTES, SAMPLE_PAGE


@pytest.fixture
def run(spark, odd_folder, warehouse, tmp_path, capsys):
    """Provide a CLI runner that fills in option values and returns the exit code and output."""
    option_values = {
        "--pages": f"{odd_folder}/release_pages.parquet",
        "--catalog": f"{odd_folder}/product_catalog.parquet",
        "--notes": f"{odd_folder}/release_notes.parquet",
        "--snapshots": f"{odd_folder}/page_snapshots.parquet",
        "--sources": f"{odd_folder}/release_sources.parquet",
        "--input": odd_folder,
        "--warehouse": warehouse.folder,
        "--namespace": warehouse.namespace,
        "--mirror": tmp_path.as_uri(),
        "--today": "2021-06-10",
        "--run-id": "first",
    }
    for name in ("export", "output", "state", "table", "saved", "manifest"):
        option_values[f"--{name}"] = str(tmp_path / name)

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(
            [
                f"{arg}={option_values[arg]}" if arg in option_values else arg
                for arg in command.split()
            ]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_forecast_requires_successful_timeline_run(run, tmp_path):
    options = "--catalog --warehouse --namespace --export"
    exit_code, output = run(f"forecast {options} --today")
    assert exit_code == 1 and "missing or only partly written" in output
    exit_code, output = run(f"timeline --pages {options} --strict")
    assert exit_code == 1 and "faulty page" in output

    assert run(f"timeline --pages {options}")[0] == 0
    assert run(f"forecast {options} --today")[0] == 0
    files = (tmp_path / "export" / "forecast_points" / "edition=current").glob("*.json")
    points = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    target_dates = {point["product"]: point["date_pretty_target"] for point in points}
    assert target_dates["weekly"] == "06/17/2021"


@pytest.mark.parametrize(
    "line",
    [
        "crawl --sources --warehouse --namespace --mirror",
        "validate --pages --warehouse --namespace",
        "load-notes --notes --warehouse --namespace",
        "run --pages --catalog --warehouse --namespace --export --run-id --today",
        "rebuild --notes --catalog --warehouse --namespace --export",
        "merge --snapshots --notes --table",
        "retrain --notes --table",
        "refresh cadence --input --state --output",
        "refresh-forecast --input --state --warehouse --namespace --export --today",
        "refresh-charts --input --catalog --state --warehouse --namespace --export --today",
        "refresh handoffs --input --state",
        "replay --input --state",
        "report overdue_products --input --output --today",
    ],
)
def test_subcommands_produce_rows(run, line):
    exit_code, output = run(line)
    assert exit_code == 0 and re.match(r"\w+: [1-9]\d* rows", output)


def test_merged_notes_are_published(run):
    publish_command = (
        "publish --table --catalog --state --warehouse --namespace --export --today"
    )
    assert run(publish_command)[0] == 1
    assert run("merge --snapshots --notes --table")[0] == 0
    exit_code, output = run(publish_command)
    assert exit_code == 0 and re.search(r"forecast_points: [1-9]", output)


def test_bad_load_is_rejected_or_rolled_back(run, spark, warehouse):
    options = "--warehouse --namespace"
    assert run(f"load-notes --notes {options}")[0] == 0
    row_count = spark.table(warehouse.name("notes")).count()
    exit_code, output = run(f"load-sources --sources --mirror {options} --max-loss=0.5")
    assert exit_code == 1 and "over 50% of the stored rows" in output
    assert "notes: 0 rows" in run(f"load-sources --sources --mirror {options}")[1]
    assert re.search(
        rf"{row_count}\| +0\| +0\| +{row_count}\|", run(f"compare notes 1 {options}")[1]
    )
    assert run(f"restore notes 1 {options}") == (0, f"notes: {row_count} rows\n")
    listing = run(f"editions notes {options} --keep=1")[1]
    assert [line.split()[0] for line in listing.splitlines()] == [
        *"321",
        *["expendable"] * 2,
    ]
    assert run(f"restore notes 7 {options}")[0] == 1


def test_calibrated_and_bucketed_results_are_published(run):
    options = "--warehouse --namespace"
    assert run(f"points {options} --export")[0] == 1
    assert run(f"bucket --notes --catalog {options} --buckets=4")[0] == 0
    dated_count = sum(
        day is not None and product == "weekly" for day, *_, product in NOTES
    )
    assert run(f"points {options} --export --product=weekly") == (
        0,
        f"points: {dated_count} rows\n",
    )
    assert run(f"load-notes --notes {options}")[0] == 0
    output = run(f"calibrate --catalog {options} --export --today --keep-editions")[1]
    assert re.match("calibrated_forecasts: [1-9]", output)


def test_saved_pages_are_loaded(run, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "a.html").write_text(SAMPLE_PAGE)
    entry = {"file": "a.html", "page_id": 1, "product": "a", "url": "https://a.example"}
    (tmp_path / "manifest").write_text(json.dumps(entry))
    assert run("load-pages --saved --manifest --warehouse --namespace") == (
        0,
        "files: 1 rows\n",
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_jobs_run_without_package_installed_on_executors(odd_folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(notecast.__file__).parents[1])!r})
from notecast.queries.forecasts import timeline_then_forecast_job
from notecast.queries.streams import stream_new_notes
from notecast.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
assert timeline_then_forecast_job(spark, {odd_folder!r}).count()
print(stream_new_notes(spark, {odd_folder!r}).count())
"""
    environment = {
        key: value for key, value in os.environ.items() if key != "PYTHONPATH"
    }
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            script,
        ],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
    notes = by_hand.extract_all_notes(by_hand.table(odd_folder, "page_snapshots"))
    assert int(result.stdout) == len(set(notes))
