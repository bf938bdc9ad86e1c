"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from creditgrove.cli import build_parser, main
from creditgrove.operators.cleaning import CleaningOptions, CleaningRules
from creditgrove.schema import PAYLOAD_FIELD_NAMES
from creditgrove.sources.csv_files import write_csv
from creditgrove.sources.tables import read_table
from creditgrove.streaming import monitors
from tests.support import column


@pytest.fixture
def run(spark):
    return lambda command: main(command.split())


def test_jobs_consume_upstream_outputs(spark, data, out, run, capsys):
    requests = data.scan("score_requests")
    write_csv(requests.withColumnsRenamed(PAYLOAD_FIELD_NAMES), f"{out}/requests")
    serving_args = f"{out}/topic {out}/model {out}/table {out}/checkpoint"

    run(
        f"prepare {data.as_csv('credit_records')} {out}/prepared --multi-line --valid-donors --rules {out}/rules.json"
    )
    run(
        f"train {out}/prepared {out}/model --seed 1 --num-trees 5 --unusable {out}/unusable"
    )
    run(f"publish {out}/requests {out}/topic --multi-line")
    run(f"score {serving_args} --catch-up")
    run(f"daily {out}/requests {serving_args} 7 --multi-line")
    capsys.readouterr()
    run(f"inspect {out}/table --rows 3")
    run(f"compact {out}/table {out}/by_day")
    run(
        f"backfill {out}/by_day {data.path('forest_nodes')} 2000-01-01 2999-01-01 --model-name candidate"
    )

    by_day = read_table(spark, f"{out}/by_day")
    assert CleaningRules.load(spark, f"{out}/rules.json").options == CleaningOptions(
        valid_donors=True
    )
    assert {
        round(sum(votes))
        for votes in column(read_table(spark, f"{out}/table"), "votes")
    } == {5}
    assert capsys.readouterr().out.count(f"|{2 * requests.count()} ") == 3
    assert column(by_day, "model_name") == ["candidate"] * 2 * requests.count()
    assert column(by_day, "launch_no").count(7) == requests.count()


def test_run_all_executes_every_stage(spark, data, out, run):
    run(
        f"run-all {data.as_csv('credit_records')} {data.as_csv('score_requests')} {out} --multi-line"
    )

    assert (
        read_table(spark, f"{out}/predictions").count()
        == data.scan("score_requests").count()
    )
    assert set(column(read_table(spark, f"{out}/unusable"), "problem")) == {
        "missing credit_history_age_numeric"
    }


def test_monitors_consume_topic(spark, data, out, run):
    topic = data.path("request_messages")
    model_args = f"--model {data.path('forest_nodes')} --model-name live"
    run(f"monitor {topic} {out}/faults {out}/progress/faults fault-rate")
    run(
        f"monitor {topic} {out}/hourly {out}/progress/hourly hourly-classes {model_args}"
    )

    message_count = data.scan("request_messages").count()
    assert (
        sum(
            column(
                monitors.SLIDING_FAULT_RATE.read(spark, f"{out}/faults"),
                "message_count",
            )
        )
        == 6 * message_count
    )
    assert (
        sum(
            column(
                monitors.HOURLY_CLASS_COUNTS.read(spark, f"{out}/hourly"),
                "message_count",
            )
        )
        == message_count
    )
    with pytest.raises(SystemExit, match="needs --model"):
        run(f"monitor {topic} {out}/latest {out}/progress/latest latest")


def test_retrain_respects_policy_thresholds(spark, data, live, out, run, capsys):
    live.save(spark, f"{out}/model")
    inputs = f"{data.as_csv('training_rows')} {data.path('request_messages')} {data.path('request_outcomes')}"
    run(
        f"retrain {inputs} {out}/model {out}/archive --max-psi 100 --max-accuracy-loss 1"
    )

    assert "retrained=False" in capsys.readouterr().out


def test_runs_query_by_name(odd_dir, out, run):
    run(f"query {odd_dir} lost_offset_ranges --output {out}/gaps")

    assert Path(out, "gaps", "_SUCCESS").exists()
    with pytest.raises(SystemExit):
        run(f"query {odd_dir} no_such_query")


def test_score_defaults_to_long_running_with_ten_second_trigger():
    args = build_parser().parse_args(["score", "topic", "model", "table", "checkpoint"])
    assert (args.catch_up, args.every) == (False, "10 seconds")
