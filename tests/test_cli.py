"""End-to-end CLI tests, from a configuration file to stored tables."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from spotbook import cli
from spotbook.config import Config, ConfigError
from spotbook.plans.catalog import QUERIES
from spotbook.sources import tables
from tests.small_book import NOON, SMALL_BOOK
from tests.support import answer, export, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Seed a warehouse from SMALL_BOOK and provide a CLI runner that returns stdout."""
    inputs = {
        tables.FEED_RESPONSES: [
            (1, "live", "OLD/USD", NOON, 200, answer("3")),
            (2, "other", "ZZZ/USD", NOON, 200, answer("4")),
        ],
        tables.INVESTOR_REQUESTS: [(1, NOON, "OPEN", "Ed")],
    }
    config = {
        "warehouse": str(tmp_path / "warehouse"),
        "inputs": export(tmp_path / "export", SMALL_BOOK | inputs),
        "landings": {"live": {"local_path": str(tmp_path / "landing")}},
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*arguments) -> str:
        cli.main(["--config", str(tmp_path / "config.json"), *map(str, arguments)])
        return capsys.readouterr().out

    run_command("init", config["inputs"])
    return run_command


def test_pipeline_produces_valuations_from_feed_responses(spark, run, tmp_path):
    assert json.loads(run("land", "live"))["landed_quotes"] == 1
    assert json.loads(run("daily", "live", "--at", NOON))["portfolio_valuations"] == 2
    totals_sql = "SELECT investor_id, sum(market_value_usd) FROM v_fx_spot_latest_valuations GROUP BY 1"
    run("sql", totals_sql, "--output", tmp_path / "totals")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "totals"))) == [
        (1, 13105),
        (3, Decimal(30)),
    ]


def test_friday_rates_are_fresh_on_monday_only_with_weekday_hours(run):
    monday_args = ("value", "--at", "2025-03-17T08:00", "--investor", "Ann")
    *refusals, counts = run(*monday_args).splitlines()
    assert json.loads(counts)["portfolio_valuations"] == 0
    assert len(refusals) == 3 and refusals[0] == (
        "Refused: stale rate of AAA/CCC, last quoted 2025-03-14 09:00:00, 71.0 hours ago"
    )
    *report, counts = run(*monday_args, "--weekday-hours").splitlines()
    assert json.loads(counts)["portfolio_valuations"] == 1
    assert [line[:7] for line in report] == ["AAA/USD", "USD/BBB", "AAA/CCC", "Total V"]
    assert (
        report[-1]
        == "Total Value: $13,105.00 USD Total Unrealized P&L: $655.91 USD (5.01%)"
    )


def test_runs_jobs_streams_and_queries_by_name(run, tmp_path):
    assert json.loads(run("open-investors"))["investors"] == 1
    for stream_args in (
        ["stream-land", "live"],
        ["stream-ingest", "live"],
        ["stream-latest-rates"],
    ):
        run(*stream_args)
    assert "OLD/USD" in run("sql", "SELECT symbol FROM fx_spot_rates WHERE rate = 3")
    position_rates_sql = (
        "SELECT * FROM latest_rates JOIN v_fx_spot_positions USING (symbol)"
    )
    assert "USD/BBB" in run("sql", position_rates_sql)
    run("export", tmp_path / "later")
    assert "|3.0 " in run("query", "recent_rates_per_pair", tmp_path / "later")


@pytest.mark.parametrize(
    "arguments",
    [["ingest", "?"], ["sync"], ["value", "--investor", "?"], ["init", "again"]],
)
def test_invalid_command_exits_with_error_message(run, capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
    assert "error:" in capsys.readouterr().err


def test_config_reads_secrets_from_environment(tmp_path, monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("RATES_PASSWORD", 'made"up')
    object_store = {"provider": "s3", "container": "box", "path": "fx"}
    raw_config = {
        "database": {"url": "jdbc:postgresql:rates", "password": "${RATES_PASSWORD}"},
        "landings": {"live": {"object_store": object_store}},
    }
    (tmp_path / "config.json").write_text(json.dumps(raw_config))
    config = Config.load(tmp_path / "config.json")
    assert config.database.password == 'made"up' and "made" not in repr(config)
    assert config.landing("live").object_store.container == "box"


@pytest.mark.parametrize(
    "text", ["{", '{"warehous": "x"}', '{"landings": {"live": {}}}']
)
def test_invalid_config_raises_config_error(tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(ConfigError):
        Config.load(tmp_path / "config.json")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
