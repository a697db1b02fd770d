"""End-to-end CLI tests for a deployment, from CSV ingestion to the dashboard."""

import json
import re
import uuid
from pathlib import Path

import pytest

from ordermill.cli import main
from ordermill.installation import Installation
from ordermill.model.events import EXTENDED_ORDER_EVENT
from ordermill.model.tables import BRONZE_ORDERS, LIVE_METRICS, MARTS, TOP_ITEMS
from ordermill.plans.export import get_export_spec
from ordermill.queries import catalog
from ordermill.sources.folders import FolderStore
from ordermill.sources.lake import read_lake
from tests.awkward import ORDER_LOG
from tests.compare import assert_rows_equal, collect_records

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
AS_OF_NOON_ARGS = ("--as-of", "2026-03-22T12:00:00")


def test_pipeline_loads_csv_orders_into_every_store(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("ORDERMILL_ROOT", str(tmp_path))
    deployment = Installation.load(spark, f"{EXAMPLES_DIR}/local.toml")

    def run_cli(*args):
        return main([*args, "--config", f"{EXAMPLES_DIR}/local.toml"])

    def run_and_read_output(output_name, *args):
        output_dir = f"{tmp_path}/shown/{uuid.uuid4().hex}"
        assert run_cli(*args, "--output", output_dir, "--clean-up") == 0
        return spark.read.parquet(f"{output_dir}/{output_name}")

    def measure_lag(minute):
        lag_df = run_and_read_output(
            "lag", "report-offsets", "--as-of", f"2026-03-22T12:0{minute}:00"
        )
        return {
            (row["query_name"], row["topic"]): row["lag_records"]
            for row in collect_records(lag_df)
        }

    assert run_cli("hourly", *AS_OF_NOON_ARGS) == 1
    sent_df = run_and_read_output(
        "sent",
        "send-drill",
        f"{EXAMPLES_DIR}/orders.csv",
        "--fault-rate",
        "0",
        *AS_OF_NOON_ARGS,
    )
    assert_rows_equal(sent_df, [("none", 6, 0, 6)])
    assert run_cli("publish", f"{EXAMPLES_DIR}/orders.csv", *AS_OF_NOON_ARGS) == 0
    expected_lag = {
        (name, "orders"): 12
        for name in ("bronze", "dlq", "live_metrics", "bronze_fulfillment")
    }
    expected_lag["bronze_fulfillment", "order_shipped"] = 6
    assert measure_lag(minute=1) == expected_lag
    assert run_cli("stream", "--once") == 0
    assert measure_lag(minute=2) == dict.fromkeys(expected_lag, 0)
    for command in ("hourly", "export-marts", "sync-snapshot", "show-dashboard"):
        assert run_cli(command, *AS_OF_NOON_ARGS) == 0
    stdout = capsys.readouterr().out
    assert "Top items" in stdout and re.search(
        r"\ntop_items\n.*\n2026-03-22 +Kettles +4 .*\n.* Ropes .*\n.* Tents ", stdout
    )

    # Of seven lines, one has an invalid date and one a negative quantity. The file was published twice.
    expected_items = [("Tents", 4), ("Kettles", 4), ("Ropes", 2)]
    for name, spec in (
        ("serving", TOP_ITEMS),
        ("snapshot", TOP_ITEMS),
        ("warehouse", get_export_spec(TOP_ITEMS)),
    ):
        assert_rows_equal(
            deployment.store(name)
            .table(spec)
            .read()
            .select("item_type", "order_count"),
            expected_items,
        )
    assert deployment.log("dead_letters").read(spark).count() == 2

    streamed_metrics = collect_records(deployment.places().live.read())
    for command in ("backfill-live", "negative-control"):
        assert run_cli(command) == 0
    assert run_and_read_output("findings", "audit-lake").isEmpty()
    assert {
        row["query_name"]
        for row in collect_records(run_and_read_output("health", "show-health"))
    } > {name for name, _ in expected_lag}
    assert_rows_equal(
        run_and_read_output("throughput", "show-throughput").select("topic").distinct(),
        [("orders",), ("order_shipped",)],
    )
    assert_rows_equal(
        deployment.store("serving").table(LIVE_METRICS).read(), streamed_metrics
    )

    bronze_rows = collect_records(read_lake(spark, deployment.places().bronze))
    rebuilt_store = FolderStore(spark, f"{tmp_path}/rebuilt")
    assert (
        run_cli("compact")
        == run_cli("hourly", *AS_OF_NOON_ARGS)
        == run_cli("rebuild", rebuilt_store.root)
        == 0
    )
    assert_rows_equal(
        deployment.folders("compacted").table(BRONZE_ORDERS).read(), bronze_rows
    )
    assert_rows_equal(rebuilt_store.table(BRONZE_ORDERS).read(), bronze_rows)
    for mart in MARTS:
        assert_rows_equal(
            rebuilt_store.table(mart).read(),
            collect_records(deployment.store("serving").table(mart).read()),
        )

    assert run_cli("republish") == 0
    assert deployment.log("orders").read(spark).count() == 12 + len(bronze_rows)
    assert run_cli("hourly", "--as-of", "2026-03-23T12:00:00") == 1


def test_replay_with_relaxed_limit_loads_rejected_orders_into_database(spark, tmp_path):
    config_path = tmp_path / "site.toml"
    serving_config = f'url = "jdbc:derby:memory:{tmp_path.name};create=true", types = {{ string = "VARCHAR(200)" }}'

    def run_cli(max_units, *args):
        config_path.write_text(
            f'root = "{tmp_path}"\nlimits.max_units_sold = {max_units}\nstores.serving = {{ {serving_config} }}'
        )
        assert main([*args, "--config", str(config_path)]) == 0

    run_cli(100, "publish", f"{EXAMPLES_DIR}/orders.csv", *AS_OF_NOON_ARGS)
    run_cli(100, "stream", "--once")
    deployment = Installation.load(spark, str(config_path))

    def count_serving_orders(spec):
        return sum(
            row["order_count"]
            for row in collect_records(deployment.store("serving").table(spec).read())
        )

    assert count_serving_orders(LIVE_METRICS) == 3
    run_cli(1000, "replay-dead-letters")
    assert (
        count_serving_orders(LIVE_METRICS)
        == count_serving_orders(TOP_ITEMS)
        == read_lake(spark, deployment.places().bronze).count()
        == 5
    )


def test_queries_are_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    assert main(["query", "live_kpis", awkward, "--output", f"{tmp_path}/result"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


@pytest.mark.parametrize(
    ("options", "rows"), [((), len(ORDER_LOG)), (("--rows", "3"), 3)]
)
def test_query_prints_all_rows_unless_limited(spark, awkward, capsys, options, rows):
    assert main(["query", "order_gate_reasons", awkward, *options]) == 0
    assert len(re.findall(r"^[01] ", capsys.readouterr().out, re.MULTILINE)) == rows


def test_loads_production_example_config(spark, monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("SERVING_PASSWORD", "not-a-real-password")
    deployment = Installation.load(spark, f"{EXAMPLES_DIR}/production.toml")
    assert deployment.log("orders").read_options()["minPartitions"] == "2000"
    assert deployment.log("dead_letters").path == "hdfs:///shop/dead_letters"
    assert deployment.store("serving").properties["password"] == "not-a-real-password"
    assert deployment.store("warehouse").database == "marts"
    assert "not-a-real-password" not in repr((deployment, deployment.store("serving")))


def test_validator_uses_configured_schemas_and_limits(spark, tmp_path):
    fields = [
        {"name": name, "type": field_type}
        for name, field_type in EXTENDED_ORDER_EVENT.fields.items()
    ]
    (tmp_path / "order.avsc").write_text(
        json.dumps({"type": "record", "name": "Order", "fields": fields})
    )
    schemas = {"orders": [{"id": 3, "file": f"{tmp_path}/order.avsc"}]}
    validator = Installation(
        spark, "root", schemas=schemas, limits={"max_units_sold": 5}
    ).gate()
    assert (validator.schemas, validator.max_units_sold) == ((EXTENDED_ORDER_EVENT,), 5)


def test_rejects_unknown_config_section(spark):
    with pytest.raises(ValueError, match="srving"):
        Installation(spark, "root", stores={"srving": {}})
