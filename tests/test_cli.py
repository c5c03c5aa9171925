import shlex
import uuid

import pytest
from pyspark.sql.types import LongType, StringType

from dimwright import DimensionSpec, cli, register_dimension, specs
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS
from tests.helpers import to_multiset, create_df, june

STAGING_COMMAND = (
    "historic-load --src-table {db}.accounts_log --dst-table {db}.accounts_stage --partition 20240620"
    " --partition-col ds --timestamp-col inserted_at --from 1717342320 --to 1718811120 --surrogate-col row_id"
)
DIMENSION_LOAD_COMMAND = (
    "dimension-incremental --src-table {db}.accounts_stage --dst-table {db}.accounts_dim --partition 20240620"
    " --partition-col ds --row-kind-col rowkind --index-col row_id --start 0 accounts"
)


def run_cli(spark, command_line):
    cli.run_command(spark, cli.parse_arguments(shlex.split(command_line)))


def test_stages_and_loads_catalog_tables(spark):
    db = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db}")
    row_kind_by_day = {1: "INSERT", 3: "INSERT", 4: "UPDATE", 5: "DELETE"}
    change_log = [
        {"id": "a", "points": day, "inserted_at": june(day), "rowkind": row_kind}
        for day, row_kind in row_kind_by_day.items()
    ]
    create_df(spark, change_log, ACCOUNTS.log_schema).write.saveAsTable(
        f"{db}.accounts_log"
    )

    run_cli(spark, STAGING_COMMAND.format(db=db))
    run_cli(spark, DIMENSION_LOAD_COMMAND.format(db=db))

    assert to_multiset(spark.table(f"{db}.accounts_stage"), "ds") == {("20240620",): 3}
    assert to_multiset(
        spark.table(f"{db}.accounts_dim"), "points", "row_indicator"
    ) == {(3, False): 1, (4, True): 1}


def test_loads_user_registered_dimension(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(specs, "_REGISTRY", {})
    register_dimension(
        DimensionSpec(
            "riders",
            key="rider_id",
            types={"rider_id": LongType(), "zone": StringType()},
        )
    )
    changes = [(1, "INSERT", 7, "north"), (2, "UPDATE", 7, "south")]
    create_df(
        spark, changes, "n int, op string, rider_id int, zone string"
    ).createOrReplaceTempView("rider_changes")
    run_cli(
        spark,
        f"dimension-incremental riders --src-table rider_changes --dst-table {tmp_path} --row-kind-col op"
        " --index-col n --load-time 2024-06-04T09:00+09:00 --no-preview",
    )
    actual = to_multiset(
        read_table(spark, str(tmp_path)), "zone", "row_effective", "row_indicator"
    )
    assert actual == {("north", june(4), False): 1, ("south", june(4), True): 1}


def test_report_is_printed_or_written_to_output(
    spark, made_up_tables, tmp_path, capsys
):
    report_command = f"balanced-windows --log-table {made_up_tables}/accounts_log.parquet --windows 3"
    run_cli(spark, report_command)
    assert "window_no" in capsys.readouterr().out
    for _ in range(2):
        run_cli(spark, f"{report_command} --output {tmp_path}")
    assert read_table(spark, str(tmp_path)).count() == 3
    run_cli(spark, f"unused-folders --folder {tmp_path}")
    assert len(capsys.readouterr().out.splitlines()) == 1


@pytest.mark.parametrize(
    "line",
    [
        "",
        "historic-unload",
        f"{STAGING_COMMAND} --surrogate-key row_id",
        STAGING_COMMAND.replace("--to 1718811120", ""),
        STAGING_COMMAND.replace("1718811120", "yesterday"),
        DIMENSION_LOAD_COMMAND.replace(" accounts", " riders"),
        DIMENSION_LOAD_COMMAND.removesuffix(" accounts"),
        f"{DIMENSION_LOAD_COMMAND} --mode merge",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(line, monkeypatch):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(shlex.split(line))
    assert exc_info.value.code == 2


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: dimwright {command}" in capsys.readouterr().out
