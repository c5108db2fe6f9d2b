"""End-to-end CLI tests, from an empty schema through the daily pipeline and maintenance."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger.cli import commands, main
from skyledger.schemas import WEATHER_LANDING
from skyledger.session import SETTINGS
from skyledger.sources.snapshot import table_path
from tests.provider import make_fake_provider
from tests.support import (
    make_arrow_table,
    to_landing_rows,
    make_fact_df,
    make_locations_df,
    reading,
)


@pytest.fixture
def schema() -> str:
    return f"cli_{uuid4().hex}"


@pytest.fixture
def run(spark, schema, tmp_path, monkeypatch):
    # The CLI reuses the test SparkSession and must not override its time zone.
    monkeypatch.delitem(SETTINGS, "spark.sql.session.timeZone")
    common_args = (
        f"--root {tmp_path} --staging-schema {schema} --production-schema {schema}_prod"
    )
    return lambda command: main(f"{common_args} {command}".split())


def test_end_to_end_from_seed_to_production(
    spark, run, schema, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(commands, "_provider", lambda _options: make_fake_provider({}))
    shops_csv = tmp_path / "shops.csv"
    shops_csv.write_text(
        "city,address,latitude,longitude,country\nTown,High Street 1,50,4,Land\n"
    )

    for command in (
        f"seed {shops_csv}",
        "setup",
        "sync-locations",
        "daily --run-time 2026-01-05T10:37",
        "extract --run-time 2026-01-05T11:37+01:00",
        "sync-calendar",
        "test --not-null ops_staging_weather_daily city observation_date",
        "freshness --at 2026-01-06T12:00",
        "promote",
        "--target production transform --only base_prod_weather_fact",
        "compact",
        "export",
        "archive --before 2026-01-05",
        f"points --at 52.4 -4.9 {tmp_path}/records",
    ):
        assert run(command) == 0, command

    expected_counts = {
        f"{schema}.ops_staging_weather_daily": 2,
        f"{schema}.date_dim": 730,
        f"{schema}.weather_fact": 11,
        f"{schema}.weather_fact_archive": 14,
        f"{schema}.weather_fact_compact": 25,
        f"{schema}.weather_documents": 2,
        f"{schema}.point_weather": 25,
        f"{schema}_prod.weather_fact": 25,
        f"{schema}_prod.base_prod_weather_fact": 25,
    }
    assert {
        table: spark.table(table).count() for table in expected_counts
    } == expected_counts
    assert run("test") == run("freshness --at 2026-01-09") == 1
    assert run("retired") == 0 and f"/{schema}/weather_fact/" in capsys.readouterr().out


def test_file_ingestion_commands(spark, run, schema, tmp_path, awkward_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(WEATHER_LANDING, to_landing_rows([reading()])),
        input_dir / "a.parquet",
    )

    spark.sql(f"CREATE SCHEMA {schema}")
    make_fact_df(spark, []).write.saveAsTable(f"{schema}.weather_fact")
    make_locations_df(spark, []).write.saveAsTable(f"{schema}.location_dim")

    for command, expected_count in (
        ("adopt", 0),
        (f"stream fact {input_dir} --checkpoint {tmp_path}/progress", 1),
        (f"append {input_dir} --load-id monday", 2),
        (f"refresh {input_dir} --load-id monday", 2),
        (f"merge {input_dir}", 1),
        (
            f"load-messages {table_path(awkward_dir, 'json_messages')} --load-id monday",
            1,
        ),
        (f"evolve {table_path(awkward_dir, 'json_messages')}", 1),
        ("restore-ids", 1),
        ("merge-batches", 1),
    ):
        assert (run(command), spark.table(f"{schema}.weather_fact").count()) == (
            0,
            expected_count,
        ), command

    assert spark.table(f"{schema}.weather_daily").count() == 1
    assert not spark.table(f"{schema}.message_readings").isEmpty()
    assert not spark.table(f"{schema}.point_records").isEmpty()


def test_query_command_writes_output(spark, run, data_dir, tmp_path):
    assert run(f"query source_freshness {data_dir} --output {tmp_path}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_live_extract_requires_provider_url(run, monkeypatch):
    monkeypatch.delenv("SKYLEDGER_PROVIDER_URL", raising=False)
    with pytest.raises(SystemExit, match="SKYLEDGER_PROVIDER_URL"):
        run("extract")
