import pytest

from mastmeter import cli
from mastmeter.plans.__main__ import main as run_plan
from mastmeter.plans.catalog import PLANS
from mastmeter.schemas import ARCHIVE_SCHEMA, USERS
from mastmeter.sources.archive import write_archive
from tests.support import T, make_archive_row, assert_rows, make_df, make_user

# The hosts, names and password in these tests are placeholders.
LIVE_CONFIG_TOML = """
storage_root = "hdfs:///metering"
trigger_seconds = 30

[topic]
bootstrap_servers = "broker.example.com:9092"
name = "usage"

[database]
url = "jdbc:postgresql://db.example.com/metering"
user = "meter_login"
password_env = "TEST_METERING_PASSWORD"

[tables]
metrics_5m = "recent_bytes"
"""


@pytest.fixture
def config_file(tmp_path):
    def write_config(text):
        (tmp_path / "metering.toml").write_text(text)
        return str(tmp_path / "metering.toml")

    return write_config


@pytest.fixture
def hourly_metrics(spark, tmp_path):
    write_archive(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [make_archive_row(T - 3600, 5), make_archive_row(T, 7)],
        ),
        f"{tmp_path}/archive",
    )
    make_df(spark, USERS.schema, [make_user()]).write.parquet(f"{tmp_path}/users")
    return [
        "hourly-metrics",
        *(f"--{name}={tmp_path}/{name}" for name in ("archive", "users", "target")),
    ]


@pytest.mark.parametrize(
    "hour", [[], ["--hour", "2021-02-20T21:00:00"], ["--hour", "nine"]]
)
def test_rejects_missing_or_malformed_hour_before_writing(
    spark, hourly_metrics, tmp_path, hour
):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*hourly_metrics, *hour], spark)
    assert not (tmp_path / "target").exists()


def test_hourly_metrics_is_idempotent_and_writes_only_to_target(
    spark, hourly_metrics, tmp_path
):
    for hour in (
        "1999-01-01T00:00:00Z",
        "2021-02-20T21:00:00+01:00",
        "2021-02-20T15:00:00-05:00",
    ):
        cli.main([*hourly_metrics, "--hour", hour], spark)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/target").select("timestamp", "value"),
        [(T - 3600, 5)] * 3,
    )
    assert {path.name for path in tmp_path.iterdir()} == {"archive", "users", "target"}


def test_lists_all_plans_when_run_without_arguments(capsys):
    run_plan([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
