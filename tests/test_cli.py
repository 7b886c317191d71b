import pytest

from pinpost.cli import main
from pinpost.sources.location import generate_unique_name
from pinpost.streaming.coordinates import FileIntake
from pinpost.streaming.errors import ErrorCounts
from pinpost.streaming.results import TopPostcodes
from tests.support import assert_rows_equal, read_csv_records, write_files

GAZETTEER = "postcode,admin_district,region,result_lat,result_lon\nA1,Ash,,51.5,0\n"
NEW_RESULTS = (
    "row_id,lat,lon,postcode,admin_district,region,result_lat,result_lon,estado_api,"
    "descripcion_estado,fetched_at\n"
    "1,53,0,,,,,,-1,timeout,2024-03-04T00:00:00.000000Z\n"
    "2,,0,,,,,,-1,timeout,\n"
)


@pytest.fixture
def pinpost(spark, tmp_path):
    """Write sample inputs to tmp_path and return a CLI runner that expands @ to that directory."""
    files = {
        "in/a.csv": "lat,lon\n51.5,0\n51.5001,0\n52,0\n40,0\n",
        "directory.csv": GAZETTEER,
    }
    write_files(tmp_path, {**files, "new.csv": NEW_RESULTS})
    return lambda command, *args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *args]
    )


def test_run_report_and_maintenance_commands_end_to_end(pinpost, tmp_path, capsys):
    def read_results():
        pinpost("sql --results-table @results --output @all", "SELECT * FROM postcodes")
        return sorted(
            (row["lat"], row["postcode"]) for row in read_csv_records(tmp_path / "all")
        )

    pinpost(
        "run --input @in --gazetteer @directory.csv --output @job --results-table @results"
    )
    assert "|A1      |2         |" in capsys.readouterr().out
    assert read_results() == [("51.5", "A1"), ("51.5001", "A1"), ("52.0", "")]

    pinpost("report --results-table @results --chunks @job/chunks --output @again")
    assert read_csv_records(tmp_path / "again/quality") == read_csv_records(
        tmp_path / "job/reports/quality"
    )

    for _ in range(2):
        pinpost("load --input @new.csv --results-table @results --rejected @rejected")
    assert len(read_results()) == 5
    pinpost("upsert --input @new.csv --results-table @results")
    pinpost(
        "backfill --results-table @results --gazetteer @directory.csv --radius 60000"
    )
    assert read_results() == [
        ("51.5", "A1"),
        ("51.5001", "A1"),
        ("52.0", "A1"),
        ("53.0", ""),
    ]


def test_restore_standardise_and_drift_commands(pinpost, tmp_path):
    write_files(tmp_path, {"chunks/chunk_0.csv": "lat,lon,postcode\n51.5,0, a1\n"})
    pinpost("restore --chunks @chunks --results-table @results --skipped @skipped")
    pinpost("standardise --results-table @results")
    pinpost(
        "sql --results-table @results --output @all",
        "SELECT id, postcode FROM postcodes",
    )
    assert read_csv_records(tmp_path / "all") == [{"id": "1", "postcode": "A1"}]
    pinpost("drift --input @new.csv --results-table @results --output @drift")
    drift_by_column = {
        row["column_name"]: row["drift"] for row in read_csv_records(tmp_path / "drift")
    }
    assert (drift_by_column["lat"], drift_by_column["lon"]) == ("1.0", "0.0")


def test_commands_support_jdbc_results_store(pinpost, tmp_path, capsys):
    db_option = (
        f"--database-url jdbc:derby:memory:test{generate_unique_name()};create=true"
    )
    pinpost(
        f"enrich --input @in/a.csv --gazetteer @directory.csv --output @job {db_option}"
    )
    pinpost(f"sql {db_option}", "SELECT count(*) AS n FROM postcodes")
    assert "|3  |" in capsys.readouterr().out
    pinpost(f"sql --in-database {db_option}", 'SELECT MAX("id") AS n FROM postcodes')
    assert "|3  |" in capsys.readouterr().out
    pinpost(f"report --chunks @job/chunks --output @reports {db_option}")
    top_postcodes = read_csv_records(tmp_path / "reports/top_postcodes")
    assert top_postcodes == [{"postcode": "A1", "frecuencia": "2"}]
    pinpost(f"load --input @new.csv --rejected @rejected {db_option}")
    pinpost(f"sql {db_option}", "SELECT count(*) AS n FROM postcodes")
    assert "|4  |" in capsys.readouterr().out


def test_watch_ingests_only_new_points(pinpost, tmp_path):
    command = (
        "watch --input @in --gazetteer @directory.csv --output @job --box 50 60 -1 1"
    )
    pinpost(command)
    write_files(tmp_path, {"in/b.csv": "lon,lat\n0,52\n0,54\n"})
    pinpost(command)
    assert [
        row["lat"] for row in read_csv_records(tmp_path / "job/chunks/chunk_1.csv")
    ] == ["54.0"]


def test_follow_builds_streaming_reports_from_job_outputs(pinpost, spark, tmp_path):
    pinpost("enrich --input @in --gazetteer @directory.csv --output @job")
    pinpost("follow top-postcodes --input @job/results --output @top")
    pinpost("follow error-counts --input @job/errors --output @counts")
    assert_rows_equal(
        TopPostcodes(spark, str(tmp_path / "top")).report.read(), [("A1", 2)]
    )
    counts = ErrorCounts(spark, str(tmp_path / "counts")).counts.read()
    assert_rows_equal(
        counts.drop("hour_start"), [("No se encontro ningun resultado", 1)]
    )


def test_profile_reports_csv_column_statistics(pinpost, tmp_path):
    pinpost("profile --input @in/a.csv --output @profile")
    profile = read_csv_records(tmp_path / "profile/profile")
    assert [row["max_value"] for row in profile] == ["52.0", "0.0"]


def test_csv_commands_accept_same_reader_options(pinpost, spark, tmp_path):
    header = NEW_RESULTS.splitlines()[0].replace(",", ";").replace("postcode", "cp")
    write_files(
        tmp_path, {"es/new.csv": f"{header}\n1;51,5;0,25;NA;s/d;;;;200;ok;31/03/2024\n"}
    )
    csv_options = (
        "--input @es --separator ; --decimal-mark , --missing s/d --time-format dd/MM/yyyy"
        " --column postcode=cp"
    )
    pinpost(f"receive {csv_options} --output @received --results-table @results")
    pinpost(f"load {csv_options} --rejected @rejected --results-table @results")
    pinpost(f"drift {csv_options} --output @drift --results-table @results")
    assert {row["drift"] for row in read_csv_records(tmp_path / "drift")} <= {"0.0", ""}
    pinpost(f"upsert {csv_options} --results-table @results")
    pinpost(
        "sql --results-table @results --output @all",
        "SELECT id, lon, postcode FROM postcodes",
    )
    assert read_csv_records(tmp_path / "all") == [
        {"id": "2", "lon": "0.25", "postcode": "NA"}
    ]

    pinpost(f"profile {csv_options} --type lat=double --output @profile")
    assert [
        row["max_value"] for row in read_csv_records(tmp_path / "profile/profile")
    ] == ["51.5"]
    pinpost(f"follow deliveries {csv_options} --output @intake")
    assert FileIntake(spark, str(tmp_path / "intake")).tally.read().first().in_box


def test_repair_standardise_and_retry_update_database(pinpost, tmp_path):
    error_entry = '{"lat": 51.5, "lon": 0, "error": "Timeout...", "timestamp": 1}'
    chunk = "lat,lon,postcode\n52,0, b1\n52,0,\n"
    write_files(tmp_path, {"chunks/chunk_0.csv": chunk, "logs/errors.log": error_entry})
    db_option = (
        f"--database-url jdbc:derby:memory:test{generate_unique_name()};create=true"
    )
    pinpost(f"repair --chunks @chunks --skipped @skipped {db_option}")
    pinpost(f"standardise {db_option}")
    pinpost(
        f"retry --errors @logs --gazetteer @directory.csv --output @job {db_option}"
    )
    pinpost(f"sql --output @all {db_option}", "SELECT postcode FROM postcodes")
    assert sorted(row["postcode"] for row in read_csv_records(tmp_path / "all")) == [
        "A1",
        "B1",
    ]


def test_runs_predefined_query_by_name(pinpost, small_data, tmp_path):
    pinpost("query cleaning_funnel --output @funnel --data", small_data)
    assert len(read_csv_records(tmp_path / "funnel")) == 4


@pytest.mark.parametrize(
    "command",
    [
        "run --input @nowhere --gazetteer @directory.csv --output @job",
        "report --results-table @nowhere --output @reports",
    ],
)
def test_missing_path_exits_with_error_message(pinpost, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        pinpost(command)
    assert exc_info.value.code == 1
    assert "does not exist" in capsys.readouterr().err
