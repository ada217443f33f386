import pytest

from tests.support import collect_tuples
from vitalpanel import cli


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_queries()) <= set(capsys.readouterr().out.split())


def test_passes_list_option_to_query(spark, awkward_dir, output_dir):
    options = ["--countries", "X", "X20", "--save", output_dir]
    cli.main(["life_country_history", awkward_dir, *options])
    assert set(collect_tuples(spark.read.parquet(output_dir), "country")) == {
        ("X",),
        ("X20",),
    }


def test_passes_numeric_option_to_query(awkward_dir, capsys):
    cli.main(["life_gdp_split", awkward_dir, "--year", "1066"])
    assert capsys.readouterr().out.count("NULL") == 4
