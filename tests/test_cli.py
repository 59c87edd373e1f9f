"""The command-line runner."""

from conftest import data_dir

from filmlake.__main__ import _value, job_names, main


def test_parameter_values():
    assert _value("12") == 12 and _value("9.5") == 9.5 and _value("Harbor") == "Harbor"
    assert _value("nm1,nm2") == ["nm1", "nm2"]


def test_lists_jobs_and_runs_one(spark, capsys):
    names = job_names()
    assert "refresh_title_catalog" in names and "cast_of_title" in names and "_title" not in names
    main(["top_rated_by_votes", data_dir("sf0.001"), "--param", "rating=9.0", "--param", "k=3", "--show", "3"])
    out = capsys.readouterr().out
    assert "averageRating" in out and "numVotes" in out
