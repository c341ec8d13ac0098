import pytest

from gaugeloom.__main__ import main
from gaugeloom.catalog import jobs
from tests.support import rows


def test_scope_flags_and_options_are_passed_to_job(spark, odd_dir, out, monkeypatch):
    monkeypatch.setattr("gaugeloom.__main__.build_session", lambda: spark)
    main(
        [
            "select_stations",
            odd_dir,
            "--archive",
            "ground",
            "--exclude",
            "1",
            "--set",
            "threshold=0.1",
            "--save",
            out,
        ]
    )
    assert rows(spark.read.parquet(out), "station_name") == [
        ("Frozen well",),
        ("Patchy well",),
    ]


def test_unsupported_job_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["fused_series", "tables", "--out", "somewhere"])
    assert "unexpected keyword argument 'out'" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in jobs())
