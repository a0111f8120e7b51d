from datetime import date

import pytest

from natalens import catalog
from natalens.cli import main
from natalens.plans.releases import read_last_release_date


@pytest.mark.parametrize("name", catalog.discover_jobs())
def test_every_job_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "folder of the raw tables" in capsys.readouterr().out


def test_filtered_and_sorted_report_prints_total_row_last(spark, odd_dir, capsys):
    main(
        [
            "report",
            odd_dir,
            "--year",
            "2023",
            "--search",
            "racacor",
            "parda",
            "--order=-count",
            "--show",
            "500",
        ]
    )
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert "Total" in lines[-1]
    assert not any("Branca" in line for line in lines)


def test_passes_date_and_directory_arguments_to_job(spark, odd_dir, tmp_path):
    main(
        [
            "monthly_refresh",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--through",
            "2026-03-31",
        ]
    )
    assert read_last_release_date(spark, str(tmp_path)) == date(2026, 3, 27)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--level", "Municipal", "--municipality", "Vila Brandélia"], "needs a state"),
        (
            ["--year", "1999", "--require-rows"],
            "Não existem registros de óbitos fetais",
        ),
    ],
)
def test_user_errors_exit_with_error_message(spark, odd_dir, capsys, options, message):
    with pytest.raises(SystemExit, match="1"):
        main(["report", odd_dir, *options])
    assert message in capsys.readouterr().err
