import pytest

from tallydock.cli import jobs, main
from tests.support.made_up_intake import drop, provider


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "title_week_report" in jobs() and all(name in help_text for name in jobs())


def test_rejects_unknown_config_key(tmp_path, capsys):
    (tmp_path / "scope.json").write_text('{"countri_id": 2}')
    with pytest.raises(SystemExit):
        main(
            [
                "weekly_title_sales",
                "--tables",
                "somewhere",
                "--scope",
                str(tmp_path / "scope.json"),
            ]
        )
    assert "countri_id" in capsys.readouterr().err
