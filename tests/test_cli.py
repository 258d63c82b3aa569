"""The job catalogue and the command line."""

from __future__ import annotations

from rentscope.__main__ import main
from rentscope.jobs import catalogue


def test_list_command(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "compare_markets:" in out and "land_advert_topic:" in out
