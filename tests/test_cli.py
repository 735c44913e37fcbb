"""Test the command-line interface."""

import json

import pytest

from demandloom import cli
from tests.building import HEADER

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job(awkward_dir, capsys):
    assert (
        cli.main(
            ["overview_kpis", awkward_dir, "--brands", "Twin", "--year-from", "2024"]
        )
        == 0
    )
    cells = [
        cell.strip() for cell in capsys.readouterr().out.splitlines()[3].split("|")
    ]
    assert cells[1:3] == ["1200", "Twin"]


def test_monitor_accepts_custom_reference_and_current_panels(
    tmp_path, output_dir, capsys
):
    for name, sales in (("old", (10, 12)), ("new", (30,))):
        lines = [
            f"2024-0{n}-01,A,r,{units},5,0,0,low" for n, units in enumerate(sales, 1)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *lines]))
    base_args = [
        "monitor",
        "--reference",
        str(tmp_path / "old.csv"),
        "--output-dir",
        output_dir,
    ]

    cli.main([*base_args, "--current", str(tmp_path / "new.csv"), "--mape", "12.5"])
    summary = json.loads(capsys.readouterr().out)
    assert (summary["mape_action"], summary["drift"]["sales"]["mean_shift_std"]) == (
        "WATCH",
        19,
    )
    expected_reference = {
        "rows": 2,
        "first_date": "2024-01-01",
        "last_date": "2024-02-01",
    }
    assert summary["reference"] == expected_reference

    cli.main([*base_args, "--current", str(tmp_path / "missing.csv")])
    assert json.loads(capsys.readouterr().out).keys() == {"reference", "thresholds"}
