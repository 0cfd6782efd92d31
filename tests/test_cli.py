"""The command-line report job on small CSV files."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from contrail.__main__ import main


def test_csv_reports_from_the_command_line(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    legs = os.path.join(folder, "flights.csv")
    people = os.path.join(folder, "passengers.csv")
    with open(legs, "w") as fh:
        fh.write("passengerId,flightId,from,to,date\n")
        fh.write("1,101,A,B,2024-01-01\n1,102,B,C,2024-01-05\n1,103,C,UK,2024-01-10\n")
        fh.write("2,101,A,B,2024-01-01\n2,105,B,F,2024-02-05\n3,101,A,B,2024-01-01\n")
        fh.write("3,102,B,C,2024-01-05\n3,103,C,UK,2024-01-10\n3,104,UK,J,2024-03-01\n")
    with open(people, "w") as fh:
        fh.write("passengerId,firstName,lastName\n1,John,Doe\n2,Jane,Smith\n3,Bob,Johnson\n")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["reports", "--csv", "--legs", legs, "--passengers", people,
              "--out", os.path.join(folder, "out"), "--top-n", "2"])
    lines = dict(line.split("\t") for line in out.getvalue().splitlines())
    assert lines == {
        "output_aggByMonth": "3",
        "output_topFlyers": "2",
        "output_longestRoute": "3",
        "output_passengerSharedFlight": "1",
    }
