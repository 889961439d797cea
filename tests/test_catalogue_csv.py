"""Loading a catalogue export, with made-up texts that are hard on a CSV reader."""

from __future__ import annotations

import csv

import pytest

from cadenza.sources.tables import TRACKS_RAW, import_catalogue_csv

NAMES = [
    'plain', ' blanks around ', 'comma, "quoted", end"', 'back\\slash\\', 'two\nlines', 'carriage\r\nreturn', '\ttab\t', "NA", "null", "NaN",
    "Größe 音楽 Музыка 🎵", "#start", "'single'", '"', "\\N", "", None,
]


def test_texts_and_types_come_back(spark, tmp_path):
    rows = []
    for i, name in enumerate(NAMES):
        numbers = [0.1 * i, None, -12.345678901234567, 1e-7, 0.0, 1.0, 0.5, 3.0, 120.0]
        rows.append((i, f"id{i % 3}", name, name, NAMES[-1 - i], i, 2**40 + i, i % 2 == 0, *numbers, i % 12, 1, 4, "genre"))
    for part in range(2):
        with open(tmp_path / f"part{part}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow(["", *TRACKS_RAW.names[1:]])
            out.writerows(["" if v is None else v for v in r] for r in rows[part::2])
    found = import_catalogue_csv(spark, str(tmp_path / "part*.csv"), str(tmp_path / "raw"))
    assert found.schema == TRACKS_RAW
    assert sorted(map(tuple, found.collect())) == [tuple(None if v == "" else v for v in r) for r in rows]


def test_a_record_that_does_not_fit_stops_the_job(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(",".join(["", *TRACKS_RAW.names[1:]]) + "\n" + "not a number" + "," * 20 + "\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        import_catalogue_csv(spark, str(tmp_path / "bad.csv"), str(tmp_path / "raw"))
