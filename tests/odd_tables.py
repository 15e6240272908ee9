"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.support import (
    HEADER,
    INF,
    NAN,
    add_rows,
    features,
    make_line,
    make_model_rows,
    make_timestamp,
    number_lines,
    make_stump,
)

ALCOHOL, ACIDITY = 10, 0
ROOT_ONLY_TREE = [(0, -1, -1, -1, 0.0, [0.0] * 4 + [2.0, 1.0], 3, 0.4, -1.0)]

# Models 3 and 8 share the latest timestamp, so the higher ID (8) is current. It predicts 5 for
# alcohol <= 10%; otherwise it predicts 6 (winning a tie with 7) unless acidity exceeds 8.
MODELS = [
    make_model_rows(9, make_timestamp(2), ROOT_ONLY_TREE),
    make_model_rows(
        8,
        make_timestamp(5),
        make_stump(ALCOHOL, 10.0, {5: 3}, {6: 1, 7: 1}),
        make_stump(ACIDITY, 8.0, {5: 1, 6: 1, 7: 1}, {5: 1, 7: 2}),
    ),
    make_model_rows(3, make_timestamp(5), make_stump(ALCOHOL, 11.5, {5: 1}, {7: 1})),
]

INVALID_LINES = [
    make_line() + ";",
    make_line().replace(";", ","),
    make_line(acidity="1d", alcohol="x"),
    make_line(acidity="", alcohol="3,4"),
    make_line(alcohol="1e999"),
    make_line(alcohol="1.2.3"),
    make_line(alcohol="\u0663"),
    make_line(alcohol='1"0'),
    make_line(alcohol="nAn"),
    make_line(quality=5.5),
    make_line(quality=-1),
    make_line(quality="1e12"),
    make_line(quality="") + "\r",
    HEADER,
    "\u00a0",
    '""',
    "9" * 30_000,
]
VALID_LINES = [
    make_line(5),
    make_line(5),
    make_line("5.0", 10.0) + "\r",
    make_line('"6"', ' "+1.2E1"\t'),
    make_line(7, 11, 9),
    make_line(93, "12."),
]

UPLOADS = [
    (1, make_timestamp(1, 23.5), "early.csv"),
    (2, make_timestamp(2), "same.csv"),
    (3, make_timestamp(5), "same.csv"),
    (4, make_timestamp(5), "same.csv"),
    (5, make_timestamp(3), "spoiled.csv"),
    (6, make_timestamp(6), "spoiled.csv"),
    (7, make_timestamp(3), "emptied.csv"),
    (8, make_timestamp(6, 0.2), "emptied.csv"),
    (9, make_timestamp(6), None),
    (10, make_timestamp(6), ""),
    (11, make_timestamp(7), "upper.CSV"),
    (12, make_timestamp(7), "space.csv "),
    (13, make_timestamp(8), "no lines.csv"),
    (14, make_timestamp(8), ".csv"),
    (15, make_timestamp(9), "cuv\u00e9e.csv"),
    (-16, make_timestamp(9), "cuve\u0301e.csv"),
]
VALID_UPLOAD_IDS = (1, 2, 4, 5, 7, 9, 11, 12, 404)
UPLOAD_LINES = [
    *(
        row
        for upload_id in VALID_UPLOAD_IDS
        for row in number_lines(upload_id, HEADER, *VALID_LINES)
    ),
    *number_lines(3, "a,b", make_line(6)),
    *number_lines(6, "\ufeff" + HEADER, *INVALID_LINES, " \t\r", *VALID_LINES),
    *number_lines(8, HEADER, "", "\r"),
    *number_lines(14, make_line(), "1;1;1;1;1;1;1;1;1;1234567890123456789;+12;6"),
    *number_lines(-16, "", make_line(6)),
    *(
        (15, line_no, make_line(5, 8 + line_no % 5))
        for line_no in (2, 63, 64, 65, 127, 2**40 + 63)
    ),
]
REDELIVERED = UPLOAD_LINES[::3]

LABELED_SAMPLES = [
    [*features(9.0), 5],
    [*features(9.0), 5],
    [*features(10.0), 6],
    [*features(12.0), 6],
    [*features(12.0, 9.0), 9],
    [*features(None), 3],
    [*features(NAN, INF), 6],
    [*features(NAN, INF), 5],
    [*features(-INF), None],
    [*features(1e-7), None],
    [*features(11.0), -1],
    [*features(1.1e21), 999],
]
MEASUREMENTS = [
    (1, make_timestamp(3), *features(12.0)),
    (2, None, *features(12.0)),
    (3, make_timestamp(2), *features(12.0, 9.0)),
    (4, make_timestamp(9), *features(NAN)),
    (5, None, *features(12.0)),
    (1, make_timestamp(2), *features(9.0)),
    (2, make_timestamp(1), *features(12.0, 9.0)),
    (3, make_timestamp(2), *features(9.0)),
    (6, make_timestamp(1), *features(None, INF)),
    (1, make_timestamp(3), *features(12.0)),
    (4, make_timestamp(1), *features(9.0)),
    (5, None, *features(9.0)),
]
STORED_FILES = [
    *number_lines("a/good one.csv", HEADER, *VALID_LINES, ""),
    *number_lines("a/faulty.csv", HEADER, make_line(), "", *INVALID_LINES),
    *number_lines("b/header only.csv", HEADER),
    *number_lines("b/notes.txt", HEADER, make_line(), "junk"),
    *number_lines("b/upper.CSV", HEADER, make_line()),
    *number_lines("_hidden/a+b:c%20[1]*\u00e9.csv", make_line(), make_line(6)),
    ("c/.csv", 4, make_line(6, 11)),
]

UNLABELED_FILES = [
    *((key, line_no, text.rpartition(";")[0]) for key, line_no, text in STORED_FILES),
    *number_lines(
        ' a;"b\\"\n.csv', HEADER, make_line(), make_line().rpartition(";")[0] + "\r"
    ),
]

TABLES = {
    "forest_models": [model for model, _ in MODELS],
    "forest_nodes": [node for _, nodes in MODELS for node in nodes],
    "uploads": UPLOADS,
    "upload_lines": UPLOAD_LINES + REDELIVERED,
    "training_lines": number_lines("t.csv", HEADER, *VALID_LINES, *INVALID_LINES),
    "validation_lines": STORED_FILES,
    "test_lines": STORED_FILES,
    "ungraded_lines": UNLABELED_FILES,
    "training_samples": [(7 * n, *row) for n, row in enumerate(LABELED_SAMPLES)],
    "validation_samples": [(-n, *row) for n, row in enumerate(LABELED_SAMPLES * 2)],
    "archive_samples": LABELED_SAMPLES + LABELED_SAMPLES[4:8],
    "ungraded_samples": MEASUREMENTS,
    "lineitem": [(quantity, NAN, 0.1, None) for quantity in (1.0, 2.0, 3.0)]
    + [(10, INF, 0.1, 2)],
}


def write_tables(data_dir: Path, **overrides: list) -> str:
    """Write all tables to `data_dir`, replacing the rows of any table named in `overrides`."""
    for name, rows in (TABLES | overrides).items():
        add_rows(data_dir, name, rows)
    return str(data_dir)
