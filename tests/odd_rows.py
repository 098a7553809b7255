"""Edge-case rows for every table. All data, including the malformed files and responses, is synthetic."""

import json
from datetime import datetime
from math import inf, nan

ID = 10**12
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 12, 31, 23, 59, 59)
TAXON_ID = 555


def header(accession, taxon_id=TAXON_ID, name="cold shock protein", version=1):
    """Build a complete FASTA header for a synthetic protein."""
    return f">zz|{accession}|{accession}_TEST {name} OS=Testus fictus OX={taxon_id} GN=tst PE=1 SV={version}"


def page(results, next_link=None):
    """Build one page of a paginated JSON response."""
    return json.dumps(
        {"results": results} | ({"links": {"next": next_link}} if next_link else {})
    )


def make_census_row(id_offset, origin, age=30, workclass=" Company", income=" >50K"):
    """Build a census row with edge-case values."""
    return (
        ID + id_offset,
        origin,
        age,
        workclass,
        2**40,
        "",
        9,
        " ?",
        None,
        "É",
        "é",
        "  ",
        0,
        0,
        40,
        " Zed",
        income,
    )


_CENSUS_LINE = "30, Company, 1, A, 9, B, C, D, E, F, 0, 0, 40, G, >50K."
_SUMMARY_HEADER = b"Model,Train Acc,Val Acc,Test Acc,Train RMSE,Val RMSE,Test RMSE\n"
_LANDED_FILES = {
    "odd/a.dat": b"1 2\r\n\t+3.5e1\t -4 # note\n# only\n \t\n1\n1 2 3\nnan 1\n1e999 0\n1d 2\n0x1p3 2\n5 6#7\n7 8\r",
    "odd/empty.dat": b"",
    "odd/census.txt": "\n".join(
        [
            _CENSUS_LINE,
            "",
            _CENSUS_LINE + ",",
            _CENSUS_LINE.replace("30", "2147483648"),
            _CENSUS_LINE.replace(" 1,", " +2147483648 ,"),
            _CENSUS_LINE.replace("30", "3.0"),
            _CENSUS_LINE.replace("30", "\t30"),
            _CENSUS_LINE.replace("30", "٣"),
            _CENSUS_LINE.replace("Company", '"a  b" \t'),
            "," * 14,
            " , " * 14,
        ]
    ).encode(),
    "odd/ratings.tsv": b"1\t2\t+5\t-9\n1\t2\t6\t9\n1\t2\t 3\t9\n1\t2\t3\n\n1\t2\t3\t9223372036854775808\n-7\t-7\t01\t9",
    "odd/a_viewers.psv": b"3|20|F|first|00001\n3||||\n900000|+7| M |new|007\n4|x|F|bad|1\n|1|F|bad|1\n5|1|F|1\n",
    "odd/B_viewers.psv": b"3|99|M|earlier path|1\n6|2147483648|F|too old|1\n",
    "odd/movies.psv": "\n".join(
        [
            '7|"Caf\xe9\\ \x85|||' + "|1" * 19,
            "8|short|||" + "|0" * 18,
            "9|two|||" + "|0" * 18 + "|2",
            "x|no id|||" + "|0" * 19,
            "+10||||" + "|0" * 19,
        ]
    ).encode("latin-1"),
    "_sweep.csv": b" 1e1 , 0.5,0.25 \n1.5,1,1\n0,1,1\n1e15,1,1\n1e16,1,1\n\n2,nan,1\n2,1\n",
    "odd/organisms.csv": (
        b'\r\n \t\nhabitat,"species",extra,Topt_ave,taxonomy_id,species\r\n'
        b'"two\r\n\r\nlines, ""quoted""", a\xff\xfeb ,, 1e1 , +7 ,second\r\n\n'
        b'5" pipe,"x"y,,,,\n"",,, , ,\nshort,row\na,b,c,warm,1,d\na,b,c,1,1.5,d\n"never closed,1,2,3,4,5'
    ),
    "odd/no_header_organisms.csv": b"species,taxonomy_id,habitat,topt_ave\na,1,b,2\n",
    "odd/empty_organisms.csv": b"",
    "odd/named_clusters.csv": b'label,y,x,x\n"a,b", 1 ,2,9\nB,3,4,9\nB,3,4,9\n,1,1,1\n-1,0,0,0\n -1,5,5,5\nB,inf,1,1\n',
    "odd/narrow_clusters.csv": b"x,y\n1,2\n",
    "odd/SvM_logreg/a_best_test_accuracies.csv": (
        b'Test Accuracy,Experiment,Best Hyperparameter\n 2 ,,""\n,a,b\n-1,\xc3\xa9,b'
    ),
    "odd/b_best_test_accuracies.csv": b"Experiment,Test Accuracy\na,1\n",
    "odd/results_summary_SVD.csv": _SUMMARY_HEADER
    + b"tied,1,1,0.9,1,1,0.1\n,1,1, 0.2 ,1,1,0.05\nlong,1,1,1,1,1,1,1\n",
    "odd/results_summary_noSVD.csv": _SUMMARY_HEADER
    + b"\nbad,1,1,x,1,1,0\ntied,1,1,0.9,1,1,0.1\ntied,1,1,0.9,1,1,0.1\n",
    "results_summary_SVD.csv": _SUMMARY_HEADER + b"alone,1,1,1,1,1,1",
    "odd/my_results_summary_SVD.csv": _SUMMARY_HEADER + b"other name,1,1,1,1,1,0\n",
}

_PROTEIN = {
    "primaryAccession": "J1",
    "genes": [
        {"geneName": {"value": ""}},
        {},
        {"geneName": {"value": "é\n"}},
        None,
        {"geneName": {"value": "b"}},
    ],
    "organism": {"taxonId": TAXON_ID},
}
_PADDED_FASTA_RECORD = f" \t{header('T1')} more \x0b\r\n AC \r\n\r\nG T\x0c\n"
_RESPONSE_BODIES = [
    (
        "fasta",
        1,
        f"note\r\n{_PADDED_FASTA_RECORD}>\n>> x>y\nAA\n{header('T1', version=2)}",
    ),
    (
        "fasta",
        1,
        f"{header('T2', '0555')}\nA>C\n{header('T3', name='a OS=b OX=1 c')}\n{header('É')}\n{header('t1')}",
    ),
    (
        "fasta",
        1,
        header("T4", name="line and\rbreak").replace(" OX", "\t\x0bOX")
        + "\n"
        + "M" * 30_000,
    ),
    ("fasta", 1, header("T5").replace(" GN=tst", "")),
    ("fasta", 1, ""),
    ("fasta", 1, None),
    ("xml", 1, header("T6")),
    ("json", 1, page([_PROTEIN, {}], "second")),
    ("json", 2, page([_PROTEIN])[:-5]),
    ("json", 2, '{"results": [], "links": {"next": null}}'),
    ("json", 3, page([_PROTEIN]) + " trailing"),
    ("json", 3, page([_PROTEIN]) + "}"),
    ("json", 4, "[" + page([_PROTEIN]) + "]"),
    ("json", 5, "{'results': [{}]}"),
    ("json", 6, '{"results": {"primaryAccession": "J2"}}'),
    ("json", 2, '{"results": null, "links": {"next": "more"}}'),
    ("json", 0, page([])),
]
_RESPONSES = [
    (ID + i, ID, TAXON_ID, fmt, page_number, LATE, body)
    for i, (fmt, page_number, body) in enumerate(_RESPONSE_BODIES)
]

_VECTOR = [0.5] * 64
_SCORES = [
    (ID, ID, "train", 1, [7.0, 7.0, 0.0, 0.0, 0.0], EARLY),
    (ID + 1, ID, "test", 5, [4000.0, -4000.0, 0.0, 0.0, 0.0], LATE),
    (ID + 2, ID, None, 3, [-0.0, 0.0, 0.0, 0.0, 0.0], LATE),
    (ID + 3, ID, "Train", 3, [0.0, 0.0, 1.0, 0.0, 0.0], LATE),
    (ID + 4, ID + 1, "val", 3, [0.0, None, 1.0, 0.0, 0.0], LATE),
    (ID + 5, ID + 1, "val", 3, [0.0, -inf, 1.0, 0.0, 0.0], LATE),
    (ID + 6, ID + 1, "val", None, [0.0] * 5, LATE),
    (ID + 7, ID + 1, "val", 3, [0.0] * 6, LATE),
]
# One run has widely spaced epoch numbers, one never improves, and one logs its best epoch again with worse metrics.
_TRAINING_CURVES = {
    ID: [
        ((i - 30) * 40_000, float(abs(i - 25) // 2), 1 / (1 + abs(i - 9)))
        for i in range(70)
    ],
    ID + 1: [(epoch, nan if epoch % 2 else None, 0.0) for epoch in range(1, 56)],
    ID + 2: [(1, 2.0, 0.5), (2, 1.0, 0.9), (3, -inf, inf), (2, 3.0, 0.1)],
}
_EPOCH_ROWS = [
    (run_id, *values) for run_id, curve in _TRAINING_CURVES.items() for values in curve
]

TABLES = {
    "points": [
        (ID, ID, None, 1.0),
        (ID + 1, ID, nan, -inf),
        (ID + 2, ID + 1, -0.0, 0.0),
        (ID + 3, ID + 1, 0.0, 0.0),
        (ID + 4, ID + 1, 9.0, -12.0),
        (ID + 5, ID + 2, -15.0, 0.0),
    ],
    "census": [
        make_census_row(0, "train"),
        make_census_row(1, "test", workclass="only in test ", income=">50K. "),
        make_census_row(2, "other", age=1000),
        make_census_row(3, "train", age=None),
        make_census_row(4, "train", age=0, workclass=None, income=">50k"),
    ],
    "ratings": [
        (ID, "train", ID, ID, 5, 0),
        (ID + 1, "train", -3, ID + 1, 1, 0),
        (ID + 2, "test", ID + 1, ID + 2, 3, 2**40),
        (ID + 3, "other", ID + 2, 1, 3, 1),
        (ID + 4, "train", None, None, None, None),
    ],
    "viewers": [(ID, None, "", " É", "007"), (ID + 1, 200, "only in test", None, None)],
    "movies": [
        (ID, ' "a",\\\r\nb\rc\\" ', "", "#x", "\\", [2, None, 1] + [0] * 15 + [1, 1]),
        (ID + 1, "x" * 100_000 + "é", "\r", "a\0b", '"', None),
        (ID + 2, " ", "null", None, '""', []),
    ],
    "genres": [],
    "organisms": [
        (ID, TAXON_ID, None, None, -inf),
        (ID + 1, TAXON_ID, None, None, 20.0),
        (ID + 2, TAXON_ID, None, None, 40.0),
        (ID + 3, None, None, None, 10.0),
        (ID + 4, TAXON_ID, None, None, nan),
        (ID + 5, TAXON_ID + 1, None, None, 30.0),
    ],
    "protein_responses": _RESPONSES + _RESPONSES[::2],
    "protein_embeddings": [
        (
            ID,
            "T1",
            TAXON_ID,
            "low",
            [("6", _VECTOR), ("x.y", [1.0, None, nan, inf]), ("X.y", [2.0])],
        ),
        (ID + 1, "T2", None, "LOW", [("6", _VECTOR)]),
        (ID + 2, "T3", TAXON_ID, "med", [("6", [*_VECTOR[1:], inf])]),
        (ID + 3, "", TAXON_ID, "med", [("6", [*_VECTOR, 1.0])]),
        (ID + 4, None, TAXON_ID, "med", [("6", None), ("5", [])]),
        (ID + 5, "T4", TAXON_ID, "low", []),
    ],
    "model_scores": _SCORES + _SCORES[:2],
    "epoch_logs": [
        (ID + i, run_id, ID, "width", nan, epoch, None, loss, None, accuracy, EARLY)
        for i, (run_id, epoch, loss, accuracy) in enumerate(_EPOCH_ROWS)
    ],
    "landed_files": [(path, LATE, content) for path, content in _LANDED_FILES.items()],
}
