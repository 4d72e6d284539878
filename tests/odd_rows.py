"""Edge-case test data. All rows, including the malformed ones, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from itertools import product

from starsift.sources.tables import REVIEW_COLUMNS
from tests.support import HEADER, make_file_lines, review, tsv_line

_BODIES = [
    None,
    "",
    " ",
    "\t\n",
    "N/A",
    "the and not",
    " Not  GOOD! ",
    "a\u00a0b\u2003c\u0085d",
    "x\x0by\x0cz\r\nend\r",
    "😀 ÉTÉ ß \uffff",
    "very very very very",
    "back\\slash 'single' \"double\" ${env:HOME}",
    "Meh extra",
    "y" * 1999,
    "y" * 2000,
    "long and sturdy " * 5000,
]
_VOTES = [
    (1, 4),
    (3, None),
    (5, 2),
    (None, 2),
    (-3, 4),
    (-1, -1),
    (2**31 - 1, 2**31 - 1),
]

REVIEWS = [
    dict.fromkeys(REVIEW_COLUMNS),
    *(
        review(f"B{i}", stars, body)
        for i, (stars, body) in enumerate(product((1, 5), _BODIES))
    ),
    *(review(f"S{stars}", stars) for stars in (None, -1, 0, 3, 6, 2**31 - 1)),
    *(review(f"V{h}{t}", helpful_votes=h, total_votes=t) for h, t in _VOTES),
    *(
        review(f"F{flag}", verified_purchase=flag)
        for flag in (None, "", "y", "Y ", "N")
    ),
    *[
        review(
            None,
            2,
            "broken lid",
            product_category=None,
            product_id=None,
            review_date=None,
        )
    ]
    * 3,
    *[review("", 4, "good lid", product_category="")] * 2,
    *[review("EDITED", 1, "flimsy flimsy strap")] * 250,
    review("OLD", review_date=date(1500, 3, 1)),
]

_LINES = [
    tsv_line(review("EDITED", 4, "first edit")),
    tsv_line(review("EDITED", None, None)),
    tsv_line(review(None, 4, "no id")),
    "",
    " ",
    "\t" * 14,
    "\t" * 15,
    HEADER,
    *(
        tsv_line(review(f"N{n}", n))
        for n in ("+5", "-0", "007", "5.0", " 5", "٥", 2**31, -(2**31))
    ),
    *(
        tsv_line(review(f"D{day}", review_date=day))
        for day in (
            "2024-02-29",
            "2023-02-29",
            "2020-1-5",
            "2020-01-05 ",
            "2020",
            "0000-01-01",
        )
    ),
    *(
        tsv_line(review(f"Q{i}", body=body))
        for i, body in enumerate(
            ['""', '"a""b"', '"a" ', '"a""b"c"d', '5" wide', '"a\tb"', "null"]
        )
    ),
    *tsv_line(review("MULTI", body='"one\n\n""two""\n"')).split("\n"),
    tsv_line(review("SWALLOWS", body='"stray')),
    tsv_line(review("SWALLOWED")),
    tsv_line(review("CLOSES", body='stray"')),
    tsv_line(review("NEVER_CLOSED", body='"open')),
    tsv_line(review("LOST")),
]
REVIEW_LINES = [
    *make_file_lines(901, _LINES),
    *make_file_lines(902, []),
    *make_file_lines(
        -7, [tsv_line(review("EDITED", 3))], header=tsv_line(review("IN_HEADER"))
    ),
    *make_file_lines(2**40, [tsv_line(review("AFTER_BLANK_HEADER"))] * 2, header=""),
]

INBOX_FILES = [
    {
        "entry_id": -1,
        "file_path": "a+b 100% [1].tsv",
        "modified_at": datetime(2025, 4, 9),
    }
]
INBOX_LINES = [
    {"entry_id": -1, "line_no": line_no, "raw_text": text + "\r" * (line_no % 3)}
    for line_no, text in enumerate(_LINES, start=1)
]

# This timestamp falls in the daylight saving time (DST) gap in America/New_York.
_RECEIVED_AT = datetime(2025, 3, 9, 2, 30)
SCORING_REQUESTS = [
    {
        "request_id": 9000 + i,
        "submitted_at": submitted_at,
        "received_at": _RECEIVED_AT,
        "review_text": text,
    }
    for i, (submitted_at, text) in enumerate(
        product(
            (
                None,
                _RECEIVED_AT - timedelta(seconds=600),
                _RECEIVED_AT - timedelta(seconds=600.000001),
            ),
            (None, "", " ", "Great  LID\u00a0😀", "great  lid\u00a0😀"),
        )
    )
] * 3

_PROBABILITIES = [
    *(f"[{1 - p},{p}]" for p in (0, 1, 0.5, 0.07, 0.29, 0.75, 0.9, 1e-300)),
    *(
        None,
        "",
        "[0.1,0.9",
        "[0.1]",
        "[0.1,0.2,0.7]",
        "[-0.1,1.1]",
        "[NaN,0.5]",
        "[0.25, 0.75]",
    ),
]
_OUTCOMES = [
    (0, 0),
    (0, 1),
    (1, 0),
    (1, 1),
    (2, 0.5),
    (None, 1),
    (1, math.nan),
    (math.inf, -1),
]
_MODELS = [
    "logistic_regression",
    "random_forest",
    "naive_bayes",
    "rating_prediction",
    "other",
]
_SENTIMENTS = ["positive", "negative", "Positive", "negative ", "", None, "neutral"]
SAVED_PREDICTIONS = [
    {
        "prediction_id": 900_000 + i,
        "run_id": 9001,
        "model_name": model,
        "review_id": f"R{i % 37}" if i % 11 else None,
        "review_body": _BODIES[i % 13],
        "sentiment": _SENTIMENTS[i % 7],
        "label": label,
        "prediction": prediction,
        "probability": probability,
    }
    for i, (model, probability, (label, prediction)) in enumerate(
        product(_MODELS, _PROBABILITIES, _OUTCOMES)
    )
] + [
    {
        "prediction_id": -1 - i,
        "run_id": run_id,
        "model_name": model,
        "label": label,
        "prediction": 1,
        "probability": "[1,0]",
    }
    for i, (model, (run_id, label)) in enumerate(
        product(_MODELS, [(9100, 1), (9101, None)] * 3)
    )
]

_TIED_METRICS = {"auc": 0.90625, "accuracy": 1, "f1": 0.5}
_MANIFESTS = [
    json.dumps(
        {
            "mode": "CLUSTER mode",
            "master_url": None,
            "unknown": {"nested": [1, "}"]},
            "training_date": "2024-02-30 10:00:00",
            "total_samples": 2**40,
            "sample_fraction": 1,
            "models": {
                "logistic_regression": _TIED_METRICS,
                "random_forest": {**_TIED_METRICS, "f1": None, "path": "forest"},
                "naive_bayes": {"labels": ["poSITIVE one", "é"], "accuracy": 0.1},
                "rating_prediction": {"rmse": 12345.678951, "r2": -0.00001},
                "other": {"labels": ["low", "high"], "auc": 0.99},
                "NO__metrics": {},
            },
        }
    ),
    "{}",
    ' \n{"models": null}\n',
    '{"models": {"logistic_regression": {"auc": 0.5}}}',
    '{"models": {"logistic_regression": {"auc": 0.5}}',
    '{"models": {"logistic_regression": {"auc": 0.5}}} and more',
    '{"mode": "a"}{"mode": "b"}',
    '[{"mode": "local"}]',
    "{'mode': 'local'}",
    *("", " ", "null", "7", '"text"'),
]
RUN_MANIFESTS = [
    {"run_id": 9001 + i, "manifest_json": text} for i, text in enumerate(_MANIFESTS)
]

_CONFUSION_CSV = "0.0,0.0,99\n0.0,1.0,3\n0,1,4\n2.0,0.0,5\n0.5,0.0,1\n1.0,1.0,n/a\n1.0,1.0\n1,1,2,3\n,1,2\n"
_IMPORTANCE_CSV = (
    "skipped,9\nb,0.5\na,0.5\nB,5e-1\na,0.1\n,0.9\nc,\nd,NaN\ne,1e999\nf,0.1,2\ng,-0.25\n"
    "tfidf_hash_0750,0.2\ntfidf_hash_750,0.3\ntfidf_hash_12345,0.2\ntfidf_hash_3372,0\n"
)
RUN_REPORTS = [
    {"run_id": run_id, "file_name": name, "csv_text": text}
    for run_id, name, text in [
        (9001, "confusion_matrix.csv", _CONFUSION_CSV),
        (9001, "confusion_matrix_nb.csv", _CONFUSION_CSV),
        (9001, "rf_feature_importance.csv", _IMPORTANCE_CSV),
        (9005, "confusion_matrix_nb.csv", "label,prediction,count\n"),
        (9200, "confusion_matrix_rf.csv", ""),
        (9200, "rf_feature_importance.csv", "feature,importance\n"),
        (9201, "Confusion_Matrix.csv", _CONFUSION_CSV),
    ]
]

EDGE_CASE_ROWS = {
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "saved_predictions": SAVED_PREDICTIONS,
    "run_manifests": RUN_MANIFESTS,
    "run_reports": RUN_REPORTS,
    "inbox_files": INBOX_FILES,
    "inbox_lines": INBOX_LINES,
    "stop_words": [{"word": "MEH"}],
}
