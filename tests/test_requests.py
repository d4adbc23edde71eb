"""Request parsing and validation on made-up payloads."""

from revlens.operators.validation import validate
from revlens.sources.logs import response_body
from revlens.sources.requests import parse_requests

SRD, FEAD = "/application/srd/", "/application/fead/"
CASES = [  # made-up requests: (id, endpoint, payload, reason, review_stored, description_stored)
    (1, SRD, '{"review": "\\t fine "}', None, "fine", None),
    (2, SRD, '{"review": "", "x": 1}', "blank_review", "", None),
    (3, SRD, '{"review": " \\n\\t\\u00a0"}', "blank_review", "", None),
    (4, SRD, '{"review": null}', "missing_review", None, None),
    (5, SRD, '{}', "missing_review", None, None),
    (6, SRD, '{"review": "a\\u0000b"}', "nul_in_review", "a\u0000b", None),
    (7, SRD, '{"review": "cut', "bad_payload", None, None),
    (8, SRD, '[1, 2]', "bad_payload", None, None),
    (9, SRD, '{"review": "ok", "description": "stray"}', None, "ok", None),
    (10, FEAD, '{"review": "ok"}', "missing_description", "ok", None),
    (11, FEAD, '{"review": " ", "description": null}', "blank_review", "", None),
    (12, FEAD, '{"review": "r", "description": " d\\u0000 "}', "nul_in_description", "r", "d\u0000"),
    (13, FEAD, '{"review": "Caf\\u00e9", "description": "Tea & Cake"}', None, "Café", "Tea & Cake"),
]


def test_validation(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "request_id long, endpoint string, payload string")
    got = {r.request_id: r for r in validate(parse_requests(df)).collect()}
    for rid, _, _, reason, rs, ds in CASES:
        r = got[rid]
        assert (r.reject_reason, r.review_stored, r.description_stored) == (reason, rs, ds), rid


def test_response_keeps_nulls(spark):
    df = spark.createDataFrame([(SRD, None, None, "Sarcasm"), (FEAD, " r ", None, None)],
                               "endpoint string, review string, description string, predict_label string")
    got = [r[0] for r in df.select(response_body()).collect()]
    assert got == ['{"review":null,"predict_label":"Sarcasm"}',
                   '{"description":null,"review":" r ","predict_label":null}']
