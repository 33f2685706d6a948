"""The rule that labels findings for the secret scan."""

from __future__ import annotations

from kerfline.llm.findings import labelled
from kerfline.llm.secrets import candidates


def test_labels_of_assignments(spark):
    # Made up: none of these keys is real.
    key = "AKIA" + "1b" * 10
    cases = [
        (f'token = "{key}"', [1]),
        (f'api_key="{key}"', [1]),
        (f'{{"id":"{key}","password":"{key}"}}', [0, 1]),
        (f"export TOKEN={key} now", [1]),
        (f"password: {key}", [1]),
        (f"checksum={key}", [0]),
        ("paid with 9807915762804490 today", [0]),
        (f"authorization: bearer {key}", [None]),
        (f"token_url={key}", [None]),
        (f"see {key} there", [None]),
    ]
    docs = spark.createDataFrame([(i, text, "s") for i, (text, _) in enumerate(cases)], "doc_id long, text string, source string")
    rows = labelled(candidates(docs)).orderBy("doc_id", "match_no").collect()
    assert [[r.label for r in rows if r.doc_id == i] for i in range(len(cases))] == [labels for _, labels in cases]
