"""Licence scans against a word-by-word search, and notices with changed words."""

from __future__ import annotations

import re

import pytest

from linegate.llm.license_scan import TEMPLATES, Template, scan_licenses

TEXTS = [
    None,
    "",
    " .,- ",
    "license",
    "MIT License",
    "mit",
    "Released under the MIT\nLicense. MIT-license! mit license",
    "CC BY-NC 4.0, cc by cc by by cc",
    "This is licensed under the GNU General Public License, version 3; see the Apache License.",
    "gnu general public gnu general public license license",
    "été MIT License Ünï CC BY",
    "admit license",
    "cc by " * 3_000,
]


def expected(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for template in TEMPLATES:
        phrase = template.text.split()
        if template.phrase:
            starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            places += starts
            labels |= {template.label} if starts else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_are_found_where_their_words_stand(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "MIT License", "x"), (4, "MIT License", "x")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert len(found) == len(rows)
    got = sorted((str(r["doc_id"]), *r[1:6]) for r in found)
    assert got == sorted(((str(i), *expected(text)) for i, text, _ in rows), key=str)
    assert all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
         "and associated documentation files (the 'Software'), to deal in the Software without restriction", "mit"),
        # two words more, one less
        ("Permission is hereby now granted, free of any charge, to any person obtaining a copy of software "
         "and associated documentation files (the 'Software'), to deal in the Software without restriction", "mit"),
        ("the terms of the contract are subject to the notice of the owner and to the law", ""),
        ("Redistribution and use in source and binary forms", ""),
    ],
)
def test_notices_may_differ_in_a_few_words(spark, text, labels):
    docs = spark.createDataFrame([(1, f"some words before {text} and some after")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row["labels"], row["base_labels"], row["n_base"]) == (labels, "", 0)


def test_empty_table_and_bad_template(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0
    with pytest.raises(ValueError, match="2 to 64 words"):
        scan_licenses(docs, [Template("x", "word")])
