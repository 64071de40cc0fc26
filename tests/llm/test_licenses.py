import random

import pytest

from loanbook.llm.batches import TextBuffer
from loanbook.llm.license_templates import LICENSE_TEMPLATES, MENTION, Template
from loanbook.llm.licenses import LicenseScanner, scan_licenses
from loanbook.llm.templates import Automaton
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_rows,
    documents,
    collect_records,
)

GRANT = """Use it <<beginOptional>>very <<beginOptional>>very<<endOptional>><<endOptional>> freely,
    says <<var;name="holder";original="me";match=".{1,2}">>
    to <<var;name="whom";match="you|us all">>."""

BSD_3_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
 * Neither the name of the copyright holder nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "length"),
    [
        ("use it freely says me to you", 7),
        ("use it very very freely says the owner to us all indeed", 11),
        ("use it freely says to to you", 7),
        ("use it very very very freely says me to you", 0),
        ("use it freely says to you", 0),
        ("use it freely says one two three to you", 0),
        ("use it freely says me to us", 0),
        ("use it rarely says me to you", 0),
    ],
)
def test_only_optional_and_replaceable_regions_may_vary(text, length):
    assert Automaton(GRANT).longest_match(text.encode().split()) == length


@pytest.mark.parametrize(
    "markup",
    ["a b <<beginOptional>>", "a b <<endOptional>>", "a", 'a <<var;match=".{0,2}">> b'],
)
def test_rejects_invalid_template(markup):
    with pytest.raises(ValueError):
        LicenseScanner([Template("faulty", MENTION, markup)])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Released under the terms of the GNU Lesser General Public Licence v2.1",
            {"lgpl-2.1"},
        ),
        (
            "Available under a Creative Commons Attribution-ShareAlike 4.0 licence",
            {"cc-by-sa"},
        ),
        ("(c) 2020. ALL RIGHTS\nRESERVED", {"all-rights-reserved"}),
        (BSD_3_CLAUSE, {"bsd-3-clause"}),
        (BSD_3_CLAUSE.replace("must retain", "need not retain"), set()),
        ("She works at MIT and has a driving license.", set()),
    ],
)
def test_labels_common_license_notices_and_texts(text, labels):
    (matches,) = LicenseScanner(LICENSE_TEMPLATES).scan(TextBuffer([text.encode()]))[
        "matches"
    ]
    assert {label for label, *_ in matches} == labels


def test_mentions_match_brute_force_on_random_and_edge_case_rows(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2"}
    phrases["cc-by-nc"] = "cc by nc"
    fragments = [
        "Under the",
        "MIT",
        "license",
        "APACHE License,",
        "version 2.0",
        "cc_by",
        "NC",
        "nçc",
    ]
    rng = random.Random(1)
    rows = [
        *edge_case_rows(),
        *((n, " ".join(rng.choices(fragments, k=300))) for n in range(30)),
    ]
    actual = collect_records(scan_licenses(documents(spark, rows, "licenses")))
    assert len(actual) == len(rows)
    for row in actual:
        words = alphanumeric_words(row["text"])
        expected = {
            (label, start)
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        mentions = [
            match for match in row["license_matches"] if match["kind"] == MENTION
        ]
        assert sorted((match["label"], match["start"]) for match in mentions) == sorted(
            expected
        )
        assert row["n_words"] == len(words)
        assert row["licenses"] == sorted({label for label, _ in expected})
        assert (
            (0 < row["license_share"] <= 1) if expected else row["license_share"] == 0
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(scan_licenses(documents(spark, []))) == []
