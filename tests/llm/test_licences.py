import math
import random
import textwrap
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, replace_words, generate_text
from tonewatch.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from tonewatch.llm.licences import UNRECOGNISED, LicenceScanner

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache Licence, version 2"


def scan(files, **scanner_kwargs):
    rows = ((doc_id, *file) for doc_id, file in enumerate(files))
    return (
        LicenceScanner(**scanner_kwargs)
        .scan(documents(rows, FILE_SCHEMA))
        .orderBy("doc_id")
    )


def test_similarity_matches_tf_idf_cosine_reference():
    rng = random.Random(0)
    words = generate_text("vocabulary", 25).split()
    templates = [(f"L{n}", " ".join(rng.choices(words, k=15))) for n in range(5)]
    texts = [
        replace_words(
            rng.choice(templates)[1], *rng.sample(range(15), rng.randint(0, 5))
        )
        for _ in range(40)
    ]
    texts = ["".join(filter(lambda char: not char.isdigit(), text)) for text in texts]

    def vectorize(text):
        doc_freq = Counter(
            word for _, template in templates for word in set(template.split())
        )
        weights = {
            word: math.sqrt(count) * (1 + math.log(6 / (1 + doc_freq[word])))
            for word, count in Counter(text.split()).items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    def find_best_match(text):
        similarity, licence = max(
            (
                sum(
                    weight * vectorize(template)[word]
                    for word, weight in vectorize(text).items()
                ),
                licence,
            )
            for licence, template in templates
        )
        return (
            (licence, pytest.approx(similarity, abs=1e-6))
            if similarity >= 0.7
            else (None, None)
        )

    result_df = scan(
        [(f"{n}.txt", text) for n, text in enumerate(texts)], templates=templates
    )
    expected = list(map(find_best_match, texts))
    assert 0 < expected.count((None, None)) < 30
    assert collect_rows(result_df.select("licence", "similarity")) == expected


def test_detects_licences_in_headers_and_licence_files():
    def make_header(licence_text):
        lines = [
            "Copyright 2020 Nobody",
            "All rights reserved.",
            "",
            *textwrap.wrap(licence_text, 60),
        ]
        return "".join(f" * {line}\n" for line in lines) + f" */\n{generate_text(1)}"

    bsd_text = dict(standard_templates())["BSD-3-Clause"]
    cases = [
        ("code.c", make_header(licence_text), licence)
        for licence, licence_text in standard_templates()
    ]
    cases += [
        (
            "a/LICENSE",
            bsd_text.replace(": ", ":\n\n* ").replace(". ", ".\n\n* "),
            "BSD-3-Clause",
        ),
        (
            "b/COPYING",
            "GNU GENERAL PUBLIC LICENSE\r\nVersion 3, 29 June 2007\r\n\r\nx",
            "GPL-3.0",
        ),
        (
            "c/LICENSE.txt",
            "Apache License\nVersion 2.0, January 2004\n\nTerms",
            "Apache-2.0",
        ),
        (
            "d/LICENSE",
            "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
            "LGPL-2.1",
        ),
        ("long.txt", f"{generate_text(2, 30_000)}\n{MIT}", "MIT"),
        (
            "closed.txt",
            f"{generate_text(3)}\nAll rights reserved.\n{generate_text(4)}",
            ALL_RIGHTS_RESERVED,
        ),
        (
            "prose.txt",
            "She lost her driving license under the sofa.\nThe work is the work.",
            None,
        ),
        ("words.txt", "This is the.\nOf the.\nLicense\nVersion 3", None),
    ]
    result_df = scan([(path, text) for path, text, _ in cases])
    assert [row.licence for row in result_df.collect()] == [
        licence for _, _, licence in cases
    ]


def test_matches_full_multi_paragraph_grant_in_any_file():
    disclaimer = (
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY'
        " EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    )
    cases = []
    for licence in ("BSD-2-Clause", "BSD-3-Clause"):
        grant = dict(standard_templates())[licence]
        for separator in ("\n *\n * ", "\n\n", "\r\n#\r\n# ", "\n\n\n\n"):
            header = grant.replace(": ", f":{separator}1) ").replace(
                ". ", f".{separator}2) "
            )
            source = separator.join(
                ["Copyright 2020 Nobody", header, disclaimer, "int x;"]
            )
            cases += [(header, licence), (source, licence)]
    result_rows = scan([("code.c", text) for text, _ in cases]).collect()
    assert [row.licence for row in result_rows] == [licence for _, licence in cases]
    assert min(row.similarity for row in result_rows) > 0.95


def test_detects_notice_embedded_in_longer_line():
    # The copyright holder is fictional.
    copyright_notice = "Copyright (c) 2020 Acme Inc."
    licence_ref = "See LICENSE file in the project root for more."
    cases = [
        (f"Licensed under the MIT License. {licence_ref}", "MIT"),
        (f"{copyright_notice} Licensed under the MIT License.", "MIT"),
        (f"{copyright_notice} All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            f"{copyright_notice} All rights reserved. Licensed under the ISC License. {licence_ref}",
            "ISC",
        ),
        (
            f"// {copyright_notice} Licensed under MIT\nint main(void) {{ return other; }}",
            "MIT",
        ),
        (
            f"# {copyright_notice} Licensed under the Mozilla\n# Public License v. 2.0. {licence_ref}",
            "MPL-2.0",
        ),
        ("/*! widget 1.4 | (c) Acme and friends | MIT License */", "MIT"),
        (
            f"{generate_text(1)} released under the\nMIT license {generate_text(2)}",
            "MIT",
        ),
        ("Copyright 2020 Acme Inc, all rights reserved worldwide", ALL_RIGHTS_RESERVED),
    ]
    files = [(f"p/{n}.c", text) for n, (text, _) in enumerate(cases)]
    result_df = scan([*files, ("p/LICENSE", APACHE)]).select("licence", "origin")
    assert collect_rows(result_df)[:-1] == [(licence, "own") for _, licence in cases]


def test_ignores_prose_that_shares_words_with_a_notice():
    texts = [
        "She moved abroad. There she had all the rights of a citizen.",
        "They argued about the rights reserved to the states. Nobody won.",
        "Wir gehen heute los und er kommt\nmit. Morgen bleiben wir hier.",
        "The lease left the small rights reserved for tenants untouched.",
    ]
    assert {
        row.licence for row in scan([("a.txt", text) for text in texts]).collect()
    } == {None}


def test_files_inherit_from_nearest_ancestor_licence_file():
    cases = [
        ("p/LICENSE", MIT, ("MIT", "own", "p/LICENSE")),
        ("p/a/b/deep.py", "code", ("MIT", "inherited", "p/LICENSE")),
        ("./p//odd.py", None, ("MIT", "inherited", "p/LICENSE")),
        ("p/own.py", APACHE, ("Apache-2.0", "own", "p/own.py")),
        ("p/x/license.py", "", ("MIT", "inherited", "p/LICENSE")),
        ("p/vendor/COPYING.txt", APACHE, ("Apache-2.0", "own", "p/vendor/COPYING.txt")),
        ("p/vendor/LICENSE", APACHE, ("Apache-2.0", "own", "p/vendor/LICENSE")),
        (
            "p/vendor/x/lib.py",
            "code",
            ("Apache-2.0", "inherited", "p/vendor/COPYING.txt"),
        ),
        (
            "p/secret/LICENSE.md",
            "Ask first.",
            (UNRECOGNISED, "own", "p/secret/LICENSE.md"),
        ),
        ("p/secret/lib.py", "code", (UNRECOGNISED, "inherited", "p/secret/LICENSE.md")),
        ("pq/lib.py", "code", (None, "none", None)),
        (None, "code", (None, "none", None)),
        (None, MIT, ("MIT", "own", None)),
    ]
    result_df = scan([(path, text) for path, text, _ in cases])
    assert collect_rows(result_df.select("licence", "origin", "evidence")) == [
        case[2] for case in cases
    ]


def test_handles_duplicate_rows_null_ids_and_tied_templates():
    rows = [(1, "LICENSE", "free for all")] * 2 + [(None, "a/b", None)] * 2
    scanner = LicenceScanner([("B", "free for all"), ("A", "free for all")])
    assert_same_rows(
        scanner.scan(documents(rows, FILE_SCHEMA)).select(
            "doc_id", "licence", "origin", "similarity"
        ),
        [(1, "A", "own", 1.0), (None, "A", "inherited", 1.0)] * 2,
    )


def test_empty_input_returns_no_rows():
    assert scan([]).isEmpty()
