import math
from collections import Counter
from importlib import resources

import pytest
import regex

from postsignal.llm.license_templates import LICENSE_TEMPLATES, builtin_templates
from postsignal.llm.licenses import WORD, scan_licenses
from tests.llm.made_up import generate_words, table

SCHEMA = "doc_id bigint, repository string, path string, text string"


def tf(text: str) -> dict[str, float]:
    words = regex.findall(WORD, text.lower())
    counts = Counter([*words, *map(" ".join, zip(words, words[1:]))])
    return {term: 1 + math.log(count) for term, count in counts.items()}


def find_nearest_template(
    text: str, templates: list[tuple[str, str]]
) -> tuple[str, float]:
    doc_freqs = Counter(term for _, template in templates for term in tf(template))
    idf = {
        term: 1 + math.log((1 + len(templates)) / (1 + count))
        for term, count in doc_freqs.items()
    }

    def compute_unit_tfidf(content: str) -> dict[str, float]:
        weights = {
            term: value * idf.get(term, 1) for term, value in tf(content).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    query = compute_unit_tfidf(text)
    vectors = [(name, compute_unit_tfidf(template)) for name, template in templates]
    cosines = [
        (name, sum(query.get(term, 0) * weight for term, weight in vector.items()))
        for name, vector in vectors
    ]
    return max(cosines, key=lambda match: match[1])


def test_detects_every_template_in_header_and_matches_reference_cosine(spark):
    templates = builtin_templates(spark)
    template_rows = templates.collect()
    # The copyright holder is fictional.
    headers = [
        "# (c) Otter\n# " + text.replace("\n", "\n# ") for _, text in template_rows
    ]
    files = table(
        spark,
        [
            (i, "r", "a.py", f"{header}\nimport this")
            for i, header in enumerate(headers)
        ],
        SCHEMA,
    )
    result = scan_licenses(files, templates)
    for row, (name, _), header in zip(
        sorted(result.collect()), template_rows, headers, strict=True
    ):
        assert (row.license, row.origin) == (name, "notice")
        assert (row.license, pytest.approx(row.cosine)) == find_nearest_template(
            header, template_rows
        )


def test_detects_notice_among_other_comment_lines(spark):
    # Synthetic filler for the file's descriptive comment.
    comment = [" ".join(generate_words(seed, 12)) for seed in range(8)]
    headers = [
        ("GPL-2.0", ["SPDX-License-Identifier: GPL-2.0", *comment]),
        (
            "MIT",
            [
                *comment,
                "All rights reserved.",
                "SPDX-License-Identifier: MIT",
                *comment,
            ],
        ),
        (
            "BSD-3-Clause",
            [
                "All rights reserved.",
                *LICENSE_TEMPLATES["BSD-3-Clause"][-1].split("\n"),
            ],
        ),
        (
            "GPL-3.0",
            [
                *LICENSE_TEMPLATES["GPL-3.0"][-1].split("\n"),
                " ".join(generate_words("long", 3000)),
            ],
        ),
    ]
    rows = [
        (i, "r", "a.c", "// " + "\n// ".join(lines))
        for i, (_, lines) in enumerate(headers)
    ]
    actual = sorted(
        scan_licenses(table(spark, rows, SCHEMA), builtin_templates(spark)).collect()
    )
    assert [(row.license, row.origin) for row in actual] == [
        (name, "notice") for name, _ in headers
    ]
    assert actual[-1].declared == ["GPL-3.0"]


def test_detects_full_license_texts_unless_retitled(spark):
    license_dir = resources.files("postsignal.llm") / "license_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_dir.iterdir()
    }
    # The retitled license and the copyright holder are fictional.
    texts["NOASSERTION"] = texts["CC0-1.0"].replace("CC0 1.0 Universal", "Otter Terms")
    rows = [
        (i, name, "LICENSE", f"Copyright Otter\n\n{text}")
        for i, (name, text) in enumerate(texts.items())
    ]
    actual = scan_licenses(
        table(spark, rows, SCHEMA), builtin_templates(spark)
    ).collect()
    assert {row.repository: row.license for row in actual} == {
        name: name for name in texts
    }


def test_files_inherit_license_from_nearest_directory(spark, either_size):
    mit = LICENSE_TEMPLATES["MIT"][-1]
    apache = LICENSE_TEMPLATES["Apache-2.0"][-1]
    expected = {
        ("r", "LICENSE", mit): ("MIT", "license_file", "LICENSE"),
        ("r", "top.c", "int x;"): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/License.md", apache): (
            "Apache-2.0",
            "license_file",
            "lib/License.md",
        ),
        ("r", "lib/COPYING", "Ask first."): (
            "NOASSERTION",
            "license_file",
            "lib/COPYING",
        ),
        ("r", "./lib//deep/er/a.c", ""): ("Apache-2.0", "inherited", "lib/License.md"),
        ("r", "library/a.c", None): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/license.py", "def check_license(key): ..."): (
            "Apache-2.0",
            "inherited",
            "lib/License.md",
        ),
        ("r", "lib/own.c", "// SPDX-License-Identifier: MPL-2.0"): (
            "MPL-2.0",
            "notice",
            "lib/own.c",
        ),
        ("r", "vendor/LICENSE", None): (
            "NOASSERTION",
            "license_file",
            "vendor/LICENSE",
        ),
        ("r", "vendor/b.c", "int y;"): ("NOASSERTION", "inherited", "vendor/LICENSE"),
        ("other", "lib/a.c", "int z;"): (None, None, None),
        (None, "LICENSE", mit): ("MIT", "license_file", "LICENSE"),
        (None, "a.c", "int z;"): (None, None, None),
        ("r", None, "int z;"): (None, None, None),
    }
    files = table(spark, [(i, *file) for i, file in enumerate(expected)] * 2, SCHEMA)
    actual = scan_licenses(files, builtin_templates(spark)).orderBy("doc_id").collect()
    assert [(row.license, row.origin, row.license_path) for row in actual] == list(
        expected.values()
    )


def test_handles_long_texts_ties_and_edge_case_templates(spark):
    notice = "Licensed under the Otter License."
    rows = [
        ("B", notice),
        ("A", notice),
        ("C", "All rights reserved."),
        (None, notice),
        ("D", None),
        ("E", "..."),
    ]
    long_text = "\n".join(
        [
            "All rights reserved, I think.",
            " ".join(generate_words(0, 200_000)),
            *["# note"] * 50_000,
            "",
            notice,
        ]
    )
    templates = table(spark, rows, "license string, text string")
    (actual,) = scan_licenses(
        table(spark, [(None, "r", "a", long_text)], SCHEMA), templates
    ).collect()
    assert (actual.doc_id, actual.license, actual.cosine, actual.declared) == (
        None,
        "A",
        pytest.approx(1),
        ["A", "C"],
    )


def test_empty_tables(spark):
    files = table(spark, [(1, "r", "a", "MIT License")], SCHEMA)
    templates = builtin_templates(spark)
    assert scan_licenses(files.limit(0), templates).collect() == []
    assert scan_licenses(files, templates.limit(0)).collect() == [
        (1, "r", "a", None, None, None, None, [])
    ]
