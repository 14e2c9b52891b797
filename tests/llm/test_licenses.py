import pytest
from hypothesis import given
from hypothesis import strategies as st

from clipworks.llm import queries
from clipworks.llm.licenses import (
    LicenseTerms,
    evaluate_expression,
    scan_licenses,
    to_postfix,
)
from tests.llm.corpora import EDGE_CASE_ROWS, tokenize_alphanumeric, create_df
from tests.support import assert_same_rows, read_rows

LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
NOTICES = [
    "MIT License",
    "mit\n\t-- LICENSE, mit license; apache_license and the General.Public.License",
    "submit license, mit licensed, mité license, mit license",
    "GNU Lesser General Public License",
]


def expected_row(doc_id, text):
    words = tokenize_alphanumeric(text)
    matches = [
        (i, label)
        for i in range(len(words))
        for p, label in LABELS.items()
        if tuple(words[i : i + len(p)]) == p
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_finds_all_occurrences_of_base_notices(spark, sample_dir, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    rows += EDGE_CASE_ROWS + list(enumerate(NOTICES, 10**6))
    create_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.license_scan(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in report], [expected_row(*row) for row in rows])
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_spdx_tags_override_notices_and_longest_match_takes_precedence(spark):
    cases = {
        "/* SPDX-License-Identifier: (GPL-2.0+ OR MIT) */ All rights reserved.": (
            "permissive",
            "gpl mit reserved",
        ),
        "é <!-- SPDX-License-Identifier: MIT AND CC-BY-NC-SA-4.0 -->\nOR BSD": (
            "restricted",
            "cc-by-nc mit",
        ),
        "SPDX-License-Identifier: MIT SPDX-License-Identifier: Own-1.0": (
            "unknown",
            "mit other",
        ),
        "SPDX-License-Identifier: MIT OR\nApache License": ("permissive", "apache"),
        "GNU Lesser General Public License": ("weak_copyleft", "gpl lgpl"),
        "All rights reserved. BSD License.": ("permissive", "bsd reserved"),
        "All rights reserved.": ("reserved", "reserved"),
        "Nothing is stated.": (None, ""),
        "Please cc by Tuesday the licenses by name.": (None, ""),
        "Creative Commons Attribution 4.0 International License. No fee.": (
            "permissive",
            "cc-by",
        ),
        "Creative Commons Attribution-NoDerivs 3.0": ("restricted", "cc-by cc-by-nd"),
        "Creative Commons Attribution-Share Alike 3.0": ("copyleft", "cc-by cc-by-sa"),
        "Creative Commons Attribution Non-Commercial 4.0": (
            "restricted",
            "cc-by cc-by-nc",
        ),
        "Creative Commons Attribution 3.0 License (No Derivative Works)": (
            "restricted",
            "cc-by cc-by-nd",
        ),
        "CC BY-SA-NC": ("restricted", "cc-by-nc cc-by-sa"),
        "CC BY-NC-SA": ("restricted", "cc-by-nc"),
        "https://creativecommons.org/licenses/by-nc/4.0/": ("restricted", "cc-by-nc"),
        "https://creativecommons.org/licenses/by/2.5/": ("permissive", "cc-by"),
        "SPDX-License-Identifier: GPL-3.0-only Copyright 2020 A": ("copyleft", "gpl"),
        "(SPDX-License-Identifier: (MIT AND GPL-2.0)) or BSD, as some say": (
            "copyleft",
            "gpl mit",
        ),
    }
    results = scan_licenses(
        create_df(spark, list(enumerate(cases)), license=1, n_words=2)
    ).collect()
    assert {
        row.text: (row.license.terms, " ".join(row.license.labels)) for row in results
    } == cases
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_spdx_operator_precedence():
    assert (
        to_postfix("a OR b AND c WITH d OR (e or f)")
        == "a b c d with and or e f or or".split()
    )
    assert (
        evaluate_expression("GPL-2.0 WITH Classpath-exception-2.0 AND MIT")[0]
        == LicenseTerms.WEAK_COPYLEFT
    )
    assert evaluate_expression("GPL-2.0 WITH Own-exception")[0] == LicenseTerms.COPYLEFT
    assert evaluate_expression("(" * 5000 + "MIT" + ")" * 5000) == (
        LicenseTerms.PERMISSIVE,
        {"mit"},
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "()",
        "a b",
        "a OR",
        "OR a",
        "(a",
        "a)",
        "a (b)",
        "(a OR b) WITH c",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate_expression(text)


def combined(parts):
    def build_expression(clauses):
        text = " OR ".join(
            " AND ".join(text for text, _ in operands) for operands in clauses
        )
        return f"({text})", max(
            min(terms for _, terms in operands) for operands in clauses
        )

    return st.lists(
        st.lists(parts, min_size=1, max_size=3), min_size=1, max_size=3
    ).map(build_expression)


LEAF_LICENSES = [
    ("CC0-1.0", LicenseTerms.PUBLIC_DOMAIN),
    ("MIT", LicenseTerms.PERMISSIVE),
    ("GPL-3.0-only", LicenseTerms.COPYLEFT),
]
LEAF_LICENSES += [("Own", LicenseTerms.UNKNOWN)]


@given(st.recursive(st.sampled_from(LEAF_LICENSES), combined))
def test_evaluation_matches_expression_tree(case):
    assert evaluate_expression(case[0])[0] == case[1]
