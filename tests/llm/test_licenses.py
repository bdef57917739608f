from __future__ import annotations

import pytest

from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from tipsight.llm import queries
from tipsight.llm.license_templates import TEMPLATES, FULL_TEXTS, LicenseTemplate
from tipsight.llm.licenses import LicenseScanner, scan_licenses

SCANNER = LicenseScanner()


def scan_verdicts(text: str) -> list[tuple[str, str]]:
    return [(finding["license"], finding["verdict"]) for finding in SCANNER.scan(text)]


def test_detects_every_template_standalone_and_reformatted_in_prose():
    for i, template in enumerate(TEMPLATES):
        assert scan_verdicts(template.wording) == [
            (template.license, "exact")
        ], template
        notice = template.wording.rstrip(".").upper().replace(" ", "\n * ")
        text = f"{generate_prose(i)}{notice} {generate_prose(-i)}"
        (finding,) = SCANNER.scan(text)
        assert (finding["license"], finding["verdict"]) == (template.license, "exact")
        assert text[finding["start"] : finding["end"]] == notice


def test_matching_template_ranks_first():
    for i, template in enumerate(TEMPLATES[:6]):
        ranked = SCANNER.rank(SCANNER._wordings[i])
        assert TEMPLATES[ranked[0][1]].license == template.license
    assert SCANNER.rank(generate_prose(0, 40).split()) == []


def test_detects_short_notice_among_words_from_other_templates():
    distractor_text = (
        "In, of the inanin. Thonst aonthrein thedtiou anon. Of a ndanea, edwhing. " * 2
    )
    for suffix in [distractor_text, "to the and the of the", "of this " * 40]:
        verdicts = scan_verdicts(f"All rights reserved.\n{suffix}")
        assert verdicts == [("LicenseRef-All-Rights-Reserved", "exact")]


# These notices are synthetic, and some have deliberately altered terms.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Distributed under the MIT License", [("MIT", "reworded")]),
        ("Licensed under the terms of the MIT license", [("MIT", "reworded")]),
        (
            "Licensed under the Apache License, Version 1.1",
            [("Apache-2.0", "conflicting")],
        ),
        ("This is not licensed under the MIT License.", [("MIT", "conflicting")]),
        ("Why not? Released under the MIT License.", [("MIT", "exact")]),
        (
            "Licensed under the GNU General Public License, version 2",
            [("GPL-2.0", "exact")],
        ),
        ("Licensed under CC BY-NC-SA 4.0", [("CC-BY-NC-SA-4.0", "exact")]),
        (
            "She lost her driving license under the bridge, and the table was reserved.",
            [],
        ),
    ],
)
def test_verdict_depends_on_wording_differences(text, expected):
    assert scan_verdicts(text) == expected


def test_unknown_license_name_is_not_a_confirmed_match():
    verdicts = scan_verdicts("Released under the Zlib License")
    assert {verdict for _, verdict in verdicts} <= {"conflicting"}


def test_reports_missing_and_added_words():
    # The MIT grant, deliberately altered for the test.
    altered_text = TEMPLATES[0].wording.replace("any person", "any noncommercial user")
    (finding,) = SCANNER.scan(altered_text)
    assert finding["missing_words"] == ["person"]
    assert finding["added_words"] == ["noncommercial", "user"]
    assert finding["verdict"] == "conflicting"


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_restriction_between_grant_and_disclaimer_is_conflicting(name):
    # The restriction is synthetic and not part of the real license.
    restricted_text = FULL_TEXTS[name].replace(
        "\n\n", "\n\nIt must never train models.\n\n"
    )
    (finding,) = SCANNER.scan(restricted_text)
    assert (finding["license"], finding["verdict"]) == (name, "conflicting")
    assert finding["added_words"] == ["it", "must", "never", "train", "models"]


def test_detects_all_consecutive_notices_at_end_of_long_text():
    notices = [TEMPLATES[0], TEMPLATES[11], TEMPLATES[3], TEMPLATES[7]] * 4
    text = generate_prose(0, 30_000) + "\n".join(notice.wording for notice in notices)
    assert scan_verdicts(text) == [(notice.license, "exact") for notice in notices]


def test_custom_templates_require_cue_word():
    custom_templates = [
        LicenseTemplate("House", "For the eyes of the kitchen staff alone")
    ]
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(custom_templates)
    assert (
        LicenseScanner(custom_templates, ["kitchen"]).scan(custom_templates[0].wording)[
            0
        ]["license"]
        == "House"
    )


def test_sample_scan_returns_exactly_the_expected_licenses(
    spark, medium_folder, sample_table
):
    phrase_by_license = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (
            row["doc_id"],
            [
                name
                for name, phrase in phrase_by_license.items()
                if phrase in row["text"]
            ],
        )
        for row in sample_table("documents").to_pylist()
    ]
    assert any(names for _, names in expected)
    findings_df = queries.license_findings(spark, medium_folder)
    assert collect_sorted_rows(findings_df, "doc_id", "licenses") == sorted(expected)
    assert get_physical_plan(findings_df).count("ArrowEvalPython") == 1


def test_edge_case_rows_have_no_findings(odd_docs, odd_rows, no_docs):
    scanned_df = scan_licenses(
        with_conflicting_columns(odd_docs, "findings", "licenses", "_fields")
    )
    assert collect_sorted_rows(scanned_df, "findings", "licenses", "_fields") == [
        ([], [], "mine")
    ] * len(odd_rows)
    assert scan_licenses(no_docs).collect() == []
