import pytest

from loanflow.llm.license_templates import PHRASES, TEMPLATES
from loanflow.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents

INDEX = LicenseIndex(TEMPLATES, PHRASES, min_score=0.7)


def notices(text: str) -> dict[str, float]:
    matches = INDEX.scan([text.encode()])["notices"][0]
    return {
        label: score
        for label, _, _, score in sorted(matches, key=lambda notice: notice[3])
    }


@pytest.mark.parametrize("label, wording", TEMPLATES)
def test_each_template_matches_only_its_own_label(label, wording):
    assert notices(f"Some words first.\n# {wording.upper()}\nAnd more.") == {label: 1}


def test_reworded_notice_scores_lower_and_requires_key_phrases():
    wording = (
        "Redistribution and use in source and binary forms, whether with or without any changes,"
        " {} provided that all the following conditions are met."
    )
    assert 0.7 < notices(wording.format("are permitted"))["bsd"] < 1
    assert notices(wording.format("are not permitted")) == {}


def test_scattered_license_keywords_do_not_match():
    assert (
        notices(" filler" * 20 + (" filler" * 20).join([" released", " under", " mit"]))
        == {}
    )


def test_phrases_do_not_match_across_documents():
    assert (
        INDEX.scan([b"cc", b"by all rights", None, b"reserved"])["phrases"] == [[]] * 4
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} Licensed under CC-BY 4.0")]
    )
    rows = scan_licenses(docs_df).collect()
    (matched_row,) = (row for row in rows if row.phrases or row.notices)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert matched_row.phrases == [("cc-by", 200_002, 200_004, 1)]
    assert matched_row.notices == [("cc-by-4.0", 200_000, 200_006, 1)]
    assert scan_licenses(docs_df.limit(0)).isEmpty()
