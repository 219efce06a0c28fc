"""Tests for matching license notices by rare-word positions and mandatory phrases."""

from __future__ import annotations

import pytest

from pitchside.llm.license_scan import scan_licenses
from pitchside.llm.license_templates import TEMPLATES, Template
from tests.llm.support import index_by_doc_id, documents

MIT_LICENSE_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction"
)


def test_each_template_matches_its_own_text(spark):
    docs = documents(spark, (template.wording for template in TEMPLATES))
    actual = index_by_doc_id(scan_licenses(docs), "license_matches")
    for doc_id, template in enumerate(TEMPLATES):
        assert (template.name, template.label, 1.0) in [
            match[1:] for match in actual[doc_id]
        ]


def test_tolerates_edits_but_requires_mandatory_phrases(spark):
    texts = [
        MIT_LICENSE_TEXT.replace("any person", "any natural or legal person"),
        MIT_LICENSE_TEXT.replace("associated documentation", "other"),
        MIT_LICENSE_TEXT.replace("without restriction", "with some restriction"),
        MIT_LICENSE_TEXT.replace("to deal", "and much else " * 5),
        " ".join(reversed(MIT_LICENSE_TEXT.split())),
    ]
    actual = index_by_doc_id(
        scan_licenses(documents(spark, texts)), "licenses", "license_matches.score"
    )
    assert actual[0] == (["mit"], [1.0])
    assert actual[1][0] == ["mit"] and 0.6 <= actual[1][1][0] < 1
    assert [actual[doc_id] for doc_id in (2, 3, 4)] == [([], [])] * 3


def test_matches_every_occurrence_of_license_name(spark):
    texts = ["MIT License, mit-license; mit der license", "submit license"]
    texts.append("Licensed under CC BY-NC 4.0.")
    actual = index_by_doc_id(
        scan_licenses(documents(spark, texts)), "licenses", "license_matches.start"
    )
    assert actual == {0: (["mit"], [0, 2]), 1: ([], []), 2: (["cc-by-nc"], [2])}


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licenses(
            documents(spark, ["x"]), [Template("loose", "loose", "do as you like")]
        )
