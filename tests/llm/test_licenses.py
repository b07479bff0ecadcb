import math
import re
from dataclasses import replace
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from bidlake.llm import licenses
from bidlake.llm.documents import load
from bidlake.llm.licenses import (
    find_notices,
    fit_license_model,
    load_license_model,
    save_license_model,
    scan_licenses,
)
from bidlake.llm.queries import document_licenses
from tests.llm.support import make_corpus, random_text, with_conflicting_columns
from tests.support import to_multiset, get_query_plan

# Synthetic paragraphs, all worded differently from the training examples.
HELD_OUT = {
    "Our parser ships under the MIT license since 2019.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    "documentation files (the Software), to deal in it.": "mit",
    "You can use it under the terms of the GNU General Public\nLicense, either version 2 or later.": "gpl",
    "The library comes under the terms of the GNU Lesser General Public License.": "lgpl",
    "Servers are covered under the GNU Affero General Public License v3.": "agpl",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "Photo shared under CC BY 2.0.": "cc-by",
    "Photo shared under CC BY-SA 3.0.": "cc-by-sa",
    "PHOTO SHARED UNDER CC BY-NC 2.5.": "cc-by-nc",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "The general was under public pressure.": "unknown",
    "MIT opened a new library.": "unknown",
    "Renew your fishing license before all places are reserved.": "unknown",
    "Shared under the Invented Community License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(make_corpus(spark, []))


def test_classifies_held_out_paragraphs(spark, model):
    texts = list(HELD_OUT)
    rows = scan_licenses(make_corpus(spark, enumerate(texts)), model).collect()
    assert {texts[row.doc_id]: row.license for row in rows} == HELD_OUT


def test_detects_bare_names_and_dual_licenses(spark, model):
    # Synthetic test data.
    expected = {
        "Released under MIT License": ["mit"],
        "Licensed under Apache License 2.0": ["apache"],
        "The MIT License (MIT)": ["mit"],
        "Use it under the MIT License or under the GNU General Public License.": [
            "gpl",
            "mit",
        ],
        "Dual licensed under the MIT or Apache 2.0 license.": ["apache", "mit"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
        "Under the GNU General Public License or the GNU Lesser General Public License.": [
            "gpl",
            "lgpl",
        ],
        "Under the GNU Lesser General Public License.": ["lgpl"],
        "Photo shared under CC BY-SA 4.0.": ["cc-by-sa"],
        "Photo shared under CC BY-NC-SA 4.0.": ["cc-by-nc"],
        "The MIT team released it under the Apache License.": ["apache"],
        "Send a cc by email.": [],
    }
    texts = list(expected)
    rows = scan_licenses(make_corpus(spark, enumerate(texts)), model).collect()
    assert {texts[row.doc_id]: row.licenses for row in rows} == expected


def scan_text_licenses(spark, model, texts):
    texts = list(texts)
    return {
        texts[row.doc_id]: row
        for row in scan_licenses(make_corpus(spark, enumerate(texts)), model).collect()
    }


def test_distinguishes_license_grants_from_mentions(spark, model):
    # Synthetic test data.
    expected = {
        "Seat CC0 is by the window.": [],
        "This file is not released under the MIT License.": [],
        "The lecture compared the MIT License with the GNU General Public License.": [],
        "Mit wem kommst du mit?": [],
        "License: MIT": ["mit"],
        "This project is MIT licensed.": ["mit"],
        "Licensed under GPL-3.0.": ["gpl"],
        "Licensed under MPL 2.0.": ["mpl"],
        "Released under the GPL, version 2.": ["gpl"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "Licensed under the Invented Community License.": [],
    }
    rows_by_text = scan_text_licenses(spark, model, expected)
    assert {text: row.licenses for text, row in rows_by_text.items()} == expected
    assert [text for text, row in rows_by_text.items() if row.unidentified] == list(
        expected
    )[-1:]


def test_precision_recall_and_calibration_on_held_out_sentence_templates(
    spark, model, record_property
):
    # Synthetic test data.
    positive_templates = (
        "Everything in this folder ships under {}.|The maintainers distribute the plugin under {}.|"
        "Our fonts may be reused under {}.|Source and binaries fall under {}.|Copying is governed by {}.|"
        "I hereby license my thesis under {}.|The dataset has been made public under {}.|Code license is {}.|"
        "Anyone may remix these maps under the conditions of {}.|The firmware remains covered by {}.|"
        "Usage rights follow {}.|(c) 2031 Example Ltd, licensed to the public under {}."
    ).split("|")
    negative_templates = (
        "A podcast episode dissected {}.|My neighbour has never heard of {}.|The fonts do not fall under {}.|"
        "{} confuses most beginners.|Chapter nine is devoted to {}.|Would {} suit a hardware design?|"
        "The plugin was never placed under {}.|Their lawyer misquoted {} twice.|Sadly the manual is not under {}.|"
        "Someone printed {} on a mug.|The committee rejected {}.|Forks under {} were the topic of the debate."
    ).split("|")
    family_by_name = {
        "the MIT License": "mit",
        "GPLv3": "gpl",
        "Apache-2.0": "apache",
        "CC BY-SA 4.0": "cc-by-sa",
    }
    ground_truth = {
        template.format(name): [family_by_name[name]] * (template in positive_templates)
        for template, name in product(
            positive_templates + negative_templates, family_by_name
        )
    }
    rows = find_notices(
        make_corpus(spark, enumerate(ground_truth)), model, threshold=0
    ).collect()
    expected = list(ground_truth.values())
    is_correct = [
        family in ground_truth[text]
        for text, row in scan_text_licenses(spark, model, ground_truth).items()
        for family in row.licenses
    ]
    notice_probabilities = {row.doc_id: row.notice for row in rows}
    precision = sum(is_correct) / len(is_correct)
    recall = sum(is_correct) / sum(map(len, expected))
    brier_score = sum(
        (notice_probabilities[n] - len(families)) ** 2
        for n, families in enumerate(expected)
    ) / len(expected)
    record_property("figures", (precision, recall, brier_score))
    assert precision >= 0.9 and recall >= 0.7 and brier_score <= 0.13


def test_template_matches_require_classifier_and_ties_resolve_to_first_family(
    spark, model
):
    text = "Licensed under the MIT License or the Apache License."
    zeros = [0.0] * len(model.families)
    zeroed_model = replace(
        model, weights=model.weights.withColumn("weights", lit(zeros)), intercepts=zeros
    )
    assert find_notices(make_corpus(spark, [(1, text)]), zeroed_model).collect() == []
    tied_row = scan_text_licenses(
        spark, replace(zeroed_model, intercepts=[9.0] * len(zeros)), [text]
    )[text]
    assert (tied_row.license, tied_row.licenses) == ("apache", ["apache", "mit"])


def test_saved_model_probabilities_match_reference_logistic_regression(
    spark, model, folder
):
    save_license_model(model, folder)
    weights = dict(model.weights.select("gram", "weights").dropna().collect())
    texts = list(HELD_OUT)
    rows = find_notices(
        make_corpus(spark, enumerate(texts)), load_license_model(folder), threshold=0
    ).collect()
    assert len(rows) == len(texts) * (len(model.families) - 1)
    for row in rows:
        words = [
            "^",
            *re.findall(r"\b(?!the\b|a\b)\w+(?:-nc|-sa)?", texts[row.doc_id].lower()),
            "$",
        ]
        bigrams = [
            *pairwise(words),
            *pairwise("#" if word in licenses._NAME_WORDS else word for word in words),
        ]
        active_weights = [
            weights[ngram]
            for ngram in {*words, *map(" ".join, bigrams)}
            if ngram in weights
        ]
        inverse_odds = [
            math.exp(-sum(column)) for column in zip(model.intercepts, *active_weights)
        ]
        assert row.probability == pytest.approx(
            1
            / (1 + inverse_odds[0])
            / (1 + inverse_odds[model.families.index(row.family)])
        )


def test_handles_edge_case_rows(spark, model):
    two_notice_text = f"Released under the MIT License.\n{random_text(0, 60_000)}\n\nAll rights reserved."
    rows = [
        (1, two_notice_text),
        (1, two_notice_text),
        (2, None),
        (3, ""),
        (None, "Licensed under CC BY-NC 4.0."),
        (None, "text"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    notices_df = find_notices(docs, model).filter(
        "confirmed AND probability BETWEEN 0.5 AND 1"
    )
    expected = [(1, 0, "mit"), (1, 2, "proprietary"), (None, 0, "cc-by-nc")]
    assert to_multiset(
        notices_df.select("doc_id", "paragraph", "family")
    ) == to_multiset(expected)
    expected = [(1, ["mit", "proprietary"]), (2, []), (3, []), (None, ["cc-by-nc"])]
    assert to_multiset(
        scan_licenses(docs, model).select("doc_id", "licenses")
    ) == to_multiset(expected)


def test_scoring_shuffles_features_once(spark, model, data_dir, capsys):
    assert (
        get_query_plan(
            find_notices(load(spark, data_dir, "documents"), model), capsys
        ).count("Exchange hash")
        == 1
    )


def test_handles_empty_input(spark, model):
    assert scan_licenses(make_corpus(spark, []), model).collect() == []


def test_query_finds_sample_notices_without_python_udfs(spark, data_dir, capsys):
    family_by_marker = {
        "Apache L": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU G": "gpl",
        "MIT L": "mit",
        "rights res": "proprietary",
    }
    docs = load(spark, data_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            [
                family
                for marker, family in family_by_marker.items()
                if marker in doc.text
            ],
        )
        for doc in docs
    ]
    licenses_df = document_licenses(spark, data_dir)
    assert to_multiset(licenses_df.select("doc_id", "licenses")) == to_multiset(
        expected
    )
    assert not any(
        keyword in get_query_plan(licenses_df, capsys)
        for keyword in ("Python", "Arrow", "RDD", "UDF")
    )
