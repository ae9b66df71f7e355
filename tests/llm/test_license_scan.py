import math
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.license_scan import license_word_idf, scan_licenses
from trailmill.llm.license_templates import TEMPLATES, Template

LICENSE_NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def tokenize_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(words, idf, min_score=0.5):
    """Return match scores keyed by ``(template index, start)``, scanning for each template's rarest key phrase."""
    scores = {}
    for template_index, template in enumerate(TEMPLATES):
        template_words, phrases = template.words, template.key_phrases
        slop = 0 if len(phrases[0]) == len(template_words) else 10
        multiword_phrases = [phrase for phrase in phrases if len(phrase) > 1]
        rarest = max(
            multiword_phrases,
            key=lambda phrase: sum(
                sorted(idf[template_words[pos]] for pos in phrase)[-2:]
            ),
        )
        for start in range(-rarest.start, len(words)):
            if (
                words[start + rarest.start : start + rarest.stop]
                != template_words[rarest.start : rarest.stop]
            ):
                continue
            passage = f" {' '.join(words[max(start - slop, 0) : start + len(template_words) + slop])} "
            required_phrases = [
                template_words[phrase.start : phrase.stop] for phrase in phrases
            ]
            matched_phrases = [
                phrase
                for phrase in required_phrases + template.vetoes
                if f" {' '.join(phrase)} " in passage
            ]
            windows = (
                words[max(pos - slop, 0) : max(pos + slop + 1, 0)]
                for pos in range(start, start + len(template_words))
            )
            score = sum(
                idf[word]
                for word, window in zip(template_words, windows)
                if word in window
            ) / sum(map(idf.get, template_words))
            if matched_phrases == required_phrases and score >= min_score:
                scores[template_index, max(start, 0)] = score
    return scores


def reference_name_matches(text):
    words = tokenize_words(text)
    matches = {
        pos: name
        for name, phrase in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def assert_labelled(spark, data_dir):
    result = index_by_id(jobs.license_labels(spark, str(data_dir)))
    expected = {
        doc["doc_id"]: reference_name_matches(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == expected
    for row in result.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_license_names_in_sample_match_reference_search(spark, sample_dir):
    assert_labelled(spark, sample_dir)


def test_license_names_in_edge_case_and_long_texts_match_reference_search(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = [
        "MIT",
        "mit",
        "License",
        "licenses",
        "Apache",
        "general",
        "PUBLIC",
        "general public",
        "mİt",
        "ſ",
        "é",
    ]
    separators = [" ", " ", " ", "_", "\n", "", " ", "--", "\x7f"]
    random_texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(size % 40))
        for size in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "public license",
        f"{prose(0, 300_000)} MIT License",
        "mit license " * 20_000,
    ]
    create_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_labelled(spark, tmp_path)


def test_every_template_matches_at_expected_offset(spark):
    texts = [
        f"{prose(index, index)} {template.text} {prose(0, 20)}"
        for index, template in enumerate(TEMPLATES)
    ]
    result = index_by_id(scan_licenses(create_texts_df(spark, texts)))
    for index, template in enumerate(TEMPLATES):
        assert (index, template.label, index, 1.0) in result[index].licenses


def test_reworded_notice_matches_only_with_key_phrases_in_position(spark):
    template = Template(
        "own",
        "you may {copy this work} freely provided that {the notice stays} intact everywhere",
    )
    texts = [
        "copy this work (c) 2020 Someone freely provided that the notice stays intact everywhere",
        "you may copy this work freely provided that the notice goes intact everywhere",
        f"you may copy this work freely provided that {prose(0, 50)} the notice stays intact everywhere",
        "you may copy this worK freely provided that the notice stays intact everywhere",
        "copy this work the notice stays",
    ]
    result = index_by_id(
        scan_licenses(
            create_texts_df(spark, texts),
            [template],
            dict.fromkeys(template.words, 1.0),
        )
    )
    assert [
        [match.score for match in result[doc_id].licenses] for doc_id in range(5)
    ] == [[0.846154], [], [], [], []]


def test_corrupted_notice_scores_match_reference_search(spark):
    rng = random.Random(1)
    notices = [template.words for template in TEMPLATES]

    def corrupt_notice(words):
        """Return the notice text with random word deletions and insertions."""
        return " ".join(
            rng.choices([word, "", f"{word} {prose(0, 7)}"], [24, 1, 1])[0]
            for word in words
        )

    texts = [
        f"{corrupt_notice(notice)} {corrupt_notice(rng.choice(notices[:32]))}"
        for notice in notices
    ]
    tokenized_texts = [tokenize_words(text) for text in texts]
    doc_freqs = {
        word: sum(word in words for words in tokenized_texts)
        for notice in notices
        for word in notice
    }
    idf = {
        word: math.log((len(texts) + 2) / (count + 1))
        for word, count in doc_freqs.items()
    }
    result = index_by_id(scan_licenses(create_texts_df(spark, texts)))
    for doc_id, words in enumerate(tokenized_texts):
        actual = {
            (match.template, match.start): match.score
            for match in result[doc_id].licenses
        }
        assert actual == pytest.approx(reference_matches(words, idf), abs=1e-6)
    assert (
        sum(match.score < 1 for row in result.values() for match in row.licenses) > 10
    )


def test_reference_to_another_license_is_not_treated_as_a_grant(spark):
    expected = {
        "a work licensed under version 3 of the GNU Affero General Public License into a single combined work": {
            "gpl"
        },
        "This server is licensed under version 3 of the GNU Affero General Public License.": {
            "gpl",
            "agpl",
        },
        "so that they refer to the ordinary GNU General Public License, version 2, instead of to this License": {
            "gpl"
        },
        "incorporates the terms and conditions of version 3 of the GNU General Public License": {
            "gpl"
        },
    }
    rows = scan_licenses(create_texts_df(spark, list(expected))).collect()
    assert {
        row.text: {match.label for match in row.licenses} for row in rows
    } == expected


def test_idf_decreases_with_document_frequency(spark):
    idf = license_word_idf(
        create_texts_df(spark, ["the the the", "the License", "The MIT license", None])
    )
    assert 0 < idf["the"] < idf["license"] < idf["mit"] < idf["apache"]


def test_template_requires_multiword_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("own", "no {phrase} of two words")


def test_scan_plan_has_no_python_udfs_or_exchanges(spark, sample_dir, capsys):
    jobs.license_labels(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_labels_license_headers_and_ignores_figurative_mentions(spark):
    fsf_clause = "as published by\n * the Free Software Foundation; either version {} of the License, or any later one"
    expected = {
        f"under the terms of the GNU General Public License {fsf_clause.format(2)}": {
            "gpl",
            "gpl-2.0",
        },
        f"under the terms of the GNU General Public License {fsf_clause.format(3)}": {
            "gpl",
            "gpl-3.0",
        },
        f"under the terms of the GNU Library General Public License {fsf_clause.format(2)}": {
            "gpl",
            "lgpl",
        },
        "modify this document under the terms of the GNU Free Documentation License, Version 1.3": {
            "gfdl"
        },
        "The contents of this file are subject to the Mozilla Public License Version 1.1": {
            "mpl-1.1"
        },
        "// Distributed under the Boost Software License, Version 1.0.": {"bsl-1.0"},
        "You may redistribute it under the terms of the Artistic License.": {
            "artistic"
        },
        "In terms of the plot, the artistic license taken here is large.": set(),
        "Licensed under the GPLv3": {"gpl-3.0"},
        "CC BY-NC 3.0": {"cc-by-nc-3.0"},
        "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3.0"},
        "SPDX-License-Identifier: MIT OR GPL-3.0-only": {"mit", "gpl-3.0"},
        "means either the GNU General Public License, Version 2.0, or the GNU Affero General Public License": {
            "gpl"
        },
    }
    rows = scan_licenses(create_texts_df(spark, list(expected))).collect()
    assert {
        row.text: {match.label for match in row.licenses} for row in rows
    } == expected
