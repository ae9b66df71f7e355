"""Licence detection using a positional inverted index of rare words, implemented with built-in Spark functions only.

The index maps the licence words with the highest inverse document frequency (IDF) to postings: a template and the
word's position in it. Each occurrence of an indexed word in a text implies a start position for its templates. Only
positions on which two postings agree are verified against the template and its key phrases.

Both indexed words of a template come from one key phrase, which every match must contain verbatim, so the index causes
no false negatives. A text is tokenized only if it contains both indexed words of some template, which is rare.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.license_templates import TEMPLATES, WORD, WORD_CHARACTER, Template
from trailmill.llm.texts import sanitize_text, with_struct_fields

_CATALOGUE_SCHEMA = """array<struct<
    label: string, words: array<string>, weights: array<double>, key_phrases: array<string>, vetoes: array<string>,
    drift: int>>"""


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the IDF of each template word over ``text``. Only one count per word is collected to the driver."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_words = docs.select(
        F.explode(_extract_vocabulary_words(vocabulary)).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = docs.count()
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    min_score: float = 0.5,
    drift: int = 10,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``(template, label, start, score)`` matches in the full ``text``.

    A match contains all of its template's key phrases and none of its exclusion phrases (``vetoes``). ``template`` is
    the template's index. ``score`` is the IDF-weighted fraction of template words found within ``drift`` words of their
    expected position, and is at least ``min_score``. ``start`` is the zero-based word offset at which the template
    would begin. A template consisting of a single key phrase matches only at that phrase's exact position. Case folding
    applies only to A to Z. If ``idf`` is omitted, it is computed in one pass over the texts; the scan itself needs no
    shuffle.

    A null or empty text has no words and no matches. All matches are reported, including overlapping ones, ordered by
    template and start. Duplicate rows get identical results. Existing columns with either output name are replaced; all
    others pass through unchanged, including nulls. Empty input returns an empty result.
    """
    idf = idf or license_word_idf(docs, templates)
    postings = _build_inverted_index(templates, idf)
    catalogue = _nested_literal(
        [_build_catalogue_entry(template, idf, drift) for template in templates],
        _CATALOGUE_SCHEMA,
    )

    def find_matches(words: Column) -> Column:
        scored = F.transform(
            _candidate_positions(words, postings),
            lambda candidate: _score_match(
                words, candidate, catalogue[candidate["template"]]
            ),
        )
        return F.filter(scored, lambda match: match["score"] >= min_score)

    def has_indexed_pair(doc_words: Column) -> Column:
        return (F.size(doc_words) > 0) & F.exists(
            word_pairs, lambda pair: F.size(F.array_except(pair, doc_words)) == 0
        )

    words_by_template = defaultdict(list)
    for word, entries in postings.items():
        for template_id, _ in entries:
            words_by_template[template_id].append(word)
    word_pairs = _nested_literal(
        sorted(set(map(tuple, words_by_template.values()))), "array<array<string>>"
    )
    licenses = F.when(
        _let(_extract_vocabulary_words(postings), has_indexed_pair),
        _let(_extract_words(), find_matches),
    ).otherwise(F.array())
    n_words = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("bigint")
    return with_struct_fields(
        docs, F.struct(n_words.alias("n_words"), licenses.alias("licenses"))
    )


def _extract_vocabulary_words(vocabulary: Iterable[str]) -> Column:
    """Return the distinct vocabulary words in the text. Only matching words are extracted and lowercased."""
    pattern = f"(?<!{WORD_CHARACTER})(?i:{_build_trie_regex(sorted(vocabulary))})(?!{WORD_CHARACTER})"
    raw_words = F.array_distinct(
        F.regexp_extract_all(sanitize_text(), F.lit(pattern), 0)
    )
    return F.array_distinct(F.transform(raw_words, lambda word: F.lower(word)))


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a regex that matches any of the sorted words, testing each common prefix only once."""
    branches = groupby(words, lambda word: word[:1])
    return f"(?:{'|'.join(char and char + _build_trie_regex([word[1:] for word in group]) for char, group in branches)})"


def _extract_words() -> Column:
    # The Kelvin sign is the only non-ASCII character whose lowercase form is entirely ASCII.
    lowered = F.lower(
        F.replace(
            sanitize_text(),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int]]]:
    """Build ``word -> [(template, position)]`` for the rarest two words that share a key phrase in each template."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = template.words
        word_idfs = [idf[word] for word in words]
        pairs = [
            sorted(phrase, key=word_idfs.__getitem__)[-2:]
            for phrase in template.key_phrases
            if len(phrase) >= 2
        ]
        for position in max(
            pairs, key=lambda pair: word_idfs[pair[0]] + word_idfs[pair[1]]
        ):
            postings[words[position]].append((template_id, position))
    return postings


def _candidate_positions(
    words: Column, postings: Mapping[str, list[tuple[int, int]]]
) -> Column:
    """Return the ``(template, start)`` candidates where both indexed words occur at their expected offsets."""
    posting_lists = {
        word: [
            {"template": template_id, "position": pos} for template_id, pos in entries
        ]
        for word, entries in postings.items()
    }
    index = _nested_literal(
        posting_lists, "map<string, array<struct<template: int, position: int>>>"
    )

    def lookup_hits(word: Column, pos: Column) -> Column:
        def to_hit(posting: Column) -> Column:
            return F.struct(
                posting["template"].alias("template"),
                (pos - posting["position"]).alias("start"),
            )

        return F.when(word.isin(*postings), F.transform(index[word], to_hit))

    sorted_hits = F.sort_array(
        F.flatten(F.array_compact(F.transform(words, lookup_hits)))
    )
    return _let(
        sorted_hits,
        lambda hits: F.filter(hits, lambda hit, i: hit == F.get(hits, i + 1)),
    )


def _score_match(words: Column, candidate: Column, template: Column) -> Column:
    """Score a candidate match. The score is null if a key phrase is missing or an exclusion phrase is present."""

    def slice_window(offset: Column, length: Column) -> Column:
        start = F.greatest(offset - template["drift"], F.lit(0))
        return F.slice(
            words,
            start + 1,
            F.greatest(offset + length + template["drift"] - start, F.lit(0)),
        )

    def score_word(word: Column, pos: Column) -> Column:
        in_window = F.array_contains(
            slice_window(candidate["start"] + pos, F.lit(1)), word
        )
        return F.when(in_window, template["weights"][pos]).otherwise(0.0)

    passage = F.concat_ws(
        " ",
        F.lit(""),
        slice_window(candidate["start"], F.size(template["words"])),
        F.lit(""),
    )
    has_key_phrases = F.forall(
        template["key_phrases"], lambda phrase: passage.contains(phrase)
    )
    is_excluded = F.exists(template["vetoes"], lambda phrase: passage.contains(phrase))
    score = F.aggregate(
        F.transform(template["words"], score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.struct(
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        F.greatest(candidate["start"], F.lit(0)).cast("bigint").alias("start"),
        F.when(has_key_phrases & ~is_excluded, F.round(score, 6)).alias("score"),
    )


def _build_catalogue_entry(
    template: Template, idf: Mapping[str, float], drift: int
) -> dict:
    words = template.words
    phrases = template.key_phrases
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "key_phrases": [
            f" {' '.join(words[pos] for pos in phrase)} " for phrase in phrases
        ],
        "vetoes": [f" {' '.join(phrase)} " for phrase in template.vetoes],
        "drift": 0 if len(phrases[0]) == len(words) else drift,
    }


def _nested_literal(value: object, ddl: str) -> Column:
    """Build a nested constant from one JSON literal, since each literal costs a JVM call. Spark constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in nested loops."""
    return F.transform(F.array(value), body)[0]
