"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest
inverse document frequency (IDF) are indexed with their template and offset. The second pass looks
up those words in each document, intersects their postings by relative position, and verifies the
template's key phrases at the few remaining candidate positions. No text is shuffled.
"""

import json
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.llm.corpus import text_or_empty
from postloom.operators.costly import with_pushdown_barrier

# A word is a run of any characters except ASCII control characters, whitespace and punctuation.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

ANCHORS_PER_TEMPLATE = 3

POSTINGS_TYPE = "map<string, array<struct<template: int, anchor: int, offset: int>>>"
TEMPLATES_TYPE = """array<struct<
    label: string, lead: array<string>, before: int, after: int, phrases: array<string>,
    shares: array<struct<word: string, share: double>>>>"""


class Template(NamedTuple):
    """A licence notice template, with its required key phrases marked in [brackets]."""

    label: str
    notice: str

    @property
    def words(self) -> list[str]:
        """All words of the notice."""
        return _tokenize(self.notice)

    @property
    def key_phrases(self) -> dict[int, list[str]]:
        """The words of each key phrase, keyed by its word offset in the notice."""
        matches = re.finditer(r"\[(.*?)\]", self.notice)
        return {
            len(_tokenize(self.notice[: match.start()])): _tokenize(match[1])
            for match in matches
        }


# Standard notices and opening sentences of widely used licences.
COMMON_NOTICES = (
    Template(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License], [version 3]",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("apache-2", "licensed under the [Apache 2.0 license]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by", "under a [Creative Commons Attribution 4.0] International License"
    ),
    Template(
        "cc-by-nc", "under a [Creative Commons Attribution-NonCommercial] License"
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA]"),
    Template("cc-by-sa", "under a [Creative Commons Attribution-ShareAlike] License"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template(
        "gpl-2", "under the terms of the [GNU General Public License], [version 2]"
    ),
    Template(
        "gpl-3", "under the terms of the [GNU General Public License], [version 3]"
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy "
        "[of this software] and associated documentation files",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_NOTICES,
    min_score: float = 0.5,
    slack: int = 16,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all licence `matches`, ordered by position, for each row.

    A match holds the `start` (zero-based word offset) of the template's rarest key phrase, the
    `template` index, its `label` and a `score`. The other key phrases must occur within `slack`
    words of the notice. The score is the IDF-weighted fraction of template words in that window.

    Matching is case-insensitive for A to Z. Matches may overlap. A null or empty text has none.
    """
    for template in templates:
        if not template.key_phrases or not all(template.key_phrases.values()):
            raise ValueError(
                f"A template needs key phrases that hold words: {template.notice}"
            )
    idf = compute_idf(docs, {word for template in templates for word in template.words})
    compiled_templates = [_compile_template(template, idf) for template in templates]
    postings = _build_postings(compiled_templates, idf)

    with_words = with_pushdown_barrier(
        docs.select("doc_id", _words_column().alias("words")), "words"
    )
    with_hits = with_words.withColumn(
        "hits", _lookup_postings(postings, len(templates))
    )
    matches = F.filter(
        _verify_candidates(compiled_templates, slack),
        lambda match: match.score >= min_score,
    )
    return with_hits.select(
        "doc_id", *alias_columns(n_words=size("words").cast("long"), matches=matches)
    )


def compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the IDF of each word in `vocabulary` over all documents. Values are always positive."""
    doc_terms = array_distinct(
        F.filter(_words_column(), lambda word: word.isin(*vocabulary))
    )
    # Append an empty-string sentinel to each document so the same pass also counts the documents.
    doc_frequencies = (
        docs.select(explode(array_append(doc_terms, ""))).groupBy("col").count()
    )
    counts = Counter(dict(doc_frequencies.collect()))
    return {
        word: math.log1p((counts[""] + 1) / (counts[word] + 1)) for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.translate(ASCII_LOWER))


def _words_column() -> Column:
    text = text_or_empty()
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _compile_template(template: Template, idf: Mapping[str, float]) -> dict:
    """Compile a template for scanning. Its `lead` is the key phrase with the highest total IDF."""
    phrases = template.key_phrases
    words = template.words
    lead_offset = max(
        phrases, key=lambda offset: sum(idf[word] for word in phrases[offset])
    )
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "lead": phrases[lead_offset],
        "before": lead_offset,
        "after": len(words) - lead_offset,
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases.values()],
        "shares": [{"word": word, "share": idf[word] / total_idf} for word in words],
    }


def _build_postings(
    compiled_templates: Sequence[dict], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index the rarest words of each lead phrase. A match requires them all, so no match is missed."""
    postings = {}
    for template_id, template in enumerate(compiled_templates):
        words_by_idf = sorted(
            enumerate(template["lead"]), key=lambda item: -idf[item[1]]
        )
        for anchor in range(ANCHORS_PER_TEMPLATE):
            offset, word = words_by_idf[anchor % len(words_by_idf)]
            posting = {"template": template_id, "anchor": anchor, "offset": offset}
            postings.setdefault(word, []).append(posting)
    return postings


def _lookup_postings(postings: Mapping[str, list[dict]], num_templates: int) -> Column:
    """Return a hit per posting of each indexed word. `place` encodes the start and template index."""
    index = from_json(lit(json.dumps(postings)), POSTINGS_TYPE)
    words = col("words")
    anchor_positions = transform(
        words, lambda word, position: when(word.isin(*postings), position)
    )

    def lookup_hits(position: Column) -> Column:
        def build_hit(posting: Column) -> Column:
            encoded_position = (position - posting.offset).cast(
                "long"
            ) * num_templates + posting.template
            return struct(*alias_columns(anchor=posting.anchor, place=encoded_position))

        return transform(index[words[position]], build_hit)

    return flatten(transform(array_compact(anchor_positions), lookup_hits))


def _candidate_positions() -> Column:
    def positions_for_anchor(anchor: int) -> Column:
        return F.filter(
            "hits", lambda hit: (hit.anchor == anchor) & (hit.place >= 0)
        ).place

    return sort_array(
        reduce(array_intersect, map(positions_for_anchor, range(ANCHORS_PER_TEMPLATE)))
    )


def _verify_candidates(compiled_templates: Sequence[dict], slack: int) -> Column:
    """Score each position where all anchors match. The score is null if a key phrase is missing."""
    templates = from_json(lit(json.dumps(compiled_templates)), TEMPLATES_TYPE)
    words = col("words")

    def build_candidate(encoded: Column) -> Column:
        start = (encoded / len(compiled_templates)).cast("int")
        index = (encoded % len(compiled_templates)).cast("int")
        region_start = greatest(start - templates[index].before - slack, lit(0))
        region = F.slice(
            words,
            region_start + 1,
            start + templates[index].after + slack - region_start,
        )
        return struct(
            *alias_columns(
                start=start, template=index, entry=templates[index], region=region
            )
        )

    def score_candidate(candidate: Column) -> Column:
        template = candidate.entry
        passage = concat_ws(" ", lit(""), candidate.region, lit(""))
        has_lead = (
            F.slice(words, candidate.start + 1, size(template.lead)) == template.lead
        )
        has_phrases = forall(template.phrases, lambda phrase: passage.contains(phrase))
        missing_terms = F.filter(
            template.shares, lambda term: ~array_contains(candidate.region, term.word)
        )
        score = aggregate(missing_terms, lit(1.0), lambda acc, term: acc - term.share)
        return struct(
            *alias_columns(
                start=candidate.start.cast("long"),
                template=candidate.template,
                label=template.label,
                score=when(has_lead & has_phrases, score),
            )
        )

    return transform(
        transform(_candidate_positions(), build_candidate), score_candidate
    )
