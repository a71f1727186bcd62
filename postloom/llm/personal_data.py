"""Detect and redact personally identifiable information (PII) and the terms that disclose it.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Disclosing
terms are found by information-theoretic sanitisation (Sánchez and Batet, 2016). For a term sampled
at random from the corpus, occurring near entity c has information content IC(c) = -log p(c).
Knowing that the term is t reveals PMI(c; t) = log(p(c | t) / p(c)) of that information. The term's
disclosure risk is the ratio PMI / IC.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.llm.corpus import row_key, text_digest, text_or_empty
from postloom.llm.workspace import Store, workspace
from postloom.session import reliable_checkpoint

TERM = r"[a-z\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
GENERALISED_PREFIX_LENGTH = 2


class Detector(NamedTuple):
    """A PII regex `pattern`, a required substring to prefilter on (`sign`) and a validator."""

    pattern: str
    sign: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    "ip": Detector(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip
    ),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", "", _is_card),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
}


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    context_chars: int = 60,
    min_contexts: int = 3,
) -> DataFrame:
    """Redact PII, returning `doc_id`, `spans` sorted by offset and `sanitised_text` for each row.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `replacement`.
    Entities are each detector's leftmost matches that pass validation, and are masked as '[kind]'.

    A term co-occurs with an entity if it is within `context_chars` characters. If its disclosure
    risk exceeds `max_disclosure` (0 to 1), it is redacted as a span of kind 'term' throughout each
    document where the two co-occur. It is redacted corpus-wide if they co-occur in at least
    `min_contexts` distinct contexts and the risk is still too high after deduplicating contexts.
    A term is generalised to its prefix if that is within the threshold, and removed otherwise.

    Null text yields no spans and ''. Duplicate rows count like any other duplicate text.
    """
    texts = docs.select(
        "doc_id", *alias_columns(key=row_key(text_digest()), text=text_or_empty())
    )
    with workspace(docs.sparkSession) as store:
        entities = store(_detect_entities(texts, context_chars))
        context_terms = store(_extract_context_terms(entities))
        risks = _compute_disclosure_risk(texts, context_terms, store).filter(
            col("disclosure") > max_disclosure
        )
        is_global = (col("wordings") >= min_contexts) & (
            col("without_copies") > max_disclosure
        )
        risks = store(risks.withColumn("proven", is_global))
        disclosing_terms = store(
            _find_disclosing_terms(texts, context_terms, risks, store)
        )
        entity_spans = entities.withColumn("replacement", format_string("[%s]", "kind"))
        term_spans = _term_spans(texts, disclosing_terms)
        spans = reliable_checkpoint(
            _spans_per_text(entity_spans.select(*term_spans.columns).union(term_spans))
        )
    with_spans = texts.join(spans, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    output_spans = transform("spans", lambda span: span.dropFields("covered"))
    redacted = with_spans.withColumn("sanitised_text", _redact_text())
    return redacted.select("doc_id", output_spans.alias("spans"), "sanitised_text")


def _matches(pattern: str) -> Column:
    """Return each match in `text` as its `value` and the unmatched text `before` and `after` it."""

    def attach_gaps(values: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            def build_match(value: Column, index: Column) -> Column:
                return struct(
                    *alias_columns(
                        value=value, before=gaps[index], after=gaps[index + 1]
                    )
                )

            return transform(values, build_match)

        return when(size(values) > 0, _let(split("text", pattern), zip_with_gaps))

    return _let(regexp_extract_all("text", lit(pattern), 0), attach_gaps)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets from each match's `pos`, `length` and preceding `gap`.

    Rows are deduplicated, with the number of occurrences in `repeats`.
    """
    deduplicated = (
        matches.repartition("key")
        .groupBy(*matches.columns)
        .agg(count("*").alias("repeats"))
    )
    end = F.sum(expr("gap + length")).over(
        Window.partitionBy("key", "kind").orderBy("pos")
    )
    return deduplicated.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )


def _matches_with_context(detector: Detector, context_chars: int) -> Column:
    """Return each match's `value`, preceding `gap` and, if it is valid, its context (`wording`).

    The context can include other matches. It is extracted within the row to avoid shuffling text.
    """
    # Take one extra character to detect terms that cross the context boundary.
    window_size = lit(context_chars + 1)

    def trim_context(
        side_text: Column, substring_fn: Callable, partial_term_pattern: str
    ) -> Column:
        def truncate(text: Column) -> Column:
            truncated = regexp_replace(
                substring_fn(text, window_size), partial_term_pattern, ""
            )
            return when(F.length(text) > context_chars, truncated).otherwise(text)

        return _let(side_text, truncate)

    def attach_context(matches: Column) -> Column:
        def build_match(match: Column, index: Column) -> Column:
            # Matches are never empty, so `window_size` of them always cover the context window.
            n_preceding = least(index, window_size)
            preceding = F.slice(matches, index - n_preceding + 1, n_preceding)
            following = F.slice(matches, index + 2, window_size)
            leading = transform(
                preceding, lambda other: concat(other.before, other.value)
            )
            trailing = transform(
                following, lambda other: concat(other.value, other.after)
            )
            before = trim_context(
                concat_ws("", leading, match.before), right, rf"\A{TERM}"
            )
            after = trim_context(
                concat_ws("", match.after, trailing), left, rf"{TERM}\z"
            )
            context = when(detector.accepts(match.value), concat_ws(" ", before, after))
            return struct(
                *alias_columns(
                    value=match.value, gap=F.length(match.before), wording=context
                )
            )

        return transform(matches, build_match)

    return _let(_matches(detector.pattern), attach_context)


def _detect_entities(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return the valid PII matches, each with an `entity` hash and its context (`wording`)."""
    text = col("text")
    detections = [
        struct(
            lit(kind).alias("kind"),
            when(
                text.contains(detector.sign),
                _matches_with_context(detector, context_chars),
            ).alias("matches"),
        )
        for kind, detector in DETECTORS.items()
    ]
    matches = texts.select("key", inline(array(*detections))).select(
        "*", posexplode("matches")
    )
    kind, value, context = map(col, ("kind", "col.value", "col.wording"))
    normalised = when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        lower(value)
    )
    match_columns = alias_columns(
        gap=col("col.gap"),
        length=F.length(value),
        entity=when(isnotnull(context), xxhash64(kind, normalised)),
        wording=context,
    )
    return _add_match_offsets(
        matches.select("key", "kind", "pos", *match_columns)
    ).filter("entity IS NOT NULL")


def _explode_terms(df: DataFrame, column: str, *passthrough_columns: str) -> DataFrame:
    terms = df.select(
        *passthrough_columns, explode(regexp_extract_all(column, lit(TERM), 0))
    )
    return terms.select(*passthrough_columns, lower("col").alias("term"))


def _generalise_term() -> Column:
    return concat(substring("term", 1, GENERALISED_PREFIX_LENGTH), lit("*"))


def _extract_context_terms(entities: DataFrame) -> DataFrame:
    hashed = entities.withColumn("wording_id", xxhash64("wording"))
    return _explode_terms(hashed, "wording", "key", "entity", "wording_id", "repeats")


def _compute_disclosure_risk(
    texts: DataFrame, context_terms: DataFrame, store: Store
) -> DataFrame:
    """Compute the `disclosure` risk for each `entity` and co-occurring `term` or generalised term.

    Also returns the risk after deduplicating contexts (`without_copies`) and the number of
    distinct contexts (`wordings`).
    """
    term_forms = explode(array("term", _generalise_term()))
    form_counts = (
        _explode_terms(texts, "text")
        .groupBy("term")
        .count()
        .withColumn("term", term_forms)
    )
    term_counts = store(
        form_counts.groupBy("term").agg(F.sum("count").alias("of_term"))
    )
    total_terms = term_counts.agg(zeroifnull(F.sum("of_term"))).first()[0] // 2
    entity_counts = store(
        context_terms.groupBy("entity").agg(F.sum("repeats").alias("of_entity"))
    )
    pair_counts = store(
        context_terms.withColumn("term", term_forms)
        .groupBy("entity", "term")
        .agg(
            *alias_columns(
                of_both=F.sum("repeats"), wordings=count_distinct("wording_id")
            )
        )
    )
    # Add one to the total so that an entity's information content is always positive.
    information_content = log(
        (greatest(lit(total_terms), "of_entity") + 1) / col("of_entity")
    )

    def compute_risk(count_column: str) -> Column:
        probability = expr(
            f"{count_column} / ({count_column} + greatest(of_term - of_both, 0))"
        )
        return 1 + log(probability) / information_content

    risk_columns = alias_columns(
        disclosure=compute_risk("of_both"), without_copies=compute_risk("wordings")
    )
    counts = pair_counts.join(term_counts, "term").join(entity_counts, "entity")
    return counts.select("entity", "term", "wordings", *risk_columns)


def _find_disclosing_terms(
    texts: DataFrame, context_terms: DataFrame, risks: DataFrame, store: Store
) -> DataFrame:
    """Return each `term` to redact per text `key`, with `remove` set if its prefix is risky too."""
    prefix_risks = risks.select(
        "entity", *alias_columns(general="term", remove=lit(True))
    )
    with_prefix = risks.withColumn("general", _generalise_term())
    redaction_rules = store(
        with_prefix.join(prefix_risks, ["entity", "general"], "left")
    )
    should_remove = F.max("remove").alias("remove")
    global_terms = store(
        redaction_rules.filter("proven").groupBy("term").agg(should_remove)
    )
    local_matches = context_terms.join(redaction_rules, ["entity", "term"]).select(
        "key", "term", "remove"
    )
    global_matches = _explode_terms(texts, "text", "key").join(global_terms, "term")
    return (
        local_matches.unionByName(global_matches)
        .groupBy("key", "term")
        .agg(should_remove)
    )


def _term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    matches = texts.join(disclosing_terms, "key", "left_semi").select(
        "key", posexplode(_matches(TERM))
    )
    match_columns = alias_columns(
        kind=lit(TERM_KIND),
        gap=F.length("col.before"),
        length=F.length("col.value"),
        term=lower("col.value"),
    )
    replacement = (
        when(col("remove"), "").otherwise(_generalise_term()).alias("replacement")
    )
    spans = _add_match_offsets(matches.select("key", "pos", *match_columns)).join(
        disclosing_terms, ["key", "term"]
    )
    return spans.select("key", "kind", "start", "end", replacement)


def _spans_per_text(spans: DataFrame) -> DataFrame:
    """Collect the sorted spans of each text, dropping term spans contained in an entity span.

    A span's `covered` field is the maximum end offset of the preceding spans.
    """
    window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    prev_max_end = zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    should_keep = (col("kind") != TERM_KIND) | (col("end") > col("covered"))
    span = struct("start", "covered", "end", "kind", "replacement")
    grouped = (
        spans.withColumn("covered", prev_max_end).filter(should_keep).groupBy("key")
    )
    return grouped.agg(sort_array(collect_list(span)).alias("spans"))


def _redact_text() -> Column:
    """Replace the spans in `text`, slicing a character array to avoid a string scan per span."""

    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0)).cast("int")
            return array_join(F.slice(characters, start.cast("int") + 1, length), "")

        def replace_span(span: Column) -> Column:
            new_text = concat(slice_text(span.covered, span.start), span.replacement)
            return when(span.end > span.covered, new_text)

        suffix = slice_text(array_max("spans.end"), size(characters))
        return concat(array_join(transform("spans", replace_span), ""), suffix)

    return when(
        size("spans") > 0, _let(split("text", ""), apply_replacements)
    ).otherwise(col("text"))
