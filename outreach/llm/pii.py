"""Redact PII from texts, along with the terms that could re-identify it.

Masking an address is not enough if the surrounding terms only ever co-occur with that address.
Following Sánchez and Batet (2016), the disclosure risk of a term t for a protected entity e is

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e),

where probabilities are fractions of all documents. p(e | t) is smoothed towards p(e), since a rare
term may co-occur with e by chance. The risk approaches 1 if every document containing t also
contains e. In documents that mention e, a term above the threshold is replaced with a safe broader
term, or removed if there is none. Broader terms come from the caller's taxonomy or from
co-occurrence: one term subsumes another if it is more frequent and consistently co-occurs with it
(Sanderson and Croft, 1999).

The implementation uses only Spark SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate, let, literal, struct_expr
from outreach.llm.corpus import select_texts
from outreach.llm.spans import find_spans, replace_spans
from outreach.operators.joins import join_lookup, join_salted
from outreach.sources.storage import materialize, materialize_result

_DIGITS_EXPR = "regexp_replace(span.value, '[^0-9]', '')"
# Luhn checksum: from the right, double every second digit and sum the digits of the result.
_LUHN_CHECK_EXPR = """aggregate(
    transform(split(reverse(digits), ''), (digit, k) ->
        int(if(k % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
    0, (total, digit) -> total + digit) % 10 = 0"""


@dataclass(frozen=True)
class _IdentifierRule:
    """A regex with a cheap SQL prefilter (`possible`) and a SQL check of each `span` (`valid`)."""

    pattern: str
    possible: str = "true"
    valid: str = "true"


# The possessive quantifiers and lookbehinds don't change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_IDENTIFIER_RULES = {
    "email": _IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    "ip": _IdentifierRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "has_digit",
        "forall(split(span.value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": _IdentifierRule(
        r"[0-9](?:[ -]?[0-9])++",
        "has_digit",
        let(
            "digits",
            _DIGITS_EXPR,
            f"if(length(digits) BETWEEN 14 AND 19, {_LUHN_CHECK_EXPR}, false)",
        ),
    ),
    "phone": _IdentifierRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        f"{_DIGITS_EXPR} RLIKE '^.{{10,15}}$'",
    ),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_RULES)

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = _TERM_CHAR_PATTERN + "+"
_TERMS_EXPR = f"regexp_extract_all(lower(text), {literal(_TERM_PATTERN)}, 0)"
_COOCCURRENCE_AGGS = "count(*) AS texts", "sum(copies) AS joint_docs"
# Limits for a broader term: maximum distance in words from the term it subsumes, minimum number of
# distinct texts with both, and maximum document frequency (above which it counts as a stop word).
_NEARBY_WORDS = 5
_MIN_SUBSUMING_TEXTS = 2
_MAX_BROADER_SHARE = 0.2
# A text is treated as a list (e.g. a directory) if its entity and candidate term counts both
# exceed this.
_LIST_LENGTH = 16


@dataclass(frozen=True)
class PrivacySettings:
    """Settings for which entities to protect and how much disclosure risk to allow.

    `protected` lists names to protect in addition to email addresses, IP addresses, and card and
    phone numbers. A term is scored against every entity it co-occurs with in at least `min_texts`
    distinct texts. `generalise` maps a SQL expression for a lower-case term to one for a broader
    term or null, such as a taxonomy lookup. `smoothing` is the number of pseudo-documents added for
    each term, which mention an entity at the corpus-wide rate.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    protected: Sequence[str] = ()
    generalise: Callable[[str], str] | None = None
    smoothing: float = 0.5

    def __post_init__(self) -> None:
        if (
            not 0 < self.max_disclosure <= 1
            or self.min_texts < 1
            or not all(self.protected)
        ):
            raise ValueError(
                "Need a disclosure in (0, 1], at least one text and no empty name"
            )
        if self.smoothing < 0:
            raise ValueError("smoothing must not be negative")


def sanitise(
    docs: DataFrame, settings: PrivacySettings = PrivacySettings()
) -> DataFrame:
    """Return `doc_id`, the sanitised `text` and the replaced `spans` for each input row.

    Spans have `start`, `end`, `kind` and `replacement`. They are ordered by start and then by kind:
    email, ip, card, phone, name, term. Spans of different kinds may overlap. Texts without a
    protected entity are unchanged, and a null text is treated as empty. Ids don't affect the result
    and may be null or duplicated. Texts are never truncated, a term exactly at the threshold is
    replaced, and empty input produces no rows.
    """
    texts = select_texts(docs)
    annotated = texts.selectExpr(
        "*", f"{_entity_spans_expr(settings.protected)} AS spans"
    )
    pii_texts = annotated.filter("size(spans) > 0").selectExpr(
        "*", "unhex(sha2(text, 256)) AS text_key"
    )
    pii_texts = materialize(pii_texts, "exposed")
    disclosing_spans = materialize_result(
        docs.sparkSession,
        "revealing",
        lambda: _find_disclosing_spans(texts, pii_texts, settings),
    )
    output_span_expr = "struct(span.start, span.end, span.kind, span.replacement)"
    redacted = (
        join_salted(pii_texts, disclosing_spans, ["text_key"], "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "sort_array(concat(spans, coalesce(terms, array()))) AS spans",
        )
        .selectExpr(
            "doc_id",
            f"{replace_spans('text', 'spans', 'span.replacement')} AS text",
            f"transform(spans, span -> {output_span_expr}) AS spans",
        )
    )
    # Most texts contain no PII and bypass the shuffle.
    clean_texts = annotated.filter("size(spans) = 0").selectExpr(
        "doc_id", "text", "array() AS spans"
    )
    return redacted.unionByName(clean_texts)


def _span(order: int, kind: str, replacement: str, entity: str) -> str:
    """Build the SQL struct for a `span`, with its fields in sort-key order."""
    fields = {"end": "span.end", "kind": literal(kind), "replacement": replacement}
    return struct_expr(start="span.start", order=str(order), **fields, entity=entity)


def _entity_spans_expr(protected_names: Sequence[str]) -> str:
    rules = dict(_IDENTIFIER_RULES)
    if protected_names:
        names_pattern = "|".join(
            map(re.escape, sorted(protected_names, key=len, reverse=True))
        )
        rules["name"] = _IdentifierRule(
            f"(?iu)(?<!{_TERM_CHAR_PATTERN})(?:{names_pattern})(?!{_TERM_CHAR_PATTERN})"
        )
    span_exprs = []
    for order, (kind, rule) in enumerate(rules.items()):
        value = _DIGITS_EXPR if kind in ("card", "phone") else "lower(span.value)"
        span = _span(order, kind, f"'[{kind.upper()}]'", f"xxhash64({order}, {value})")
        valid_spans = (
            f"filter({find_spans('text', rule.pattern)}, span -> {rule.valid})"
        )
        span_exprs.append(
            f"if({rule.possible}, transform({valid_spans}, span -> {span}), array())"
        )
    return let("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(span_exprs)})")


def _find_disclosing_spans(
    texts: DataFrame, pii_texts: DataFrame, settings: PrivacySettings
) -> DataFrame:
    """Return the spans of disclosing terms, as `terms`, for each distinct text that has any."""
    distinct_texts = aggregate(
        pii_texts,
        ["text_key"],
        "count(*) AS copies",
        "first(text) AS text",
        "first(spans) AS spans",
    )
    distinct_texts = materialize(distinct_texts, "different")
    mentions = materialize(_find_entity_mentions(distinct_texts, settings), "mentions")
    candidate_texts = distinct_texts.join(mentions, "text_key", "left_semi")
    total_docs = max(texts.count(), 1)
    text_terms = materialize(
        _explode_terms(candidate_texts, settings, "text_key", "copies"), "uses"
    )
    doc_frequencies = aggregate(
        _explode_terms(texts, settings), ["term"], "count(*) AS term_docs"
    )
    term_stats = aggregate(text_terms, ["term"], *_COOCCURRENCE_AGGS).join(
        doc_frequencies, "term"
    )
    term_stats = materialize(term_stats, "terms")
    risky_terms = materialize(
        _find_risky_terms(text_terms, term_stats, mentions, total_docs, settings),
        "risky",
    )

    # Skip terms already masked by an entity span: they end at or before the running maximum end.
    word_spans = find_spans("text", _TERM_PATTERN)
    term_spans = f"zip_with({word_spans}, {_TERMS_EXPR}, (s, term) -> struct(s.start, s.end, term))"
    entity_spans = "transform(spans, s -> struct(s.start, s.end, string(NULL) AS term))"
    window_spec = "PARTITION BY text_key ORDER BY start"
    window_frame = (
        f"ROWS BETWEEN {_NEARBY_WORDS} PRECEDING AND {_NEARBY_WORDS} FOLLOWING"
    )
    occurrences = (
        distinct_texts.join(risky_terms, "text_key", "left_semi")
        .selectExpr("text_key", f"inline(concat({entity_spans}, {term_spans}))")
        .join(
            risky_terms.selectExpr("*", "true AS is_risky"),
            ["text_key", "term"],
            "left",
        )
        .selectExpr(
            "*", f"max(if(term IS NULL, end, 0)) OVER ({window_spec}) AS masked_to"
        )
        .filter("`end` > masked_to")
        .selectExpr(
            "*", f"collect_list(term) OVER ({window_spec} {window_frame}) AS nearby"
        )
        .filter("is_risky")
        .selectExpr("text_key", "term", "struct(start, end) AS span", "nearby")
    )
    occurrences = materialize(occurrences, "occurrences")
    subsuming_terms = _find_subsuming_terms(
        occurrences, term_stats, risky_terms, total_docs
    )
    generalised_expr = (
        settings.generalise("term") if settings.generalise else "string(NULL)"
    )
    unsafe_terms = risky_terms.selectExpr(
        "text_key", "term AS given", "true AS is_unsafe"
    )
    replacement_candidates = (
        occurrences.join(subsuming_terms, ["text_key", "term"], "left")
        .selectExpr("*", f"{generalised_expr} AS given")
        .join(unsafe_terms, ["text_key", "given"], "left")
    )
    replacement = "coalesce(if(is_unsafe, NULL, given), broader, '[REMOVED]')"
    span = _span(len(_IDENTIFIER_RULES) + 1, "term", replacement, "bigint(NULL)")
    return aggregate(
        replacement_candidates, ["text_key"], f"collect_list({span}) AS terms"
    )


def _explode_terms(
    texts: DataFrame, settings: PrivacySettings, *keep_columns: str
) -> DataFrame:
    """Return one row per distinct `term` in each text, including the terms' generalisations."""
    terms_expr = f"array_distinct({_TERMS_EXPR})"
    if settings.generalise:
        generalised_expr = (
            f"array_compact(transform(terms, term -> {settings.generalise('term')}))"
        )
        terms_expr = let("terms", terms_expr, f"array_union(terms, {generalised_expr})")
    return texts.selectExpr(*keep_columns, f"explode({terms_expr}) AS term")


def _find_subsuming_terms(
    occurrences: DataFrame,
    term_stats: DataFrame,
    risky_terms: DataFrame,
    total_docs: int,
) -> DataFrame:
    """Return the most specific safe broader term for each text and risky term.

    The broader term must occur near the risky term in every text where that term is risky.
    """
    text_counts = aggregate(occurrences, ["term"], "count(DISTINCT text_key) AS texts")
    text_counts = text_counts.filter(f"texts >= {_MIN_SUBSUMING_TEXTS}").join(
        term_stats.drop("texts"), "term"
    )
    neighbours = occurrences.selectExpr(
        "text_key", "term", "explode(nearby) AS broader"
    ).distinct()
    broader_terms = term_stats.filter(f"term_docs <= {_MAX_BROADER_SHARE * total_docs}")
    broader_terms = broader_terms.selectExpr(
        "term AS broader", "term_docs AS broader_docs"
    )
    pair_keys = ["term", "broader"]
    pair_counts = aggregate(neighbours, pair_keys, "count(*) AS texts")
    consistent_pairs = materialize(
        pair_counts.join(text_counts, ["term", "texts"]), "companions"
    )
    subsuming_terms = join_salted(consistent_pairs, broader_terms, ["broader"], "term")
    safe_neighbours = neighbours.join(
        risky_terms.toDF("text_key", "broader"), ["text_key", "broader"], "left_anti"
    )
    candidates = join_salted(
        safe_neighbours,
        subsuming_terms.filter("broader_docs > term_docs"),
        pair_keys,
        "text_key",
        keys=neighbours,
    )
    return aggregate(
        candidates,
        ["text_key", "term"],
        "min(struct(broader_docs, broader)).broader AS broader",
    )


def _find_entity_mentions(
    distinct_texts: DataFrame, settings: PrivacySettings
) -> DataFrame:
    """Return (text, entity) pairs with each entity's document frequency.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. This avoids a cross product of addresses and words for a duplicated
    address list.
    """
    mentions = distinct_texts.selectExpr(
        "text_key", "copies", "explode(array_distinct(spans.entity)) AS entity"
    )
    entities = aggregate(
        mentions,
        ["entity"],
        "count(*) AS texts",
        "sum(copies) AS entity_docs",
        "bit_xor(xxhash64(text_key)) AS holders",
    ).filter(f"texts >= {settings.min_texts}")
    representatives = aggregate(
        entities, ["holders", "entity_docs"], "min(entity) AS entity"
    )
    return join_salted(
        mentions.drop("copies"), representatives.drop("holders"), ["entity"], "text_key"
    )


def _find_risky_terms(
    text_terms: DataFrame,
    term_stats: DataFrame,
    mentions: DataFrame,
    total_docs: int,
    settings: PrivacySettings,
) -> DataFrame:
    """Return each text's terms and generalisations that reach the threshold for an entity in it."""
    # The threshold is equivalent to p(e | t) >= p(e) ^ (1 - threshold). Before the join, prune terms
    # that miss it even for the rarest possible entity, counting all their documents with any entity.
    exponent = literal(1.0 - settings.max_disclosure)
    smoothing = literal(float(settings.smoothing))

    def build_disclosure_condition(entity_docs: str = "entity_docs") -> str:
        prior = f"{entity_docs} / {total_docs}"
        posterior = f"(joint_docs + {smoothing} * {prior}) / (term_docs + {smoothing})"
        is_associated = (
            f"texts >= {settings.min_texts} AND joint_docs / term_docs > {prior}"
        )
        return f"{is_associated} AND {posterior} >= pow({prior}, {exponent})"

    candidates = term_stats.filter(
        build_disclosure_condition(str(settings.min_texts))
    ).select("term", "term_docs")
    text_terms = materialize(
        join_salted(text_terms, candidates, ["term"], "text_key"), "suspect_uses"
    )
    term_heavy_texts, entity_heavy_texts = (
        df.groupBy("text_key").count().filter(f"count > {_LIST_LENGTH}").drop("count")
        for df in (text_terms, mentions)
    )
    list_texts = materialize(
        term_heavy_texts.join(entity_heavy_texts, "text_key"), "lists"
    )

    def exclude_lists(df: DataFrame) -> DataFrame:
        return df.join(list_texts, "text_key", "left_anti")

    cooccurrences = join_salted(
        exclude_lists(text_terms), exclude_lists(mentions), ["text_key"], "term"
    )
    cooccurrences = materialize(cooccurrences, "meetings")
    pairs = aggregate(
        cooccurrences,
        ["entity", "term", "entity_docs", "term_docs"],
        *_COOCCURRENCE_AGGS,
    )
    risky_list_terms = cooccurrences.select("text_key", "term").limit(0)
    if not list_texts.isEmpty():
        list_dfs = (
            df.join(list_texts, "text_key", "left_semi")
            for df in (text_terms, mentions)
        )
        pairs, risky_list_terms = _add_list_cooccurrences(
            pairs, *list_dfs, build_disclosure_condition()
        )
    disclosing_pairs = pairs.filter(build_disclosure_condition()).select(
        "entity", "term"
    )
    risky_terms = join_salted(
        cooccurrences, disclosing_pairs, ["entity", "term"], "text_key"
    )
    return risky_terms.select("text_key", "term").union(risky_list_terms).distinct()


def _add_list_cooccurrences(
    pairs: DataFrame,
    text_terms: DataFrame,
    mentions: DataFrame,
    disclosure_condition: str,
) -> tuple[DataFrame, DataFrame]:
    """Return `pairs` with co-occurrences in list texts added, and the risky terms of those lists.

    An entity and a term co-occur in exactly the lists that contain both, so co-occurrences are
    counted per pair of list sets rather than per entity and term. For example, two directories of
    the same people produce a single such pair.
    """
    list_set_hash = "bit_xor(xxhash64(text_key))"
    entities = aggregate(
        mentions, ["entity", "entity_docs"], f"{list_set_hash} AS entity_lists"
    )
    terms = aggregate(
        text_terms, ["term", "term_docs"], f"{list_set_hash} AS term_lists"
    )
    entities = materialize(entities, "listed_entities")
    terms = materialize(terms, "listed_terms")
    entity_memberships = join_salted(
        mentions, entities.drop("entity_docs"), ["entity"], "text_key"
    )
    term_memberships = join_salted(
        text_terms, terms.drop("term_docs"), ["term"], "text_key"
    )
    shared_lists = join_salted(
        term_memberships.select("text_key", "copies", "term_lists").distinct(),
        entity_memberships.select("text_key", "entity_lists").distinct(),
        ["text_key"],
        "term_lists",
    )
    shared_lists = materialize(shared_lists, "shared_lists")
    set_keys = ["entity_lists", "term_lists"]
    overlaps = materialize(
        aggregate(shared_lists, set_keys, *_COOCCURRENCE_AGGS), "overlaps"
    )

    pairs = join_lookup(pairs, entities.drop("entity_docs"), ["entity"], "term")
    pairs = join_lookup(pairs, terms.drop("term_docs"), ["term"], "entity")
    pairs = join_lookup(
        pairs, overlaps.toDF(*set_keys, "lists", "list_docs"), set_keys, "entity, term"
    )
    pairs = pairs.selectExpr(
        *("entity", "term", "entity_docs", "term_docs", *set_keys),
        "texts + coalesce(lists, 0) AS texts",
        "joint_docs + coalesce(list_docs, 0) AS joint_docs",
    )
    pairs = materialize(pairs, "pairs")

    # Among entities in the same set of lists, the rarest has the highest disclosure risk.
    rarest_entities = aggregate(
        entities, ["entity_lists"], "min(entity_docs) AS entity_docs"
    )
    list_pairs = join_salted(
        terms, overlaps.join(rarest_entities, "entity_lists"), ["term_lists"], "term"
    )
    disclosing_dfs = [
        df.filter(disclosure_condition).select("term", *set_keys).dropna()
        for df in (pairs, list_pairs)
    ]
    risky_terms = join_salted(
        disclosing_dfs[0].union(disclosing_dfs[1]), shared_lists, set_keys, "term"
    )
    return pairs, risky_terms.select("text_key", "term")
