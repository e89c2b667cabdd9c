"""Candidate extraction and features for separating real secrets from false positives."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from outreach.functions.sql import array_expr, let, literal, struct_expr
from outreach.llm.spans import excerpt, find_spans, with_excerpts

# Words commonly found in identifiers, placeholders and paths.
DICTIONARY = """
    access account admin api app auth build cache change class client code com config connection
    content create data default demo dummy env error event example factory fake false file from get
    handler here hidden home http image index info insert item key lib list load local main manager
    message model name new node none null number object page password path placeholder private
    project public python read redacted release replace report request response sample secret self
    server service session set setting source src static store string system test the this token
    true type update user util value version view with word write your
""".split()

_CREDENTIAL_WORDS = (
    "pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth|credentials?|bearer"
)
# Suffixes of names that hold metadata about a credential rather than the credential itself.
_DESCRIPTOR_WORDS = (
    "file|path|dir|url|uri|name|type|length|size|count|ttl|timeout|header|algorithm"
)
_CHECKSUM_WORDS = (
    r"sha[0-9]*|md5|hash|checksum|digest|integrity|commit|revision|etag|uuid|guid|id"
)
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
# Published prefixes of cloud, code-hosting, payment and chat tokens, and of PEM blocks and JWTs.
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|xox[abprs]-|eyJ|-----BEGIN"
CONTEXT_CHARACTERS = 40


class _SecretPattern(NamedTuple):
    """Regexes for one secret format: its prefix (`lead`), its `value` and a prefilter (`sign`)."""

    lead: str
    value: str
    sign: str = ""


# Names are matched only from their first character, which keeps matching linear in time.
_SEPARATOR_PATTERN = r"""["']?+\]?+[ \t]*+[=:]"""
_CREDENTIAL_NAME_PATTERN = rf"(?=[\w.-]*?(?i:{_CREDENTIAL_WORDS}))[\w.-]++"
_ASSIGNMENT_PATTERN = rf"(?<![\w.-])(?=[\w.-]++{_SEPARATOR_PATTERN}){_CREDENTIAL_NAME_PATTERN}{_SEPARATOR_PATTERN}[=>]?+[ \t]*+"
_NAME_PREFIX_PATTERN = (
    rf"(?:{_ASSIGNMENT_PATTERN}|(?<![\w.-])--{_CREDENTIAL_NAME_PATTERN}[ \t]++(?!-))"
)
# An unquoted value continues past a comma, semicolon or ampersand unless another setting follows.
_UNQUOTED_VALUE_PATTERN = (
    r"""(?:[^\s"',;&<]++|<(?!/)|[,;&](?![\s"']|$|[\w.-]++[=:]))++"""
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_PRIVATE_KEY_PATTERN = r"-----BEGIN (?=[A-Z ]*?PRIVATE KEY)[A-Z ]++-----(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----"
_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{20})(?:eyJ[\w-]++\.[\w-]++\.[\w-]++"
    r"|(?=A[KS]IA|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++"
    # After a credential name, an equals sign is a separator rather than base64 padding.
    rf"""(?:(?<!(?i:{_CREDENTIAL_WORDS}))={{1,2}}+(?![\w"']))?)"""
)
# Each pattern is matched separately so that candidates nested inside another match are not missed.
_SECRET_PATTERNS = (
    _SecretPattern(
        rf"""{_NAME_PREFIX_PATTERN}["']""",
        rf"""{_QUOTED_VALUE_PATTERN}|[^\s"']++""",
        "[=:]|--",
    ),
    _SecretPattern(_NAME_PREFIX_PATTERN, _UNQUOTED_VALUE_PATTERN, "[=:]|--"),
    _SecretPattern(
        rf"<{_CREDENTIAL_NAME_PATTERN}>\s*+",
        r"[^<\s]++(?:[ \t]++[^<\s]++)*+(?=\s*+</)",
        "</",
    ),
    _SecretPattern(r"://[^\s:/@]*+:", r"[^\s/@]++(?:@[^\s/@]++(?=@))*+(?=@)", "://"),
    _SecretPattern("", f"{_PRIVATE_KEY_PATTERN}|{_TOKEN_PATTERN}"),
)


def candidates(text: str) -> str:
    """Return SQL for the candidate spans in `text`, with `value`, `before` and `after` fields.

    Candidates are values of any length bound by an assignment, flag or tag to a name containing a
    word such as `password`; passwords in URLs; private key blocks; and runs of 20 or more token
    characters that are not plain words. A quoted value extends to its closing quote.
    Spans are sorted by start offset, longest first on ties. `before` always includes the full
    name, and alignment whitespace before the value is collapsed to a single space.
    """

    def match_spans(pattern: _SecretPattern) -> str:
        prefix = f"regexp_extract(hit.value, {literal('^' + pattern.lead)}, 0)"
        span = struct_expr(
            start="hit.start + length(lead)", negated="-hit.end", lead="lead"
        )
        matches = find_spans("content", f"{pattern.lead}(?:{pattern.value})")
        value_spans = f"transform({matches}, hit -> {let('lead', prefix, span)})"
        return f"if(content RLIKE {literal(pattern.sign)}, {value_spans}, array())"

    # Deduplicate equal spans by keeping the last in sort order, which has the name prefix.
    equals_next = (
        f"get(hits, k + 1).{field} <=> span.{field}" for field in ("start", "negated")
    )
    is_last = f"NOT ({' AND '.join(equals_next)})"
    left_context = excerpt(f"greatest(opening - {CONTEXT_CHARACTERS}, 0)", "opening")
    context_length = f"greatest({CONTEXT_CHARACTERS}, length(lead))"
    before = let(
        "lead",
        _collapse_whitespace("span.lead"),
        f"right(concat({left_context}, lead), {context_length})",
    )
    candidate = struct_expr(
        start="span.start",
        end="-span.negated",
        value=excerpt("span.start", "-span.negated"),
        before=let("opening", "span.start - length(span.lead)", before),
        after=excerpt("-span.negated", f"{CONTEXT_CHARACTERS} - span.negated"),
    )
    unique_candidates = (
        f"transform(filter(hits, (span, k) -> {is_last}), span -> {candidate})"
    )
    sorted_spans = (
        f"sort_array(concat({', '.join(map(match_spans, _SECRET_PATTERNS))}))"
    )
    body = f"if(size(hits) = 0, array(), {with_excerpts('content', unique_candidates)})"
    return let("content", text, let("hits", sorted_spans, body))


def _collapse_whitespace(text: str) -> str:
    whitespace_pattern = literal(r"[ \t]+")
    return f"regexp_replace({text}, {whitespace_pattern}, ' ')"


def features(finding: str, path: str, dictionary: Sequence[str]) -> str:
    """Return SQL for the feature vector of the struct `finding` (`value`, `before`, `after`)."""
    value, before, after = (
        f"{finding}.{field}" for field in ("value", "before", "after")
    )
    before = _collapse_whitespace(before)

    def match_ratio(pattern: str) -> str:
        return (
            f"regexp_count({value}, {literal(pattern)}) / greatest(length({value}), 1)"
        )

    def has_match(text: str, pattern: str) -> str:
        return f"int(coalesce({text}, '') RLIKE {literal(pattern)})"

    def word_pattern(words: str) -> str:
        return f"(?i)(?<![a-z])(?:{words})(?![a-z])"

    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    unmatched_length = (
        f"length(regexp_replace({value}, {literal(f'(?i){dictionary_pattern}')}, ''))"
    )
    length_features = [f"length({value})", f"size(array_distinct(split({value}, '')))"]
    transition_features = [
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio("[0-9](?=[0-9])"),
        match_ratio("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    lexical_features = [
        f"1 - {unmatched_length} / greatest(length({value}), 1)",
        has_match(value, f"^(?:{_ISSUER_PREFIXES})"),
        has_match(
            value, r"^(?:\$[{(]|\$[A-Za-z_]+$|[%<{\[].*[%>}\]]$|[A-Za-z_.]++[(\[])"
        ),
        has_match(value, f"(?i){_EXAMPLE_WORDS}|x{{6}}"),
    ]
    path_features = [
        has_match(path, word_pattern("tests?|spec|fixtures?|docs?|examples?|readme")),
        has_match(path, word_pattern("env|config|settings|credentials|secrets|deploy")),
        has_match(path, word_pattern("lock|sum|vendor|dist|assets")),
    ]
    name = f"regexp_extract({before}, {literal(r'(?<![\w.-])([\w.-]++)\W{1,8}$')}, 1)"
    name = f"regexp_replace({name}, '(?<=[a-z])(?=[A-Z])', '_')"
    in_url = has_match(before, r"://[^\s/]*+:$")
    context_features = [
        f"greatest({has_match(name, f'(?i)(?:{_CREDENTIAL_WORDS})(?![a-z])')}, {in_url})",
        has_match(name, word_pattern(_DESCRIPTOR_WORDS) + "$"),
        has_match(name, word_pattern(_CHECKSUM_WORDS) + "$"),
        has_match(before, rf"""{_SEPARATOR_PATTERN}[=>]?+ ?["']?$"""),
        has_match(before, "base64,$"),
        has_match(f"concat_ws(' ', {before}, {after})", word_pattern(_EXAMPLE_WORDS)),
    ]
    return array_expr(
        f"double({expr})"
        for expr in length_features
        + transition_features
        + lexical_features
        + path_features
        + context_features
    )
