"""Synthetic training data for the secret scanner, for teams with no triaged findings of their own.

All values are randomly generated in published formats. None is, or ever was, a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.draws import random_position
from outreach.functions.sql import array_expr, literal, struct_expr
from outreach.llm.secret_features import CONTEXT_CHARACTERS, DICTIONARY

_HEX = string.digits + "abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_CREDENTIAL_NAMES = (
    "password",
    "DB_PASS",
    "passwd",
    "token",
    "TOKEN_2",
    "api_key",
    "clientSecret",
)
_NON_CREDENTIAL_NAMES = (
    "author",
    "keywords",
    "passenger",
    "tokenizer",
    "key_file",
    "auth_url",
    "token_ttl",
)
# Common non-secret values of settings and parameters.
_PLAIN_VALUES = (
    "true",
    "False",
    "None",
    "null",
    "str",
    "int",
    "yes",
    "off",
    "{",
    "...",
    "k",
)
# Trailing characters that get captured with an unquoted value in code or prose.
_VALUE_SUFFIXES = ("(", ")", "):", "))", "]", ":", ".", ".txt")
_CHECKSUM_NAMES = (
    "sha256",
    "sha1",
    "md5",
    "commit",
    "checksum",
    "etag",
    "request_id",
    "integrity",
)
_ASSIGNMENTS = ("=", " = ", ' = "', "='", ": ", '": "')
_PATHS = (
    "web",
    "src/main.py",
    ".env",
    "config/prod.yml",
    "tests/test_api.py",
    "docs/setup.md",
)
_GENERATED_PATHS = (
    "package-lock.json",
    "go.sum",
    "vendor/bundle.js",
    "assets/logo.svg",
)


def generate_synthetic_findings(
    spark: SparkSession, per_kind: int = 150, seed: int = 42
) -> DataFrame:
    """Generate `per_kind` rows per template: `value`, `before`, `after`, `path` and `is_secret`."""
    seeds = count(seed)

    def rand_int(low: int, high: int, key: str = "id") -> str:
        return (
            f"int({random_position(key, next(seeds), str(high - low + 1))} + {low - 1})"
        )

    def choice(options: Sequence[str], key: str = "id") -> str:
        return f"element_at({literal(list(options))}, {rand_int(1, len(options), key)})"

    def one_of(*expressions: str) -> str:
        return f"elt({rand_int(1, len(expressions))}, {', '.join(expressions)})"

    def rand_str(
        options: Sequence[str], low: int, high: int, separator: str = "''"
    ) -> str:
        parts = f"transform(sequence(1, {rand_int(low, high)}), k -> {choice(options, 'id, k')})"
        return f"array_join({parts}, {separator})"

    def concat(*expressions: str) -> str:
        return f"concat({', '.join(expressions)})"

    def rand_name_prefix(names: Sequence[str]) -> str:
        formats = [f"%s{operator}" for operator in _ASSIGNMENTS] + ["--%s ", "<%s>"]
        return f"format_string({choice(formats)}, {choice(names)})"

    syllables = [
        consonant + vowel
        for consonant in "bdhlmnrst"
        for vowel in ("a", "e", "in", "or")
    ]
    base_columns = {
        "prose": concat(
            rand_str(DICTIONARY, 0, 6, "' '"),
            choice([" is ", " and ", ". ", " at ", "\n"]),
        ),
        "named": rand_name_prefix(_CREDENTIAL_NAMES),
        "described": rand_name_prefix(_NON_CREDENTIAL_NAMES),
        "checksum": concat(choice(_CHECKSUM_NAMES), choice([" ", *_ASSIGNMENTS])),
        "hex": one_of(
            rand_str(_HEX, 10, 24),
            rand_str(_HEX, 24, 64),
            rand_str(_HEX.upper(), 16, 64),
        ),
        "opaque": one_of(
            rand_str(_ALPHANUMERIC, 16, 48), rand_str(_ALPHANUMERIC + "+/", 24, 88)
        ),
        "words": rand_str(DICTIONARY, 2, 5, choice(["_", "-", ".", "/", ""])),
        "camel": rand_str([word.title() for word in DICTIONARY], 3, 6),
        "spoken": rand_str(syllables, 3, 10),
        "tail": choice(["", "", "", "", ".", "!!", "***", "&&"]),
        "anywhere": choice(["", "", "", *_PATHS]),
    }
    provider_key = one_of(
        concat(
            choice(["AKIA", "ASIA"]),
            rand_str(string.ascii_uppercase + "234567", 16, 16),
        ),
        # Some AWS access key IDs contain no digits and so resemble an uppercase word.
        concat(choice(["AKIA", "ASIA"]), rand_str(string.ascii_uppercase, 16, 16)),
        concat(
            choice(["ghp_", "glpat-", "sk_live_", "AIza", "xoxb-"]),
            rand_str(_ALPHANUMERIC, 20, 40),
        ),
    )
    jwt = "concat('eyJ', opaque, '.', reverse(opaque), '.', hex)"
    pem_block = concat(
        literal("-----BEGIN PRIVATE KEY-----\n"),
        rand_str(_ALPHANUMERIC + "+/", 40, 400),
        literal("\n-----END PRIVATE KEY-----"),
    )
    user_password = concat(
        "initcap(left(spoken, 8))",
        rand_str(string.digits, 1, 4),
        choice(["", "!", "#", "@"]),
    )
    short_token = concat(
        rand_str(string.ascii_letters, 1, 2),
        rand_str(string.digits, 1, 2),
        rand_str(_ALPHANUMERIC, 2, 4),
    )
    symbol_password = concat(
        short_token, choice(string.punctuation + " ,;"), rand_str(_ALPHANUMERIC, 2, 14)
    )
    uuid = f"concat_ws('-', {', '.join(rand_str(_HEX, size, size) for size in (8, 4, 4, 4, 12))})"
    variable_ref = f"format_string({choice(['${%s}', '<%s>', '{{%s}}', '$%s', '%s()', '[%s]'])}, words)"
    masked_value = f"repeat({choice(['x', 'X', '*', '0', '.'])}, {rand_int(6, 32)})"
    example_key = concat(
        choice(["AKIA", "ghp_"]),
        "upper(left(opaque, 9))",
        choice(["EXAMPLE", "xxxxxxx"]),
    )
    identifier = one_of("words", "upper(words)", "camel", "concat(spoken, tail)")
    placeholder = one_of(variable_ref, f"upper({variable_ref})", masked_value)
    numbered_name = concat(
        one_of("words", "camel", "spoken"), rand_str(string.digits, 1, 4)
    )
    url_path = concat("spoken", "'/'", rand_str(string.digits, 2, 8), "'/'", "words")
    rand_letters = partial(rand_str, string.ascii_letters, 3, 16)
    short_words = [
        casing(word)
        for word in DICTIONARY
        if len(word) < 5
        for casing in (str, str.title)
    ]
    sentence = one_of(
        rand_str(DICTIONARY, 1, 6, "' '"), f"initcap({rand_str(syllables, 1, 4)})"
    )
    term = one_of(
        choice(_PLAIN_VALUES),
        rand_str(string.digits, 1, 3),
        choice(DICTIONARY),
        "words",
    )
    plain_value = one_of(term, sentence, concat(term, choice(_VALUE_SUFFIXES)))
    credential_prefix = "concat(prose, named)"
    checksum_prefix = "concat(prose, checksum)"
    auth_prefix = concat(
        "prose", choice(["Authorization: Bearer ", "postgres://app:", "https://ci:"])
    )

    # Each template is (label, value, preceding text, path).
    templates = [
        (True, provider_key, "prose", "anywhere"),
        (True, provider_key, credential_prefix, "anywhere"),
        (True, one_of(jwt, pem_block), one_of("prose", credential_prefix), "anywhere"),
        (True, "concat(hex, tail)", credential_prefix, "anywhere"),
        (True, "concat(opaque, tail)", credential_prefix, "anywhere"),
        (True, one_of("hex", "opaque", user_password), auth_prefix, "anywhere"),
        (
            True,
            one_of(user_password, rand_str(_ALPHANUMERIC + "!#@", 8, 16)),
            credential_prefix,
            "anywhere",
        ),
        (
            True,
            one_of(short_token, symbol_password),
            one_of(credential_prefix, auth_prefix),
            "anywhere",
        ),
        (True, rand_str(string.ascii_letters, 8, 40), credential_prefix, "anywhere"),
        # Random letters can spell a short word by chance.
        (
            True,
            concat(rand_letters(), choice(short_words), rand_letters()),
            credential_prefix,
            "anywhere",
        ),
        (
            True,
            one_of(rand_str(_HEX, 8, 16), rand_str(string.digits, 6, 16)),
            credential_prefix,
            "anywhere",
        ),
        (True, "opaque", "prose", "anywhere"),
        (
            False,
            rand_str(_ALPHANUMERIC + "+/", 24, 300),
            "'src=\"data:image/png;base64,'",
            "anywhere",
        ),
        (False, plain_value, credential_prefix, "anywhere"),
        (
            False,
            concat(rand_str(syllables, 1, 2), choice(_VALUE_SUFFIXES)),
            credential_prefix,
            "anywhere",
        ),
        (
            False,
            one_of(plain_value, numbered_name, url_path, short_token),
            "concat(prose, described)",
            "anywhere",
        ),
        (False, one_of("hex", "opaque", uuid), checksum_prefix, "anywhere"),
        (
            False,
            one_of("hex", uuid, rand_str(string.digits, 20, 30)),
            "prose",
            "anywhere",
        ),
        (False, "opaque", "prose", choice(_GENERATED_PATHS)),
        (False, "hex", "concat('For example, ', named)", "'docs/setup.md'"),
        (False, identifier, credential_prefix, "anywhere"),
        (False, placeholder, one_of(credential_prefix, auth_prefix), "anywhere"),
        (False, example_key, one_of("prose", credential_prefix), "anywhere"),
        (False, numbered_name, "prose", "anywhere"),
        (
            False,
            one_of("camel", "concat(spoken, initcap(spoken))"),
            "prose",
            "anywhere",
        ),
        (False, url_path, "prose", "anywhere"),
    ]
    findings = [
        struct_expr(
            value=value,
            before=f"right({before}, {CONTEXT_CHARACTERS})",
            after=f"left(concat(' ', prose), {CONTEXT_CHARACTERS})",
            path=path,
            is_secret=literal(label),
        )
        for label, value, before, path in templates
    ]
    base_df = spark.range(per_kind, numPartitions=2)
    base_df = base_df.selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in base_columns.items())
    )
    return base_df.selectExpr(f"inline({array_expr(findings)})")
