"""Synthetic findings for training the secret classifier until reviewed findings are available.

All values come from a seeded random generator, and none is a real credential.
"""

import random
import string
import textwrap
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanflow.llm.secret_scan import (
    CLOUD_KEY_PREFIXES,
    DICTIONARY,
    FINDINGS_SCHEMA,
    KEYWORDS,
    TOKEN_PREFIXES,
)
from loanflow.session import create_small_dataframe

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# Field names that precede credentials, and those that precede random-looking non-secret values.
_SECRET_FIELD_NAMES = (
    "token",
    "access_token",
    "auth token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "password",
    "db_password",
    "passwd",
    "private key",
    "credentials",
    "Authorization: Bearer",
)
_PASSWORD_FIELD_NAMES = ("password", "db_password", "passwd", "pwd")
_NON_SECRET_FIELD_NAMES = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "revision",
    "request_id",
    "uuid",
    "trace id",
    "build",
    "version",
    "public key",
    "image",
    "fingerprint",
)
_PATHS = (
    "config/app.yaml",
    ".env",
    "src/client.py",
    "docs/guide.md",
    "forum",
    "web",
    "",
    None,
)
_SAMPLE_PATHS = ("tests/fixtures.py", "examples/demo.js", "package-lock.json")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings: credentials, digests, identifiers and placeholders."""
    draw = random.Random(seed)
    rows = [_generate_finding(draw) for _ in range(count)]
    return create_small_dataframe(spark, rows, FINDINGS_SCHEMA).coalesce(1)


def _generate_finding(draw: random.Random) -> tuple[str, str, str, str | None, bool]:
    if draw.random() < 0.25:
        return _generate_password_finding(draw)
    all_names = _SECRET_FIELD_NAMES + _NON_SECRET_FIELD_NAMES
    generate_value, field_names, is_secret = draw.choice(
        (
            (_generate_random_token, _SECRET_FIELD_NAMES, True),
            (_generate_random_token, _SECRET_FIELD_NAMES, True),
            (_generate_password, _SECRET_FIELD_NAMES, True),
            (_generate_provider_key, (), True),
            (_generate_prefixed_key, draw.choice(((), (), all_names)), True),
            (_generate_prefixed_placeholder, draw.choice(((), all_names)), False),
            (_generate_random_token, _NON_SECRET_FIELD_NAMES, False),
            (_generate_digest, (), False),
            (_generate_identifier, draw.choice(((), all_names)), False),
            (_generate_placeholder, _SECRET_FIELD_NAMES, False),
        )
    )
    value = generate_value(draw)
    before = f"{_generate_prose(draw)} "
    after = f" {_generate_prose(draw)}"
    if is_secret and draw.random() < 0.03:
        value = _generate_pem_body(draw)
        before = f"{before}-----BEGIN PRIVATE KEY-----\n"
        after = f"\n-----END PRIVATE KEY-----{after}"
    elif field_names is _SECRET_FIELD_NAMES and draw.random() < 0.15:
        before += f"https://{draw.choice(DICTIONARY)}:"
        after = f"@{draw.choice(DICTIONARY)}.example.com{after}"
    elif field_names:
        quote = draw.choice(('"', "'", ""))
        before += (
            draw.choice(field_names) + draw.choice((" = ", "=", ": ", " ")) + quote
        )
        after = quote + after
    paths = _PATHS if is_secret and draw.random() < 0.7 else _PATHS + _SAMPLE_PATHS
    return value, before, after, draw.choice(paths), is_secret


def _generate_password_finding(
    draw: random.Random,
) -> tuple[str, str, str, str | None, bool]:
    """Generate a weak password, passphrase, or non-secret code or prose after a credential name."""
    all_names = _SECRET_FIELD_NAMES + _PASSWORD_FIELD_NAMES
    operators = (" = ", "=", ": ")
    quotes = ('"', "'")
    optional_quotes = (*quotes, "", "")
    generate_value, field_names, operators, quotes, is_secret = draw.choice(
        (
            (_generate_weak_password, all_names, operators, optional_quotes, True),
            (_generate_weak_password, all_names, operators, optional_quotes, True),
            (
                _generate_word,
                _PASSWORD_FIELD_NAMES,
                (" = ", "="),
                optional_quotes,
                True,
            ),
            (_generate_passphrase, all_names, operators, quotes, True),
            (_generate_non_secret_value, all_names, operators, optional_quotes, False),
            (_generate_non_secret_value, all_names, operators, optional_quotes, False),
            (_generate_prose_word, all_names, (": ",), ("",), False),
            (_generate_instruction, all_names, operators, quotes, False),
        )
    )
    quote = draw.choice(quotes)
    before = f"{_generate_prose(draw)} {draw.choice(field_names)}{draw.choice(operators)}{quote}"
    return (
        generate_value(draw),
        before,
        f"{quote} {_generate_prose(draw)}",
        draw.choice(_PATHS),
        is_secret,
    )


def _generate_string(draw: random.Random, alphabet: Sequence[str], length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))


def _generate_prose(draw: random.Random) -> str:
    words = (
        _generate_string(draw, string.ascii_lowercase, draw.randint(2, 9))
        for _ in range(6)
    )
    return " ".join(
        draw.choice(DICTIONARY) if draw.random() < 0.3 else word for word in words
    )


def _generate_digest(draw: random.Random) -> str:
    if draw.random() < 0.2:
        return str(uuid.UUID(int=draw.getrandbits(128)))
    return _generate_string(
        draw, draw.choice((_HEX, _HEX, _HEX.upper())), draw.choice((16, 32, 40, 64))
    )


def _generate_random_token(draw: random.Random) -> str:
    if draw.random() < 0.5:
        return _generate_digest(draw)
    alphabets = (
        _BASE62,
        _BASE62 + "+/",
        _BASE62 + "-_",
        _BASE62.upper(),
        _BASE62.lower(),
    )
    return _generate_string(draw, draw.choice(alphabets), draw.randint(16, 88))


def _generate_provider_key(draw: random.Random) -> str:
    prefix = draw.choice(
        ("", _generate_string(draw, string.ascii_lowercase, 3) + draw.choice("_-"))
    )
    return prefix + _generate_string(
        draw, _BASE62 + draw.choice(("", "+/")), draw.randint(24, 64)
    )


def _generate_prefixed_key(draw: random.Random) -> str:
    if draw.random() < 0.4:
        return draw.choice(CLOUD_KEY_PREFIXES) + _generate_string(
            draw, _BASE62.upper(), 16
        )
    return draw.choice(TOKEN_PREFIXES) + _generate_random_token(draw)


def _generate_prefixed_placeholder(draw: random.Random) -> str:
    if draw.random() < 0.3:
        return draw.choice(CLOUD_KEY_PREFIXES) + draw.choice("X0") * 16
    filler = draw.choice("xX0") * draw.randint(16, 40)
    return draw.choice(TOKEN_PREFIXES) + draw.choice(
        (filler, _generate_identifier(draw))
    )


def _generate_pem_body(draw: random.Random) -> str:
    return textwrap.fill(
        _generate_string(draw, _BASE62 + "+/", draw.randint(64, 1700)), 64
    )


def _generate_password(draw: random.Random) -> str:
    alphabet = draw.choice((_BASE62 + "!#$%&*?@", draw.choice((_HEX, string.digits))))
    return _generate_string(draw, alphabet, draw.randint(8, 20))


def _generate_word(draw: random.Random) -> str:
    return _generate_string(draw, string.ascii_lowercase, draw.randint(3, 8))


def _generate_weak_password(draw: random.Random) -> str:
    if draw.random() < 0.5:
        return _generate_password(draw)[: draw.randint(4, 7)]
    return draw.choice((str.lower, str.capitalize))(_generate_word(draw)) + str(
        draw.randint(0, 30)
    )


def _generate_passphrase(draw: random.Random) -> str:
    words = [_generate_word(draw) for _ in range(draw.randint(2, 6))]
    suffix = draw.choice(("", "", "!", f" {draw.randint(0, 99)}"))
    return (
        draw.choice((str.lower, str.lower, str.capitalize, str.title))(" ".join(words))
        + suffix
    )


def _generate_non_secret_value(draw: random.Random) -> str:
    if draw.random() < 0.6:
        keyword = draw.choice((str.lower, str.capitalize, str.upper))(
            draw.choice(KEYWORDS)
        )
        return keyword + draw.choice(("", "", ",", ";", ")"))
    name = draw.choice(DICTIONARY)
    filler = draw.choice("xX*.-?") * draw.randint(1, 7)
    code = draw.choice(("%s", "{}", "{", "[", ")", "|", f"{name}()"))
    return draw.choice((filler, code, f"<{name}>", f"${name.upper()}"))


def _generate_prose_word(draw: random.Random) -> str:
    word = draw.choice(
        (_generate_word(draw), _generate_word(draw)[:2], draw.choice(DICTIONARY))
    )
    return draw.choice((str.lower, str.capitalize))(word) + draw.choice(
        ("", "", ",", ".")
    )


def _generate_instruction(draw: random.Random) -> str:
    words = draw.choices(DICTIONARY, k=draw.randint(2, 4))
    words.insert(1, draw.choice(("your", "the", "a", "is", "not", "goes")))
    return draw.choice((str.lower, str.capitalize))(" ".join(words))


def _generate_identifier(draw: random.Random) -> str:
    words = draw.choices(DICTIONARY, k=draw.randint(2, 5)) + draw.choice(
        ([], ["v2"], ["2024"])
    )
    if draw.random() < 0.4:
        return "".join(word.capitalize() for word in words)
    return draw.choice((str.lower, str.upper))(draw.choice("_-/.").join(words))


def _generate_placeholder(draw: random.Random) -> str:
    length = draw.randint(8, 40)
    name = _generate_identifier(draw)
    sequence = (draw.choice((string.digits, string.ascii_lowercase, _HEX)) * 4)[:length]
    return draw.choice(
        (draw.choice("xX0*") * length, sequence, f"<{name}>", f"${{{name}}}")
    )
