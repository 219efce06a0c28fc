"""Synthetic training data for secret detection on a corpus without labeled findings.

Randomly generated credentials and hard negatives are injected into passages from the corpus. They
are then extracted with the scanner's own candidate rules, so training inputs match inference inputs.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from pitchside.llm.columns import text_or_empty
from pitchside.llm.frames import hash_sample
from pitchside.llm.secret_candidates import CANDIDATE_RULES
from pitchside.llm.secret_network import Candidate

_PASSAGE_CHARS = 120
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Key prefixes of well-known services, and typical names of secret and non-secret settings.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
)
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "pass",
        "passphrase",
        "secret",
        "client_secret",
        "token",
    ),
    *(
        "auth_token",
        "api_key",
        "apikey",
        "access_key",
        "private_key",
        "credentials",
        "auth",
    ),
)
_NON_SECRET_NAMES = (
    *(
        "id",
        "name",
        "user",
        "title",
        "version",
        "path",
        "file",
        "host",
        "date",
        "class",
        "type",
    ),
    *(
        "commit",
        "sha256",
        "checksum",
        "etag",
        "request_id",
        "order",
        "email",
        "phone",
        "note",
    ),
)
_WORDS = (
    *(
        "user",
        "account",
        "handler",
        "request",
        "default",
        "value",
        "index",
        "config",
        "server",
    ),
    *(
        "data",
        "report",
        "image",
        "table",
        "manager",
        "update",
        "client",
        "summer",
        "green",
    ),
)
_PLACEHOLDERS = (
    *("********", "xxxxxxxxxxxx", "<your-key-here>", "YOUR_API_KEY", "${SECRET_NAME}"),
    *(
        "changeme",
        "REDACTED",
        "undefined",
        "required",
        "process.env.TOKEN",
        "get_password()",
    ),
)


def generate_synthetic_findings(
    docs: DataFrame, num_findings: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_findings`` rows of ``before``, ``value``, ``after`` and ``is_secret``.

    The context comes from passages of at most ``num_findings`` documents, sampled by hash.
    """
    text = text_or_empty()
    start = pmod(F.hash(text), greatest(length(text) - _PASSAGE_CHARS, lit(1))) + 1
    passages_df = docs.select(substring(text, start, _PASSAGE_CHARS).alias("passage"))
    passages = [
        row.passage
        for row in hash_sample(passages_df, "passage", num_findings, seed).collect()
    ] or [""]
    findings = list(islice(_generate_findings(passages, Random(seed)), num_findings))
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(findings))


def _generate_findings(passages: Sequence[str], rng: Random) -> Iterator[dict]:
    while True:
        is_secret = rng.random() < 0.4
        prefix, value, suffix = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        words = rng.choice(passages).split(" ")
        insert_at = rng.randint(0, len(words))
        separator = rng.choice("  \n")
        head = (" ".join(words[:insert_at]) + separator).lstrip() + prefix
        noise = rng.choice("!#$%*?") * rng.randint(1, 3)
        punctuation = rng.choice(["", "", "", ".", ",", noise])
        text = (
            head
            + value
            + suffix
            + punctuation
            + separator
            + " ".join(words[insert_at:])
        )
        for start, end in sorted(
            {span for rule in CANDIDATE_RULES for span in rule.spans(text)}
        ):
            if start < len(head) + len(value) and end > len(head):
                yield {
                    **Candidate.at(text, start, end)._asdict(),
                    "is_secret": is_secret,
                }


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_assignment(
    rng: Random, names: Sequence[str], value: str
) -> tuple[str, str, str]:
    name = rng.choice(["", "", "db_", "app.", "my_"]) + rng.choice(names)
    name = rng.choice([name, name, name.upper(), name.title(), f'"{name}"'])
    quote = rng.choice(["", "", '"', "'"])
    return name + rng.choice(["=", " = ", ": ", ":"]) + quote, value, quote


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a synthetic secret."""
    key = _random_string(rng, _ALPHANUMERIC + rng.choice(["", "+/", "-_"]), 20, 64)
    prefixed_key = rng.choice(_KEY_PREFIXES) + _random_string(
        rng, _ALPHANUMERIC, 20, 48
    )
    password = _random_string(rng, _ALPHANUMERIC + "!#$%*", 8, 18)
    weak_password = rng.choice(_WORDS).title() + _random_string(
        rng, string.digits + "!#", 3, 6
    )
    hex_key = _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 24, 64)
    assigned_value = rng.choice([key, prefixed_key, password, weak_password, hex_key])
    return rng.choice(
        [
            *[_random_assignment(rng, _SECRET_NAMES, assigned_value)] * 3,
            ("", prefixed_key, ""),
            ("", rng.choice([key, prefixed_key]), ""),
            (rng.choice(["Authorization: Bearer ", "Bearer ", "Basic "]), key, ""),
            (f"postgres://{rng.choice(_WORDS)}:", password, "@db.example.com"),
        ]
    )


def _generate_hard_negative(rng: Random) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a benign value that resembles a secret."""
    words = rng.sample(_WORDS, rng.randint(2, 4))
    numbers = [str(rng.randint(0, 255)) for _ in range(4)]
    benign_value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 12, 64),
            _random_string(rng, string.digits, 12, 19),
            ".".join(numbers),
            f"{date(1990, 1, 1) + timedelta(rng.randrange(15_000))}T10:30:00",
            words[0]
            + "".join(map(str.title, words[1:]))
            + rng.choice(["", numbers[0]]),
            "_".join([*words, numbers[0]]).upper(),
            "/".join(["", *words, f"v{numbers[0]}.html"]),
            f"{_random_string(rng, string.ascii_lowercase, 4, 16)}.{numbers[0]}@mail1.example.com",
            f"https://example.org/{words[0]}/{''.join(numbers)}",
            "-".join([*words, ".".join(numbers[:3])]),
        ]
    )
    benign_value = benign_value.upper() if rng.random() < 0.1 else benign_value
    checksum = _random_string(rng, _ALPHANUMERIC + "+/", 28, 88)
    return rng.choice(
        [
            *[("", benign_value, "")] * 4,
            *[
                _random_assignment(
                    rng, _NON_SECRET_NAMES, rng.choice([benign_value, "".join(words)])
                )
            ]
            * 2,
            _random_assignment(rng, _SECRET_NAMES, rng.choice(_PLACEHOLDERS)),
            (rng.choice(["data:image/png;base64,", "integrity sha384-"]), checksum, ""),
        ]
    )
