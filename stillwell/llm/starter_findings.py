"""Synthetic training data for the secret scanner, for use until a team has its own reviewed findings.

The findings are generated from seeded rules. None is, or ever was, a working credential.
"""

import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from stillwell.llm.secret_scan import (
    CONTEXT_CHARS,
    DICTIONARY,
    NON_SECRET_WORDS,
    SECRET_WORDS,
)
from stillwell.scratch import new_scratch_path
from stillwell.sources import folders

_FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, label int"
)
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_PATHS = (
    None,
    "web",
    "books",
    "src/client.py",
    "config/app.yaml",
    ".env",
    "deploy/run.sh",
)
_EXAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/demo.js")
_ASSIGNMENT_TEMPLATES = (
    "{}=",
    '{}="',
    "{} = ",
    '{} = "',
    "{} = '",
    "{}: ",
    '"{}": "',
    "--{}=",
)
_NON_SECRET_NAMES = (
    "class",
    "date",
    "host",
    "id",
    "license",
    "name",
    "note",
    "order",
    "path",
    "phone",
    "version",
)


def generate_synthetic_findings(
    spark: SparkSession, n_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate training rows for `fit_secret_forest`: keys and passwords labelled 1, false positives labelled 0."""
    generator = _ExampleGenerator(seed)
    json_lines = "\n".join(
        json.dumps(generator.finding(is_secret=i % 5 < 2)) for i in range(n_rows)
    )
    path = folders.write_bytes(
        spark, f"{new_scratch_path(spark, 'findings')}.json", json_lines.encode()
    )
    return spark.read.json(path, _FINDING_SCHEMA)


class _ExampleGenerator(random.Random):
    def finding(self, is_secret: bool) -> dict:
        prefix, candidate = self.secret() if is_secret else self.look_alike()
        suffix = (
            "@db.example.com/app"
            if "://" in prefix
            else prefix[-1:] if prefix.endswith(("'", '"')) else ""
        )
        separator = self.choice("  \n")
        return {
            "candidate": candidate,
            "before": f"{self.prose()}{separator}{prefix}"[-CONTEXT_CHARS:],
            "after": f"{suffix}{separator}{self.prose()}"[:CONTEXT_CHARS],
            "path": self.choice(
                _EXAMPLE_PATHS
                if self.random() < (0.1 if is_secret else 0.3)
                else _PATHS
            ),
            "label": int(is_secret),
        }

    def secret(self) -> tuple[str, str]:
        """Return a random (preceding text, secret) pair."""
        secret_prefix = self.assignment(SECRET_WORDS)
        return self.choice(
            [
                ("", self.issued_key()),
                (
                    self.choice([secret_prefix, self.assignment(_NON_SECRET_NAMES)]),
                    self.issued_key(),
                ),
                (secret_prefix, self.characters(_HEX, 12, 64)),
                (secret_prefix, self.opaque()),
                (secret_prefix, self.password()),
                self.choice(
                    [
                        ("Authorization: Bearer ", self.opaque()),
                        ("postgres://app:", self.password()),
                    ]
                ),
                (
                    "postgres://app:",
                    self.characters(
                        self.choice([_HEX, _ALPHANUMERIC]), 16, self.choice([64, 400])
                    ),
                ),
            ]
        )

    def look_alike(self) -> tuple[str, str]:
        neutral_prefix = self.choice(["", self.assignment(_NON_SECRET_NAMES)])
        non_secret_prefix = self.choice(
            [self.assignment(NON_SECRET_WORDS), f"{self.choice(NON_SECRET_WORDS)} "]
        )
        long_word = self.choice([str.upper, str.upper, str.title])(
            self.characters(string.ascii_lowercase, 16, 32)
        )
        return self.choice(
            [
                (self.assignment(SECRET_WORDS), self.placeholder()),
                (
                    self.choice(
                        [self.assignment(SECRET_WORDS), "Bearer ", "postgres://app:"]
                    ),
                    self.placeholder(),
                ),
                (non_secret_prefix, self.opaque()),
                (neutral_prefix, self.opaque()),
                (
                    neutral_prefix,
                    self.choice(
                        [
                            self.characters(string.digits, 8, 20),
                            self.identifier(),
                            long_word,
                        ]
                    ),
                ),
                self.choice(
                    [
                        ("", long_word),
                        (self.assignment(_NON_SECRET_NAMES), self.word() + self.word()),
                    ]
                ),
            ]
        )

    def issued_key(self) -> str:
        body = self.characters(_ALPHANUMERIC, 36, 36)
        return self.choice(
            [
                *(
                    prefix + self.characters(string.ascii_uppercase + "234567", 16, 16)
                    for prefix in ("AKIA", "ASIA")
                ),
                "AKIA" + self.characters(string.ascii_uppercase, 16, 16),
                *(
                    prefix + body
                    for prefix in ("AIza", "ghp_", "glpat-", "sk_live_", "xoxb-")
                ),
                f"eyJ{body}.eyJ{self.characters(_ALPHANUMERIC, 20, 120)}.{body[::-1]}",
                f"-----BEGIN PRIVATE KEY-----\n{self.characters(_ALPHANUMERIC, 64, 900)}\n-----END PRIVATE KEY-----",
            ]
        )

    def opaque(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "+/", None]
        )
        return (
            self.characters(alphabet, 16, 64)
            if alphabet
            else str(uuid.UUID(int=self.getrandbits(128)))
        )

    def password(self) -> str:
        weak_password = self.choice([str.lower, str.title])(
            self.word()
        ) + self.characters(string.digits + "!#", 2, 5)
        return self.choice(
            [weak_password, self.characters(_ALPHANUMERIC + "!#*@", 8, 20)]
        )

    def placeholder(self) -> str:
        name = self.identifier()
        references = [
            f"${{{name.upper()}}}",
            f"${name.upper()}",
            f"<{name}>",
            f"settings.{name}",
            f"{name}()",
        ]
        return self.choice(
            [
                name,
                name,
                self.choice(references),
                self.choice("xX*0.") * self.randint(6, 40),
            ]
        )

    def identifier(self) -> str:
        case_fn = self.choice([str.lower, str.upper, str.title])
        separator = self.choice(["", "", "_", "-", "/"])
        return separator.join(
            map(case_fn, self.choices(DICTIONARY, k=self.randint(1, 5)))
        )

    def assignment(self, names: list[str] | tuple[str, ...]) -> str:
        name = self.choice(["", "", f"{self.word()}_"]) + self.choice(names)
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice([name, name.upper()])
        )

    def prose(self) -> str:
        words = [self.word() for _ in range(self.randint(0, 7))]
        if words and self.random() < 0.1:
            words[self.randrange(len(words))] = self.choice(NON_SECRET_WORDS)
        return " ".join(words)

    def word(self) -> str:
        return self.characters(string.ascii_lowercase, 3, 9)

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
