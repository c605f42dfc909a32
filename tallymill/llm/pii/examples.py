"""Synthetic annotated sentences for training the default detector. All words, names and numbers are random.

In a template, `#` is a placeholder for a digit and `{name}` for a value from `_TemplateFiller`. `<` and `>` delimit
an entity. Templates without an entity provide negative examples: numbers and names that are not PII.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from tallymill.llm.pii.patterns import Span, is_card
from tallymill.llm.pii.segments import KEY_PREFIXES, SECRET_NAMES, STREETS, TITLES

ENTITY_TEMPLATES = {
    "email_like": (
        "<{mailbox} [at] {word} [dot] {word}>",
        "<{mailbox} (at) {word} (dot) {word}>",
        "<{mailbox}[at]{word}.{word}>",
        "<{mailbox}(at){word}.{word}>",
        "<{mailbox} @ {word}.{word}>",
        "<{mailbox}@{word}.{word}>",
    ),
    "ip_like": (
        "<{ipv6}>",
        "<{octet}[.]{octet}[.]{octet}[.]{octet}>",
        "<{octet}.{octet}.{octet}.{octet}>",
    ),
    "card_like": (
        "<{card}> <{card}>",
        "<{card}> ##/##",
        "<{dotted_card}>",
        "#### <{card}>",
    ),
    "phone_like": (
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0## #### ####>",
        "<+# (###) ###-####> {octet}.{octet}.{octet}.{octet}",
        "<+# (###) ###-####> {serial}",
    ),
    "national_id": ("<###-##-####>",),
    "bank_account": (
        "<{country}## #### #### #### #### ##>",
        "<{country}####################>",
    ),
    "secret": (
        '{secret_name} = "<{secret}>"',
        "{secret_name} = '<{secret}>'",
        '"{secret_name}": "<{secret}>"',
        "{secret_name}=<{secret}>",
        "{secret_name}: <{secret}>",
        "password=<{word}>",
        "<{access_key}>",
    ),
    "person": (
        "{title}. <{name} {name}>",
        "{title} <{name} {name}>",
        "{title}. <{name}> {word}",
    ),
    "address": ("<{count} {name} {street}>", "<{count} {name} {name} {street}>"),
}
NON_PII_TEMPLATES = (
    *(
        "{count}",
        "#.#",
        "#.##.#",
        "v#.#",
        "##%",
        "$##.##",
        "#,###,###",
        "### ###",
        "########",
        "##########",
    ),
    *(
        "19##",
        "(20##)",
        "19##-20##",
        "20##-0#-1#",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "pp. ###-###",
    ),
    *(
        "{serial}",
        "{serial} {serial}",
        "ISBN 978-#-###-#####-#",
        "9##.9##.#.##",
        "{count} {count} {count} {count}",
    ),
    *(
        "{secret}",
        '{word} = "{secret}"',
        "{word}={count}",
        "{word}#",
        "{country}##",
        "{secret_name} {count}",
    ),
    *(
        "{count} {name} {name}",
        "{name} {street}",
        "{country} {country}-{country} #.#",
        "@{word}",
        "{word} @ #",
    ),
)

_PLACEHOLDER = re.compile(r"#|\{(\w+)\}")
_SECRET_ALPHABETS = (
    string.hexdigits,
    string.ascii_letters,
    string.ascii_lowercase,
    string.ascii_uppercase,
)
_KEY_BODIES = ("{country}##" * 4, "{country}" * 8)
_ENDINGS = ("",) * 8 + (
    ".",
    ".",
    ",",
    ",",
    "!!",
    "?",
    ";",
    ")",
    "***",
    "%%%",
    "$$$",
    "&&&",
    "###",
    " |",
    ".\n",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `(text, entity spans)` pairs, each built from one or two templates and a few random words."""
    filler = _TemplateFiller(seed)
    for _ in range(count):
        kind = filler.choice(list(ENTITY_TEMPLATES))
        positive = filler.choice(ENTITY_TEMPLATES[kind])
        negative = filler.choice(NON_PII_TEMPLATES)
        templates = filler.choice(
            [[positive], [positive], [negative], [positive, "{word}", negative]]
        )
        text, spans = "", []
        for template in (*filler.padding(), *templates, *filler.padding()):
            for index, part in enumerate(re.split("[<>]", filler.fill(template))):
                if index % 2:
                    spans.append(Span(kind, len(text), len(text) + len(part)))
                text += part
            text += filler.choice(_ENDINGS) + " "
        yield text, spans


class _TemplateFiller(Random):
    """Fills template placeholders with random values."""

    def padding(self) -> list[str]:
        return self.choices(
            ["{word}", "{name}", "{country}"], weights=[6, 1, 1], k=self.randint(0, 3)
        )

    def fill(self, template: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: (
                self._value(match[1]) if match[1] else self.choice(string.digits)
            ),
            template,
        )

    def _value(self, placeholder: str) -> str:
        generators = {
            "word": lambda: self._run(string.ascii_lowercase, 3, 9),
            "name": lambda: self.fill("{word}").title(),
            "country": lambda: self._run(string.ascii_uppercase, 2, 2),
            "mailbox": lambda: self.fill(
                self.choice(["{word}", "{word}.{word}", "{word}##"])
            ),
            "count": lambda: self._run(string.digits, 1, 4),
            "octet": lambda: str(self.randrange(self.choice([10, 100, 256]))),
            "ipv6": lambda: ":".join(
                self._run("0123456789abcdef", 2, 4) for _ in range(8)
            ),
            "card": lambda: self._checked("#" * 16, passes=True),
            "dotted_card": lambda: self._checked("####.####.####.####", passes=True),
            "serial": lambda: self._checked("#" * 16, passes=False),
            "secret": lambda: self._run(self.choice(_SECRET_ALPHABETS), 7, 40)
            + self.fill(self.choice(["#", ""])),
            "secret_name": lambda: self.choice(SECRET_NAMES),
            "access_key": lambda: self.choice(KEY_PREFIXES)
            + self.fill(self.choice(_KEY_BODIES)),
            "title": lambda: self.choice(TITLES),
            "street": lambda: self.choice(STREETS),
        }
        return generators[placeholder]()

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _checked(self, template: str, passes: bool) -> str:
        return next(
            number
            for number in iter(lambda: self.fill(template), None)
            if is_card(number) == passes
        )
