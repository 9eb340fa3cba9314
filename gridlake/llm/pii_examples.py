"""A small labelled dataset to bootstrap the PII tagger. All names and numbers are synthetic."""

import random
import re
import string
from collections.abc import Iterator

from gridlake.llm.pii_patterns import KINDS, Span

# Template placeholders: # is a digit, % a hex digit, ^ an uppercase letter, ~ a lowercase word,
# * a capitalised word, and & an integer up to 255. All other characters are literals.
_VALUE_TEMPLATES = {
    "email": [
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.net",
        "~_~#@~.de",
        "~ at ~ dot com",
        "~ [at] ~ [dot] org",
        "~.~(at)~.net",
    ],
    "ip": [
        "&.&.&.&",
        "&.&.&.&",
        "%%%%:%%%:%%%%::%%%%:%%%",
        "%%%%:%%%%:%%%%:%:%:%%%%:%%%:%%%%",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^####################",
        "^^## ^^^^ #### #### #### ##",
    ],
    "name": ["* *", "* *", "* ^. *", "* *-*"],
    "address": [
        "## * Street",
        "### * Avenue",
        "#### * * Road",
        "# * Lane",
        "### * Drive, Apt ##",
    ],
}

# Context words that typically precede each kind. Names are only labelled after a cue.
_CUES = {
    "email": ["", "", "write to", "email:", "contact"],
    "ip": ["", "", "logged in from", "host", "IP address"],
    "card": ["", "", "card number", "paid with", "Visa"],
    "phone": ["", "", "call", "phone:", "Tel.", "reach me at", "fax"],
    "national_id": ["", "SSN", "social security number"],
    "iban": ["", "IBAN", "account", "transfer to"],
    "name": [
        "my name is",
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Dear",
        "signed by",
        "Name:",
        "Regards,",
    ],
    "address": ["", "lives at", "ship to", "Address:"],
}

# Templates for non-PII text that resembles PII, and for typical web text noise.
_HARD_NEGATIVES = (
    "####-##-##;##/##/####;##:##:##;version #.#.#;#.#.;version #.;$#,###.##;"
    "####;##;in ####;pages ###-###;## ## ### #;order ########;ISBN ###-#-####-####-#;"
    "https://~.~.com/~/####;~.~;@~;at ~;~ at ~ and;is *;by *;to * *;"
    "* *;the * * *;the ^^^ * *;^^ ^^-^^ #.#;## * ~;^^^^!! ^^!! ^^^^^^!!;~ | ~ | *;"
    '~$$$ *$$$ ~;~ = "%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%";(~);~-~;~: *;* Street;dear ~;'
    "name ~;* * * * * * * * * * * *;~.\n* * * * * *;~. * * * *;~, * *;Is * *;By *. *"
).split(";")
_COMMON_WORDS = "the of and to a in is that it for with as was on be by at this from or my me".split()


class _ExampleGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def _word(self) -> str:
        return "".join(
            self.draw.choices(string.ascii_lowercase + "éñü", k=self.draw.randint(2, 9))
        )

    def spell(self, template: str) -> str:
        generators = {
            "#": lambda: self.draw.choice(string.digits),
            "%": lambda: self.draw.choice("0123456789abcdef"),
            "^": lambda: self.draw.choice(string.ascii_uppercase),
            "~": self._word,
            "*": lambda: self._word().capitalize(),
            "&": lambda: str(self.draw.randrange(256)),
        }
        return re.sub("[#%^~*&]", lambda match: generators[match[0]](), template)

    def _sentence(self) -> str:
        templates = self.draw.choices(
            ["~"] * 25 + ["~,"] * 3 + _COMMON_WORDS, k=self.draw.randint(1, 5)
        )
        return self.spell(" ".join(templates)).capitalize() + self.draw.choice(
            [". ", ". ", ".\n"]
        )

    def prose(self) -> str:
        """Generate a few words of filler text, sometimes including a hard negative."""
        words = "".join(self._sentence() for _ in range(4)).split(" ")
        fragment = words[1 : self.draw.randint(1, 6)]
        if self.draw.random() < 0.4:
            hard_negative = self.spell(f"~ {self.draw.choice(_HARD_NEGATIVES)} ~")
            fragment.insert(self.draw.randint(0, len(fragment)), hard_negative)
        return " ".join(fragment).strip()

    def example(self, kind: str) -> tuple[str, list[Span]]:
        text = " ".join(
            [*filter(None, [self.prose(), self.draw.choice(_CUES[kind])]), ""]
        )
        extra_kinds = (
            [self.draw.choice(KINDS)]
            if kind in KINDS and self.draw.random() < 0.3
            else []
        )
        spans = []
        for span_kind in (kind, *extra_kinds):
            value = self.spell(self.draw.choice(_VALUE_TEMPLATES[span_kind]))
            spans.append(Span(span_kind, len(text), len(text) + len(value)))
            text += f"{value} "
        suffix = self.spell(
            self.draw.choice(["", "", "", " *", ",", ".", ". *", ".\n*", "!!"])
        )
        return f"{text[:-1]}{suffix} {self.prose()}".rstrip(), spans


def generate_synthetic_sentences(
    per_kind: int = 150, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts with and without PII, along with their labelled spans."""
    generator = _ExampleGenerator(seed)
    for _ in range(per_kind):
        yield from map(generator.example, _VALUE_TEMPLATES)
        for prefix in ("*", "*.", generator.draw.choice(_HARD_NEGATIVES)):
            yield f"{generator.spell(prefix)} {generator.prose()} {generator.prose()}", []
