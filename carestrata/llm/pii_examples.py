"""Generate training examples without labelled data by inserting synthetic PII into corpus text.

All values are randomly generated rather than taken from real people. Negative examples teach the
model that most numbers, and most uses of its cue words, are not PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from carestrata.llm.pii_patterns import Span
from carestrata.llm.segments import CUE_WORDS

Example = tuple[str, list[Span]]

# Templates by entity type: «» delimits the entity, ‹a|b› is a choice, # a digit, {name} a placeholder.
ENTITY_TEMPLATES = {
    "mailbox": [
        "‹|||write to |mail: ›«{word}‹||.{word}|##› ‹at|[at]|(at)› {word} ‹dot|[dot]|(dot)› {tld}»",
        "‹|||contact ›«{word}‹||.{word}|##› at {word} dot {tld}»",
    ],
    "telephone": [
        "‹||call |tel. |phone: ›«‹(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##›»",
        "‹||call ›«‹+# (###) ###-####|+## ### #######›»",
        "‹call|tel.|Tel:|phone|Phone:|mobile:|fax› «‹### ####|###-####|0### #######|##########›»",
    ],
    "ssn": [
        "‹||SSN |ssn: |social security number ›«###-##-####»",
        "‹SSN|SSN:› «#########»",
    ],
    "iban": [
        "‹||IBAN |IBAN: |account ›«‹DE|ES|FR|AT›## #### #### #### ####‹| ##| ####| #### ###›»",
        "‹IBAN|IBAN:|account› «‹DE|ES|FR|AT›####################»",
    ],
    "secret": [
        '‹token|TOKEN|api_key|secret|password|access_token|secret_key›‹ = |=|: ›"«‹{hex}|{key}›»"',
        "‹token|api_key|secret|password|passwd|API_KEY|Bearer›‹ = |=|: | ›«‹{hex}|{key}›»",
        "‹password|Password|passwd›‹ = |=|: ›«‹{word}|{Word}›‹#|##|####›»",
    ],
    "name": [
        "‹Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Frau|Mme|Sra.|Dear› «{Word}‹| {Word}›»",
        "‹my name is|My name is|Name:› «{Word} {Word}»",
    ],
    "address": [
        "«‹#|##|###|####› {Word}‹|| {Word}› ‹Street|Avenue|Road|Lane|Drive|Boulevard›»"
    ],
    "birthdate": ["‹born|born on|DOB:|DOB|date of birth:|birthday› «{date}»"],
}
NEGATIVE_TEMPLATES = [
    "‹|||in |since |page |version |chapter |No. |{Word} ›‹#|##|###|####|#####|#########›",
    "‹|||version |v|{WORD} |{WORD}-{WORD} |{Word} ›‹#.#|#.##|#.#.#|##.##|###.###.###.###›",
    "‹|on |from |updated |posted on |date: ›{date}",
    "‹$|€|›‹#,###|###,###|##.##|#,###,###›‹|%| km| kg›",
    "‹##:##|##:##:##|####-####|##-##|(####)|[##]|#/#|###-#-###-#####-#›",
    "‹################|#### #### #### ####|####-####-####-####|##########|#############›",
    '‹|commit |sha |checksum: |id = |{word} = ›‹{hex}|"{hex}"|{word}#|{word}##|{WORD}##›',
    "‹#|##|###|####› {Word}‹| {Word}| {Word} {Word}›",
    "{word}.##@{word}#.{word}.{tld}",
    "‹{cue}|{Cue}›‹||,› {word}",
    "{cue}‹.|,› {Word}",
    "‹Dear|Name|Key|Dot|Token|Secret›. {Word}",
]

_CONTEXT_WORDS = 5
_PLACEHOLDER = re.compile(r"\{(\w+)\}")
_CHOICE = re.compile("‹([^›]*)›")


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short examples, about 60% with an entity, using ``texts`` for context."""
    generator = _ExampleGenerator(texts, Random(seed))
    kinds = [*ENTITY_TEMPLATES] * 3 + [None] * (2 * len(ENTITY_TEMPLATES))
    return [generator.example(kinds[i % len(kinds)]) for i in range(count)]


class _ExampleGenerator:
    def __init__(self, texts: Sequence[str], rng: Random) -> None:
        self.random = rng
        # Skip words with digits or unusual punctuation, which could be unlabelled PII.
        word_re = re.compile(r"[^\W\d_]{1,24}[.,]?")
        self.words = [
            word for text in texts for word in text.split() if word_re.fullmatch(word)
        ]
        self.words += [self.drawn(string.ascii_lowercase, 2, 9) for _ in range(50)]

    def example(self, kind: str | None) -> Example:
        position = self.random.randrange(_CONTEXT_WORDS, len(self.words))
        before = self.words[
            position - self.random.randint(0, _CONTEXT_WORDS) : position
        ]
        after = self.words[position : position + self.random.randint(0, _CONTEXT_WORDS)]
        suffix = (
            "."
            if after and after[0][0].isupper()
            else self.random.choice(["", "", ",", "."])
        )
        rendered = self.filled(
            self.random.choice(ENTITY_TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES)
        )
        text = " ".join([*before, rendered + suffix, *after])
        spans = [(kind, text.index("«"), text.index("»") - 1)] if kind else []
        return re.sub("[«»]", "", text), spans

    def filled(self, template: str) -> str:
        template = _CHOICE.sub(
            lambda match: self.random.choice(match[1].split("|")), template
        )
        template = _PLACEHOLDER.sub(lambda match: self.filler(match[1]), template)
        return re.sub("#", lambda _: self.random.choice(string.digits), template)

    def filler(self, name: str) -> str:
        choice = self.random.choice
        match name.lower():
            case "tld":
                return choice(["com", "org", "net", "edu", "de", "fr"])
            case "date":
                return choice(
                    ["19##-0#-1#", "1#/0#/19##", "1#.0#.19##", "1# March 19##"]
                )
            case "hex":
                return self.drawn(
                    string.digits + choice(["abcdef", "abcdef", "ABCDEF"]), 24, 64
                )
            case "key":
                return self.drawn(string.ascii_letters + string.digits, 16, 48)
        word = (
            choice(CUE_WORDS if name.lower() == "cue" else self.words)
            .rstrip(".,")
            .lower()
        )
        return (
            word.upper() if name.isupper() else word.title() if name.istitle() else word
        )

    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )
