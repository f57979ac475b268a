"""Synthetic annotated texts for training the PII tagger when no labelled data is available.

The model's features are a word's shape and the preceding cue words, never its spelling, so random
letters work as both names and filler text. Every text also includes negative examples: cue words
that are not followed by PII.
"""

import random
import re
import string

from gridtally.llm.languages import COMMON_WORDS
from gridtally.llm.pii_patterns import Span
from gridtally.llm.skip_chain import CUES, GENERIC_WORDS

# Maps each label to its templates for (first mention, repeat mentions).
_PII_PHRASES = {
    "name": (
        """{title}. [last] | {title} [last] | {title}. [full] | {title} [full] | {greeting} [full],
        | {greeting} [first], | {greeting},\n[full]. | {greeting} {title} [last] | {naming}: [full]
        | {naming} {common} [full] | {naming} [full] | {title}. [shouted] | {naming}: [last]
        | [mailbox]@example.org | [full] <[mailbox]@example.org> | {naming} {common} [first]""",
        "[last] | [last] | [first] | [full] | [inflected]",
    ),
    "username": (
        "{username}: [handle] | {username}=[handle] | @[handle] | {username} {common} [coded]"
        " | {username} [coded] | [coded]@example.org",
        "[handle] | [coded]",
    ),
    "secret": (
        '{secret}=[key] | {secret} = "[key]" | {secret}: [key] | {secret} {common} [key]'
        " | [issued]",
        "[key] | [issued]",
    ),
    "account": (
        "{account} [number] | {account}: [number] | {account} {word} [number]"
        " | {account} {common}. [number] | {account} {word} {common} [number]",
        "[number]",
    ),
}
_NON_PII_PHRASES = """{cue} {common} {word} | {cue} {word} {word} | {cue}, {word} | {cue} {topic} {word}
    | {naming}. {Topic} | {greeting}. {Topic} | {secret}. {Topic} | {username}. {Topic}
    | {cue} {word} {Topic} | {cue} {common} {common} {Topic} | {cue} {word}. {Topic}
    | {account} {common} {small} | {impersonal}@example.org | {greeting} {Impersonal},
    | {word} {checksum} | . {checksum} | {secret} {Topic} | {account} {Topic} | {title} {small}"""


def generate_synthetic_examples(
    count: int = 500, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, spans) training examples, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_ExampleBuilder(rng).write() for _ in range(count)]


class _ExampleBuilder:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._topic = self._word()
        first_name = self._word().title()
        last_name = self._word().title()
        username = self._word() + rng.choice(
            ["_" + self._word(), self._draw(string.digits, 1, 4)]
        )
        self._values = {
            "first": first_name,
            "last": last_name,
            "full": f"{first_name} {last_name}",
            "inflected": f"{last_name}s",
            "shouted": last_name.upper(),
            "mailbox": f"{first_name}.{last_name}".lower(),
            "coded": username,
            "handle": rng.choice([username, self._word()]),
            "key": self._draw(string.hexdigits[: rng.choice([16, None])], 6, 30) + "7a",
            "issued": self._draw(string.ascii_uppercase + string.digits, 18, 30) + "7A",
            "number": self._draw(string.ascii_uppercase, 0, 1)
            + self._draw(string.digits, 7, 12),
        }

    def write(self) -> tuple[str, list[Span]]:
        rng = self._chance
        templates = [
            ("", self._pick(_NON_PII_PHRASES)) for _ in range(rng.randint(1, 3))
        ]
        topic_templates = (
            "{Topic} | {Topic} | {topic} | {Topic} {Word} | {Word} {Topic}"
        )
        templates += [
            ("", self._anywhere(topic_templates))
            for _ in range(rng.choice([0, 1, 3, 8]))
        ]
        for label in dict.fromkeys(rng.choices(["name", "name", *_PII_PHRASES], k=2)):
            first_templates, repeat_templates = _PII_PHRASES[label]
            first_mention = self._pick(first_templates)
            repeats = [
                self._anywhere(repeat_templates)
                for _ in range(rng.choice([0, 1, 2, 4, 10]))
            ]
            first_stems = self._stems(first_mention)
            matching_repeats = [
                mention for mention in repeats if self._stems(mention) & first_stems
            ]
            templates += [
                (label, mention) for mention in (first_mention, *matching_repeats)
            ]
        rng.shuffle(templates)

        text, spans = "", []
        for label, template in templates:
            for index, part in enumerate(
                re.split(r"\[(\w+)\]", f"{self._prose()} {template}")
            ):
                rendered = self._values[part] if index % 2 else self._fill(part)
                if index % 2:
                    spans.append((label, len(text), len(text) + len(rendered)))
                text += rendered
        return text, spans

    def _stems(self, template: str) -> set[str]:
        values = " ".join(
            self._values[name] for name in re.findall(r"\[(\w+)\]", template)
        )
        return {word[:5] for word in re.findall(r"\w+", values.lower())}

    def _prose(self) -> str:
        prefix = self._chance.choice(
            [" {word}", " {common}", ". {Word}", ", {word}", ".\n{Word}"]
        )
        return " ".join([prefix, *self._chance.choices(["{word}", "{common}"], k=3)])

    def _fill(self, template: str) -> str:
        def fill_placeholder(placeholder: re.Match) -> str:
            name = placeholder[1].lower()
            options = {
                **CUES,
                "cue": " ".join(CUES.values()),
                "common": " ".join(COMMON_WORDS),
                "impersonal": GENERIC_WORDS,
                "topic": self._topic,
                "word": self._word(),
                "small": self._draw(string.digits, 1, 4),
                "checksum": f"{self._chance.getrandbits(128):032x}",
            }[name]
            word = self._chance.choice(options.split())
            return word if name == placeholder[1] else word.title()

        return re.sub(r"\{(\w+)\}", fill_placeholder, template)

    def _pick(self, templates: str) -> str:
        return self._chance.choice(templates.split("|")).strip()

    def _anywhere(self, templates: str) -> str:
        return self._chance.choice(["", "", "", ", ", ". ", ".\n", ": "]) + self._pick(
            templates
        )

    def _word(self) -> str:
        return self._draw(string.ascii_lowercase, 4, 9)

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )
