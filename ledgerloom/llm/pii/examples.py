"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its own text.

All names, numbers and keys are random. Hard negatives are injected too, so that a capital letter,
a digit or a greeting alone is not enough to tag a token.
"""

import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from ledgerloom.llm.pii.patterns import Span
from ledgerloom.llm.pii.tagger import Example

# Prefixes that introduce each kind of PII, in English, German, French, Spanish and Portuguese.
_CONTEXT_PREFIXES = {
    "name": (
        "Mr. |Mr |Mrs. |Mrs |Ms. |Dr. |Dr |Prof. |Dear |my name is |Name: |Contact |Regards, |signed by |Author: |"
        "Herr |Frau |Monsieur |Madame |Mme |je m'appelle |Sr. |Sra. |señor |señora |me llamo |senhor |senhora "
    ),
    "telephone": "call |Tel. |Tel: |phone |Phone: |mobile |fax |Telefon |téléphone |teléfono |telefone ",
    "account": "card |account |account number |SSN |SSN: |passport |IBAN |IBAN: |Konto |compte |cuenta |CPF ",
    "secret": 'token = "|token: |password: |password = "|password is |api_key=|api_key = "|secret: |Bearer |Passwort: ',
}

# Common given names in these languages.
_GIVEN_NAMES = """
    Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Beatriz Camille Carlos Carmen Catherine Charles
    Christian Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Eva Fernando Francisco François Gabriel
    George Hans Helen Isabel Isabelle Jacques James Javier Jean Jennifer Jessica João John Jorge José Joseph Juan
    Julia Karen Karl Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria María Marie Marta Martin
    Mary Michael Michel Miguel Monika Nathalie Nicolas Pablo Patricia Paul Paulo Pedro Peter Philippe Pierre Rafael
    Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
# Words that can follow a greeting or "Contact" but are not personal names.
_ROLE_WORDS = """
    Admin All Billing Cliente Colleagues Customer Customers Department Details Editor Form Friend Friends Help
    Information Kunde Madam Manager Marketing Member Members Office Reader Readers Sales Service Sir Staff Support
    Team The Us User Users""".split()
# Common street name suffixes.
_STREET_SUFFIXES = "Avenue Boulevard Drive Lane Road Square Street Way".split()
# Verbs indicating that the preceding name refers to a person.
_PERSON_VERBS = "died habite lived lives married mora resides vive wohnt".split()

WORD_LISTS = (_GIVEN_NAMES, _ROLE_WORDS, _STREET_SUFFIXES, _PERSON_VERBS)

# Format placeholders: 9 is a digit, A an uppercase letter, h a hexadecimal digit and x any letter or digit.
_PLACEHOLDER_CHARS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "x": string.ascii_letters + 2 * string.digits,
}
_PII_FORMATS = {
    "telephone": (
        "(999) 999-9999",
        "999-999-9999",
        "999-9999",
        "0999 9999999",
        "099 9999 9999",
        "9999999999",
    ),
    "account": (
        "9" * 16,
        "9999 9999 9999 9999",
        "999-99-9999",
        "AA" + "9" * 20,
        "A99999999",
        "999.999.999-99",
    ),
    "secret": ("h" * 32, "h" * 40, "x" * 8 + "9", "x" * 11 + "9", "x" * 20, "x" * 36),
}
# Formats that count as PII even without a context prefix.
_UNAMBIGUOUS_FORMATS = (
    ("account", "9" * 16),
    ("account", "9999-9999-9999-9999"),
    ("telephone", "(999) 999-9999"),
)
_NON_PII_FORMATS = """
    9 99 999 9999 99999 999999 9.9 9.9. 9. 99.99 9.9.9 9,999 9999-99-99 99/99/9999 99:99 (9999) A9 AA-AA AAA""".split()

_Segment = tuple[str, str | None]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` labelled examples from passages that are assumed to contain no PII."""
    rng = Random(seed)
    return [
        _inject_pii(rng, passage) for passage in islice(cycle(passages or [""]), count)
    ]


def _inject_pii(rng: Random, passage: str) -> Example:
    phrases: list[list[_Segment]] = [[(word, None)] for word in passage.split(" ")]
    insertions = [
        *(
            _generate_name_mentions(rng)
            if rng.random() < 0.5
            else _generate_identifier_mentions(rng)
        ),
        *_generate_hard_negatives(rng),
    ]
    # Sample distinct positions so that at least one passage word separates any two insertions.
    positions = rng.sample(
        range(len(phrases) + 1), min(len(insertions), len(phrases) + 1)
    )
    for position, phrase in sorted(zip(positions, insertions), reverse=True):
        phrases.insert(position, [*phrase, (rng.choice(["", "", "", ",", "."]), None)])
    text, spans = "", []
    for phrase in phrases:
        for part, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(part)))
            text += part
        text += "\n" if text.endswith(".") and rng.random() < 0.2 else " "
    upper_text = text.upper()
    return (
        upper_text if len(upper_text) == len(text) and rng.random() < 0.03 else text
    ), spans


def _generate_name_mentions(rng: Random) -> list[list[_Segment]]:
    """Generate a name signalled by a prefix, given name or verb, plus up to three mentions without context."""
    parts, variant_draw = [
        _generate_proper_noun(rng) for _ in range(rng.choice([1, 2, 2, 3]))
    ], rng.random()
    if variant_draw < 0.3:
        parts = [rng.choice(_GIVEN_NAMES), *parts[:2]]
    if variant_draw < 0.15 or variant_draw > 0.9:
        first_mention = [
            (" ".join(parts), "name"),
            (f" {rng.choice(_PERSON_VERBS)}" * (variant_draw > 0.9), None),
        ]
    else:
        first_mention = _with_context_prefix(rng, " ".join(parts), "name")
    repeat_mentions = [
        rng.choice([*parts, " ".join(parts)]) for _ in range(rng.randrange(4))
    ]
    return [first_mention, *([(mention, "name")] for mention in repeat_mentions)]


def _generate_identifier_mentions(rng: Random) -> list[list[_Segment]]:
    if rng.random() < 0.1:
        house_number = rng.randint(1, 10 ** rng.randint(1, 4))
        return [
            [
                (
                    f"{house_number} {_generate_proper_noun(rng)} {rng.choice(_STREET_SUFFIXES)}",
                    "address",
                )
            ]
        ]
    if rng.random() < 0.25:
        kind, template = rng.choice(_UNAMBIGUOUS_FORMATS)
        return [[(_fill_format(rng, template), kind)]]
    kind = rng.choice(list(_PII_FORMATS))
    value = _fill_format(rng, rng.choice(_PII_FORMATS[kind]))
    return [
        _with_context_prefix(rng, value, kind),
        *[[(value, kind)]] * rng.randrange(2),
    ]


def _generate_hard_negatives(rng: Random) -> list[list[_Segment]]:
    place_name = " ".join(
        _generate_proper_noun(rng) for _ in range(rng.choice([1, 1, 2, 3]))
    )
    number = _fill_format(rng, rng.choice(_NON_PII_FORMATS))
    standalone_cue = rng.choice(
        rng.choice(list(_CONTEXT_PREFIXES.values())).split("|")
    ).strip(' ="')
    role_phrase = (
        rng.choice(["Dear", "Contact", "Regards,"])
        + " "
        + " ".join(rng.sample(_ROLE_WORDS, rng.randint(1, 2)))
    )
    street = f"{_generate_proper_noun(rng)} {rng.choice(_STREET_SUFFIXES)}"
    rare_negatives = [
        text for text in (standalone_cue, role_phrase, street) if rng.random() < 0.07
    ]
    return [
        [(text, None)]
        for text in (number, *[place_name] * rng.randrange(3), *rare_negatives)
    ]


def _with_context_prefix(rng: Random, value: str, kind: str) -> list[_Segment]:
    prefix = rng.choice(_CONTEXT_PREFIXES[kind].split("|"))
    return [(prefix, None), (value, kind), ('"' * prefix.endswith('"'), None)]


def _generate_proper_noun(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") for _ in range(6)
    )
    return "".join(syllables)[: rng.randint(3, 11)].capitalize()


def _fill_format(rng: Random, template: str) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARS.get(symbol, symbol)) for symbol in template
    )
