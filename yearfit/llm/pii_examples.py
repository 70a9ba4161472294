"""Synthetic training data for the PII detector, for corpora without annotated spans.

All values are randomly generated. Positives are PII in common formats; negatives are similar-looking numbers and codes.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from yearfit.llm.pii_candidates import OTHER_CUES, PERSONAL_CUES, passes_luhn
from yearfit.operators.small import table_from_rows

# Format placeholders: # is a digit, % a digit from 2 to 9, O an octet, H up to four hex digits, W a word,
# T a top-level domain, and Y, M and D a year, month and day.
_PII_FORMATS = {
    "email": [
        "W@W.T",
        "W.##@W#.W.T",
        "Wé@W.T",
        "W@Wü.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W at W dot T",
        "W @ W.T",
    ],
    "ip": ["O.O.O.O", "O.O.O.O", "H:H:H:H:H:H:H:H", "H:H::H", "H::H:H:H:H", "H:H::#"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "3##############",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+%# ## #### ####",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "1-%##-###-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
    ],
}
_NON_PII_FORMATS = [
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "M:D:D",
        "Y-Y",
        "Y Y Y",
        "## ## ## ## ## ## ##",
        "# # # # # # # #",
    ),
    *(
        "% ### ###",
        "%.###.###",
        "#####.##",
        "#.#######",
        "978-#-##-######-#",
        "978##########",
        "1#########",
    ),
    *(
        "1############",
        "%######",
        "%#######",
        "#.#.####.##",
        "#.#.#.#.#.#",
        "#" * 22,
        "W@#.#.#",
        "W@W",
        "W @ #.##",
    ),
]
# Ambiguous formats that count as PII only after a PII cue.
_PII_FORMATS_WITH_CUE = ["%#########", "%##-####", "%## ### ###", "0%########"]
# Ambiguous formats that count as PII unless they follow a non-PII cue.
_NON_PII_FORMATS_WITH_CUE = [
    "################",
    "####-####-####-####",
    "#.#.#.#",
    "%##-###-####",
]

_TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "de", "es", "fr", "info"]
_TRAILING_PUNCTUATION = ["", "", "", ".", ",", "!", ";", ")", "?", "*"]


def generate_training_examples(
    spark: SparkSession, size: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``size`` rows, each with a short ``text`` and its ground-truth ``spans``."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return table_from_rows(spark, schema, [_generate_example(rng) for _ in range(size)])


def _generate_example(rng: random.Random) -> tuple[str, list[tuple]]:
    cue, kind, fmt = _sample_case(rng)
    text = " ".join([*(_random_word(rng) for _ in range(rng.randrange(4))), *cue, ""])
    values = [(kind, _fill_format(rng, kind, fmt))]
    if kind and rng.random() < 0.15:
        values.append(
            (
                extra_kind := rng.choice(list(_PII_FORMATS)),
                _fill_format(rng, extra_kind, rng.choice(_PII_FORMATS[extra_kind])),
            )
        )
    spans = []
    for kind, value in values:
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += value + " "
    return (
        " ".join(
            [
                text[:-1] + rng.choice(_TRAILING_PUNCTUATION),
                *(_random_word(rng) for _ in range(rng.randrange(4))),
            ]
        ),
        spans,
    )


def _sample_case(rng: random.Random) -> tuple[list[str], str | None, str]:
    """Sample the cue words, PII kind (``None`` for a negative) and format of one example."""

    def sample_cue(words: list[str], probability: float = 1.0) -> list[str]:
        return [
            rng.choice(words) + rng.choice(["", ":", " is", " number", " me at"])
        ] * (rng.random() < probability)

    kind = rng.choice([*_PII_FORMATS, "phone"])
    rand_value = rng.random()
    if rand_value < 0.5:
        return sample_cue(PERSONAL_CUES, 0.4), kind, rng.choice(_PII_FORMATS[kind])
    if rand_value < 0.8:
        return (
            sample_cue(OTHER_CUES, 0.3) or sample_cue(PERSONAL_CUES, 0.2),
            None,
            rng.choice(_NON_PII_FORMATS),
        )
    if rand_value < 0.86:
        return sample_cue(PERSONAL_CUES), "phone", rng.choice(_PII_FORMATS_WITH_CUE)
    if rand_value < 0.92:
        return sample_cue(OTHER_CUES, 0.4), None, rng.choice(_PII_FORMATS_WITH_CUE)
    return sample_cue(OTHER_CUES), None, rng.choice(_NON_PII_FORMATS_WITH_CUE)


def _fill_format(rng: random.Random, kind: str | None, fmt: str) -> str:
    """Replace the placeholders in ``fmt`` with random values.

    Only half of the card numbers get a corrected Luhn check digit, since a mistyped number still leaks the real one.
    """
    generators = {
        "#": lambda: rng.randrange(10),
        "%": lambda: rng.randint(2, 9),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(2**16):x}",
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "Y": lambda: rng.randint(1950, 2030),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in fmt
    )
    if kind == "card" and rng.random() < 0.5:
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
