"""PII span detection for a single text: strict rules, high-recall candidate generators, and candidate features.

All searches run in linear time. ``(*SKIP)`` only prevents a failed match from restarting inside the same run.
"""

from collections.abc import Iterator

import regex

from yearfit.llm.boosting import NUM_BINS
from yearfit.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

# Prefilter: no rule or generator can match a text unless this does. Uses RE2 syntax so it can run on whole columns.
TRIGGER_PATTERN = r"[0-9@]|(?i:[\[(]at[\])]| dot )|:[A-Fa-f]*:"

# Context keywords that indicate PII, and keywords that indicate non-PII numbers and codes.
PERSONAL_CUES = (
    "address amex anrufen call card carte cell client contact correo courriel credit debit email fax host ip karte "
    "login mail mastercard mobile paid phone reach server tarjeta tel telefon telephone teléfono téléphone visa"
).split()
OTHER_CUES = (
    "article barcode bestellung build commande eur factura facture install invoice isbn item order pedido population "
    "price rechnung ref release score section serial sku ticket timestamp total tracking usd version views"
).split()

_CUE_CLASSES = dict.fromkeys(PERSONAL_CUES, 1) | dict.fromkeys(OTHER_CUES, 2)
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_DIGITS_PATTERN = regex.compile(r"[0-9]+")
_WORD_PATTERN = regex.compile(r"\p{L}+")
_AT = r"(?:@| @ | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_LOOSE_EMAIL_PATTERNS = (
    regex.compile(
        rf"[\w.%+-]++(*SKIP){_AT}[\w-]++(?:{_DOT}[\w-]++)*+", regex.IGNORECASE
    ),
    regex.compile(r"[\w.%+-]++(*SKIP) at [\w-]++(?: dot [\w-]++)++", regex.IGNORECASE),
)
_EMAIL_HINT_PATTERN = regex.compile(r"@|[\[(]at[\])]| dot ", regex.IGNORECASE)
_IPV6_PATTERN = regex.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_NUMBER_RUN_PATTERN = regex.compile(r"[0-9]++(?:[ ()./-]{1,3}+[0-9]++)*+")
_DATE_PATTERN = regex.compile(
    r"(?<![0-9])(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b"
)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _are_octets(groups: list[str]) -> bool:
    return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)


def _is_card(groups: list[str]) -> bool:
    return 13 <= len(digits := "".join(groups)) <= 19 and passes_luhn(digits)


# PII kind -> (strict pattern, character required in every match, validator for the match's digit groups).
_RULES = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        "@",
        lambda _: True,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), ".", _are_octets),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), "", _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        "+",
        lambda groups: 9 <= sum(map(len, groups)) <= 15,
    ),
}


def rule_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass its validator."""
    for kind, (pattern, required_char, is_valid) in _RULES.items():
        for match in pattern.finditer(text) if required_char in text else ():
            if is_valid(_DIGITS_PATTERN.findall(match[0])):
                yield Span(kind, *match.span())


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for pattern in _LOOSE_EMAIL_PATTERNS if _EMAIL_HINT_PATTERN.search(text) else ():
        yield from (Span("email", *match.span()) for match in pattern.finditer(text))
    if text.count(":") > 1:
        yield from (Span("ip", *match.span()) for match in _IPV6_PATTERN.finditer(text))
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        yield from _number_spans(
            text,
            [group.span() for group in _DIGITS_PATTERN.finditer(text, *run.span())],
        )


def _number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each window of consecutive digit groups whose length fits an IP address, card number or phone number."""
    for first_idx, (start, _) in enumerate(groups):
        n_digits = 0
        for n_groups, (last_start, end) in enumerate(
            groups[first_idx : first_idx + 7], 1
        ):
            n_digits += end - last_start
            if n_groups == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)
            if 13 <= n_digits <= 19:
                yield Span("card", start, end)
            if 7 <= n_digits <= 15:
                yield Span(
                    "phone", start - (text[start - 1 : start] in ("+", "(")), end
                )


def extract_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's format, adjacent characters and nearest cue words as integer features below ``NUM_BINS``."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGITS_PATTERN.findall(value) or [""]
    words = _WORD_PATTERN.findall(value)
    digits = "".join(groups)
    lengths = list(map(len, groups))
    format_features = [
        KINDS.index(span.kind),
        len(value),
        len(digits),
        len(groups),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        int(digits[:1] or 0),
        _is_card(groups),
        _are_octets(groups),
        bool(_DATE_PATTERN.search(before[-8:] + value + after[:8])),
        value[0] == "+",
        value.count("(") == value.count(")"),
        "::" in value,
        *map(value.count, " -./(:@"),
        len(words),
        len(words[-1]) if words and value.endswith(words[-1]) else 0,
    ]
    context_features = [
        *_adjacent_char_features(before[::-1]),
        *_adjacent_char_features(after),
        *_nearest_cue(_WORD_PATTERN.findall(before)[::-1]),
        *_nearest_cue(_WORD_PATTERN.findall(after)),
    ]
    return [
        min(int(feature), NUM_BINS - 1)
        for feature in format_features + context_features
    ]


def _adjacent_char_features(context: str) -> tuple[int, bool]:
    """Return the adjacent character's class and whether a number continues. ``context`` is ordered nearest first."""
    char = context[:1]
    char_class = (
        0
        if not char.strip()
        else 1 if char in ".-/()" else 2 if char == "+" else 4 if char.isalnum() else 3
    )
    return char_class, context[:4].lstrip(" ()./-")[:1].isdigit()


def _nearest_cue(words: list[str]) -> tuple[int, int]:
    """Return the nearest cue's class (0 if none) and its distance in words. ``words`` is ordered nearest first."""
    cues = (
        (_CUE_CLASSES.get(word.lower()), distance)
        for distance, word in enumerate(words[:_CONTEXT_WORDS])
    )
    return next((cue for cue in cues if cue[0]), (0, _CONTEXT_WORDS))
