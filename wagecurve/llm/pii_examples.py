"""Generate tagger training batches from labelled passages augmented with synthetic PII."""

import random
import string
from collections.abc import Iterator, Sequence

import numpy as np

from wagecurve.llm.char_tagger import encode_symbols
from wagecurve.llm.pii_patterns import KINDS, Span

# Templates for synthetic values. Placeholders are filled at random; other characters are literal.
PLACEHOLDERS = {
    "9": (string.digits, 1, 1),
    "N": (string.digits, 1, 3),
    "W": (string.ascii_lowercase, 2, 9),
    "C": (string.ascii_uppercase, 2, 12),
    "H": ("0123456789abcdef", 3, 4),
    "X": ("0123456789abcdef", 14, 40),
    "U": (string.ascii_uppercase + string.digits, 6, 9),
    "B": (string.ascii_letters + string.digits, 7, 14),
    "P": (string.punctuation, 1, 3),
}
PII_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.WN@W.W.W",
        "W_W@W-W.W",
        "W [at] W [dot] W",
        "W.W(at)W.W",
        "W @ W.W",
    ),
    "ip": ("N.N.N.N", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": tuple(separator.join(["9999"] * 4) for separator in ("", " ", "-", ".")),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "(999) 999-9999",
        "999-999-9999",
    ),
    "secret": ("X", "X", "U9U9U", "B9B9B"),
}
PREFIX_TEMPLATES = {"secret": ("", "W=", "W: ", 'W = "')}
NON_PII_TEMPLATES = (
    *(
        "N",
        "9999",
        "9.9.",
        "9.9.9",
        "$N.99",
        "N%",
        "N,999",
        "9999-99-99",
        "99:99",
        "W9",
        "(9999)",
    ),
    *("C", "C-C 9.9", "CC", "WWWW", "WP", "P", "W://W.W/W", "@W", "W=W", 'W = "W"'),
)

_AUGMENTATION_RATE = 0.45


def generate_training_batches(
    passages: Sequence[tuple[str, Sequence[Span]]],
    batch_size: int,
    length: int,
    seed: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield symbol and tag arrays of shape ``(length, batch_size)`` indefinitely.

    Tags for PII kinds start at 1.
    """
    rng = random.Random(seed)
    encoded_passages = [_encode_with_tags(text, spans) for text, spans in passages]
    while True:
        examples = [
            _sample_example(rng, encoded_passages, length) for _ in range(batch_size)
        ]
        yield tuple(np.stack(examples, axis=-1))


def _sample_example(
    rng: random.Random, passages: list[np.ndarray], length: int
) -> np.ndarray:
    example = rng.choice(passages) if passages else _encode_with_tags("", [])
    if example.shape[1] < length:
        example = np.hstack(
            [example, _encode_with_tags(_fill_template(rng, " W" * length), [])]
        )
    start = rng.randint(0, min(example.shape[1] - length, length // 2))
    example = example[:, start : start + length]

    insertions = [
        _encode_with_tags(" " + _fill_template(rng, rng.choice(NON_PII_TEMPLATES)), [])
    ]
    if rng.random() < _AUGMENTATION_RATE:
        insertions.append(_generate_synthetic_value(rng))
    for insertion in insertions:
        insert_positions = np.flatnonzero((example[0] == ord(" ")) & (example[1] == 0))
        insert_positions = insert_positions[
            insert_positions + insertion.shape[1] < length
        ]
        if len(insert_positions):
            position = rng.choice(insert_positions.tolist())
            example = np.hstack(
                [example[:, :position], insertion, example[:, position:]]
            )
    return example[:, :length]


def _generate_synthetic_value(rng: random.Random) -> np.ndarray:
    kind = rng.choice(KINDS)
    prefix = " " + _fill_template(rng, rng.choice(PREFIX_TEMPLATES.get(kind, ("",))))
    value = _fill_template(rng, rng.choice(PII_TEMPLATES[kind]))
    suffix = '"' if prefix.endswith('"') else rng.choice(["", "", ".", ","])
    return _encode_with_tags(
        prefix + value + suffix, [Span(kind, len(prefix), len(prefix + value))]
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        alphabet, min_length, max_length = PLACEHOLDERS.get(char, (char, 1, 1))
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return "".join(map(expand_placeholder, template))


def _encode_with_tags(text: str, spans: Sequence[Span]) -> np.ndarray:
    tags = np.zeros(len(text), dtype=np.uint8)
    for kind, start, end in spans:
        tags[max(start, 0) : max(end, 0)] = KINDS.index(kind) + 1
    return np.stack([encode_symbols(text), tags])
