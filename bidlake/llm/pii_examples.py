"""Training snippets for the PII tagger, sampled from labelled texts or generated with synthetic values.

Pattern-based labels only cover what the patterns already match. Synthetic values add the formats they miss, as well
as hard negatives: numbers and codes that look like PII but are not.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from bidlake.llm.pii_patterns import Span

SNIPPET_LENGTH = 72

Snippet = tuple[str, list[Span]]

# Placeholders: # is a digit, <b> a number up to 255, <n> a short number, <w> a word, <t> a top-level domain, and <h> a
# hex digit, with an optional length such as <h4>.
FORMATS = {
    "email": (
        "<w>@<w>.<t>",
        "<w>.<w>@<w>.<t>",
        "<w>_<w>##@<w>-<w>.<t>",
        "<w>.<n>@<w>#.<w>.<t>",
        "<w>+<w>@<w>.co.<t>",
        "<w> [at] <w> [dot] <t>",
        "<w>.<w>(at)<w>.<t>",
        "<w>[at]<w>.<t>",
    ),
    "ip": (
        "<b>.<b>.<b>.<b>",
        "<b>[.]<b>[.]<b>[.]<b>",
        "2###:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>",
        "2<h3>:<h3>:<h4>:<h>:<h2>:<h4>:<h3>:<h4>",
        "<h4>:<h3>::<h4>:<h3>:<h4>",
    ),
    "card": (
        *(separator.join(["####"] * 4) for separator in ("", " ", "-", ".")),
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0###/#######",
    ),
}
HARD_NEGATIVES = (
    *"#|##|<n>|####|#####|#######|#########|<n>%|$<n>.##|#,###,###|<n>.<n>|(####)|[<n>]|<n>/<n>|+<n>|<w><n>".split(
        "|"
    ),
    *"####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-##-## ##:##:##|####-####|<n>-<n>|<n>, <n>, <n>".split(
        "|"
    ),
    *"#.#|#.##.#|v#.#.#|##.######, -##.######|978-#-###-#####-#|<n> <w> ####|<n> + <n> = <n>|# ### ###".split(
        "|"
    ),
    *"<h7>|<h32>|<h40>|0x<h8>|<h8>-<h4>-<h4>-<h4>-<h12>|<w>-####-###|<w>::<w>|<w>.<w>(<w>)|<w>_<w>|[<w>]".split(
        "|"
    ),
    *"@<w>|<n> @ $<n>|www.<w>.<t>|https://<w>.<t>/<w>/<n>|<w> at <w>|<w>.<t>|(<w>)|<w>-<w>".split(
        "|"
    ),
)

_TOP_LEVEL_DOMAINS = "com org net edu io de fr es uk info".split()
_PREFIXES = (*'       \n(<"', ": ", "=", ", ", ". ")
_SUFFIXES = (*"      \n", ". ", ".\n", ", ", ") ", "> ", '" ', "; ", "! ", "? ")
_PLACEHOLDER_PATTERN = re.compile(r"#|<([bnwth])([0-9]*)>")


def sample_snippets(
    text: str, spans: Sequence[Span], max_samples: int
) -> Iterator[Snippet]:
    """Yield up to ``max_samples`` span-centred snippets and as many random ones, each with its spans clipped to fit."""
    rng = random.Random(len(text))
    max_start = max(len(text) - SNIPPET_LENGTH, 0)
    centred_starts = (
        (span.start + span.end - SNIPPET_LENGTH) // 2
        for span in rng.sample(spans, min(max_samples, len(spans)))
    )
    random_starts = (
        rng.randint(0, max_start)
        for _ in range(min(max_samples, 1 + len(text) // SNIPPET_LENGTH))
    )
    for start in sorted(
        {min(max(offset, 0), max_start) for offset in (*centred_starts, *random_starts)}
    ):
        end = start + SNIPPET_LENGTH
        overlapping = (span for span in spans if span.start < end and span.end > start)
        yield text[start:end], [
            Span(kind, max(a, start) - start, min(b, end) - start)
            for kind, a, b, _ in overlapping
        ]


def generate_synthetic_snippets(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> Iterator[Snippet]:
    """Yield snippets of background text or random words with synthetic PII values and hard negatives inserted."""
    rng = random.Random(seed)

    def sample_background(length: int) -> str:
        text = rng.choice(backgrounds) if backgrounds and rng.random() < 0.7 else ""
        while len(text) < length:
            text += _random_word(rng) + rng.choice(
                _SUFFIXES if rng.random() < 0.9 else string.punctuation
            )
        return text[rng.randint(0, len(text) - length) :][:length]

    for _ in range(count):
        text, spans = "", []
        while True:
            kind = rng.choice(list(FORMATS)) if rng.random() < 0.45 else None
            value = _PLACEHOLDER_PATTERN.sub(
                lambda match: _fill_placeholder(match, rng),
                rng.choice(FORMATS.get(kind, HARD_NEGATIVES)),
            )
            prefix = (
                text + sample_background(rng.randint(0, 16)) + rng.choice(_PREFIXES)
            )
            if len(prefix + value) >= SNIPPET_LENGTH:
                break
            spans += [Span(kind, len(prefix), len(prefix + value))] if kind else []
            text = (
                prefix
                + value
                + rng.choice(_SUFFIXES if rng.random() < 0.9 else "#$%&*|")
            )
        yield (text + sample_background(SNIPPET_LENGTH))[:SNIPPET_LENGTH], spans


def _fill_placeholder(placeholder: re.Match, rng: random.Random) -> str:
    match placeholder[1]:
        case "b":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        case "n":
            return str(rng.randrange(10 ** rng.randint(1, 4)))
        case "w":
            return _random_word(rng)
        case "t":
            return rng.choice(_TOP_LEVEL_DOMAINS)
        case "h":
            return "".join(rng.choices("0123456789abcdef", k=int(placeholder[2] or 1)))
    return rng.choice(string.digits)


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeinorsté", k=rng.randint(1, 9))
    )
