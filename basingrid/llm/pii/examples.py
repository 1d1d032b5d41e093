"""Synthetic annotated snippets for training when no annotated real text is available.

Every value is randomly generated from a template. Hard negatives, such as order numbers and file
hashes, appear in the same contexts as PII, and some templates count as PII only after a keyword.
As a result, neither format nor context alone separates the classes.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from basingrid.llm.expressions import create_literal_df
from basingrid.llm.pii.candidates import PII_KEYWORDS, NON_PII_KEYWORDS, PII_KINDS

ANNOTATIONS_SCHEMA = (
    "text: string, spans: array<struct<kind: string, start: int, end: int>>"
)

# In a template, # is a random digit and a placeholder in braces is filled by ``_generate_value``.
PII_TEMPLATES = {
    "email": (
        "{word} [at] {word} [dot] com",
        "{word}.##(at){word}#.{word}.org",
        "{word} at {word} dot net",
        "{word} dot {word} AT {word} DOT {word} DOT de",
        "{word}## @ {word}.com",
        "{word}[at]{word}[.]{word}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "{octet}[.]{octet}[.]{octet}[.]{octet}",
        "{octet} dot {octet} dot {octet} dot {octet}",
        "2001:db8:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}",
        "2001:db8::{hex4}:{hex4}",
    ),
    "card": ("{card}", "{card }", "{card-}", "{card.}"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "1-###-###-####",
        "###.###.####",
        "### ### ####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "00## ### #######",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/######",
    ),
    "id_number": ("1##-##-####", "5##-##-####", "0##-##-####"),
    "iban": ("{iban}", "{iban }"),
    "secret": ("ghp_{mixed36}", "sk-{mixed32}", "AKIA####{upper12}"),
}
CONTEXTUAL_PII_TEMPLATES = {
    "email": ("{word} at {word}.com",),
    "phone": ("##########", "### ### ###", "###########"),
    "id_number": ("#########", "### ## ####"),
    "secret": ("{hex40}", "{hex32}", "{hex64}", "{mixed24}", "{mixed40}"),
}
HARD_NEGATIVE_TEMPLATES = (
    "{no_card}",
    "{no_card }",
    "{no_card-}",
    "{word} at {word} dot {word}",
    "{word} at {word}.{word}",
    "{no_octet}.{octet}.{octet}.{octet}",
    "{octet}.{no_octet}.{no_octet}.{no_octet}",
    "##:##:##",
    "####-##-## ##:##:##",
    "##.##.####",
    "####-####",
    "### ### ###.##",
    "####.######",
    "##.######",
    "########",
    "############",
    "+## ######",
    "978-#-###-#####-#",
    "9##-##-####",
    "{upper2}################",
    "{hex8}-{hex4}-{hex4}-{hex4}-{hex12}",
    "{word}-{word}-{word}-{word}-####",
    "/{word}/##########/{hex32}",
)
_FILLER_TEMPLATE = " {word}" * 3
_SUFFIX_TEMPLATES = (
    " ",
    f",{_FILLER_TEMPLATE} ",
    f".{_FILLER_TEMPLATE}\n",
    *[f"{_FILLER_TEMPLATE} "] * 3,
)
_ALPHABETS = {
    "hex": string.hexdigits[:16],
    "upper": string.ascii_uppercase,
    "mixed": string.ascii_letters + string.digits * 2,
}


def _generate_value(placeholder: str, option: str, rng: Random) -> str:
    """Generate a random value. ``option`` is its length or the separator between groups of four."""
    digits = "".join(rng.choices(string.digits, k=18))
    if placeholder in _ALPHABETS:
        return "".join(rng.choices(_ALPHABETS[placeholder], k=int(option)))
    if placeholder == "word":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
    if placeholder in ("octet", "no_octet"):
        return str(
            rng.randrange(256) if placeholder == "octet" else rng.randrange(256, 1000)
        )
    if placeholder == "iban":
        value = f"DE{98 - int(digits + '131400') % 97:02d}{digits}"
    else:
        luhn_sum = sum(
            sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits[:15])
        )
        checksum_error = 0 if placeholder == "card" else rng.randint(1, 9)
        value = f"{digits[:15]}{(checksum_error - luhn_sum) % 10}"
    return option.join(re.findall(".{1,4}", value))


def _render_template(template: str, rng: Random) -> str:
    with_digits = re.sub("#", lambda _: rng.choice(string.digits), template)
    return re.sub(
        r"\{([a-z_]+)(.*?)\}", lambda m: _generate_value(m[1], m[2], rng), with_digits
    )


def _sample_phrase_templates(rng: Random) -> tuple[str, str, str | None]:
    """Sample a prefix template, a value template and the PII kind (``None`` for a negative)."""
    kind = rng.choice(PII_KINDS)
    pii_prefix, non_pii_prefix = (
        rng.choice(keywords) + rng.choice((" ", ": ", " is ", " me on ", ' = "', "="))
        for keywords in (PII_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    neutral_prefix = rng.choice(("", "", "(", '"', "{word}: ", '{word} = "'))
    pii_template = rng.choice(PII_TEMPLATES[kind])
    choices = [
        (rng.choice((pii_prefix, neutral_prefix, neutral_prefix)), pii_template, kind),
        (
            rng.choice((pii_prefix, non_pii_prefix, neutral_prefix, neutral_prefix)),
            rng.choice(HARD_NEGATIVE_TEMPLATES),
            None,
        ),
    ] * 2
    if kind in ("phone", "id_number"):
        choices.append(
            (non_pii_prefix, pii_template, kind if pii_template[0] in "+(" else None)
        )
    if kind in CONTEXTUAL_PII_TEMPLATES:
        contextual_template = rng.choice(CONTEXTUAL_PII_TEMPLATES[kind])
        choices += [
            (pii_prefix, contextual_template, kind),
            (rng.choice((non_pii_prefix, neutral_prefix)), contextual_template, None),
        ]
    return rng.choice(choices)


def _generate_snippet(rng: Random) -> dict:
    text = _render_template(rng.choice(("", "{word} {word} ", "{word}.\n")), rng)
    spans = []
    for _ in range(3):
        prefix, template, kind = _sample_phrase_templates(rng)
        text += _render_template(prefix, rng)
        value = _render_template(template, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        suffix = rng.choice(_SUFFIX_TEMPLATES)
        text += value + '"' * prefix.endswith('"') + _render_template(suffix, rng)
    return {"text": text, "spans": spans}


def generate_synthetic_annotations(
    spark: SparkSession, n_snippets: int = 3_000, seed: int = 1
) -> DataFrame:
    """Generate ``(text, spans)`` rows with three values per text, deterministic for a given seed."""
    rng = Random(seed)
    return create_literal_df(
        spark, (_generate_snippet(rng) for _ in range(n_snippets)), ANNOTATIONS_SCHEMA
    )
