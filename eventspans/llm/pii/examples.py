"""Generate training data for an unlabelled corpus by inserting synthetic PII and hard negatives into its text.

Every value is generated at random from a template. None is taken from a real person or account.
"""

import string
from collections.abc import Iterator
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventspans.llm.columns import valid_text
from eventspans.llm.pii.detector import SPANS_TYPE
from eventspans.llm.pii.features import CUES, NON_PII_CUES
from eventspans.llm.pii.patterns import (
    KINDS,
    extract_digits,
    iban_remainder,
    is_valid,
    luhn_remainder,
)

# Placeholders: # is a digit, ^ a digit from 2 to 9, ~ a hex digit, * a letter or digit, & a word, and § a month.
# Templates that are PII in any context.
_DISTINCTIVE_TEMPLATES = {
    "email": [
        "& [at] & [dot] com",
        "&(at)&.org",
        "&.& at & dot net",
        "& @ &.com",
        "&é@&.de",
        "&##{at}&{dot}fr",
    ],
    "ip": [
        "2~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
        "2~~~:~~~::~~~~:~~",
        "2a0~:~~~~:~~~::~",
    ],
    "card": [
        "4###.####.####.####",
        "5###/####/####/####",
        "4### #### #### ####",
        "^###############",
    ],
    "phone": [
        *[
            "(^##) ^##-####",
            "^##-^##-####",
            "^##.^##.####",
            "0^ ## ## ## ##",
            "(0^#) #### ####",
            "1-8##-^##-####",
        ],
        *["00 ^# # ## ## ## ##", "00^# ^# ## ## ##"],
    ],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "ES## #### #### #### #### ####",
    ],
    "national_id": ["^##-##-####"],
    "secret": ["sk_live_" + "*" * 24, "ghp_" + "*" * 36],
}
# Templates that are PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "email": ["& at &.com"],
    "phone": [
        "^#########",
        "^## ####",
        "0^## ######",
        "^## ## ## ##",
        "^## ### ###",
        "0^#/#######",
        "^##-####",
    ],
    "national_id": ["#########", "### ## ####", "###### #####"],
    "birth_date": [
        "1#/0^/19##",
        "19##-0^-2#",
        "^.^.19##",
        "1# § 19##",
        "§ 2#, 200#",
        "0^-1#-##",
    ],
    "secret": [
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "*" * 19 + "#",
        "*" * 39 + "#",
        "*" * 42 + "#=",
        "&##!",
        "*****#**",
    ],
}
# Templates without digits. These are secrets when assigned to a secret cue word, and ordinary words otherwise.
_PASSPHRASE_TEMPLATES = ["&&", "&&&", "&&&&", "&-&-&", "&_&!"]
# Templates that are never PII.
_NON_PII_TEMPLATES = [
    "978-#-###-#####-#",
    "17###########",
    "^ ### ### ###",
    "^#.###.###",
    "## ### # #### ## ### ####",
    "### ### ### ### ### ### ###",
    "19##-20##",
    "20##-0^-1# 1#:2#:3#",
    "1#:3#:5#",
    "#.########",
    "#.##.####.###",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "&/&/20##/&-&-##",
    "https://&.org/&/######",
    "&_&_&_v#",
    "&&&#",
    "&@#.#.##",
    "## @ #.##",
    "XY## #### #### ####",
    "&=&##",
]
_ADJACENT_NUMBER_TEMPLATES = ["1#/2#", "###", "20##", "#" * 11]
_MONTHS = "January February March April May June July August September October November December".split()
_KEY_VALUE_TEMPLATES = [
    "{} {}",
    "{}: {}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}"',
    "{} is {}",
    "{} no. {}",
    "{}:\n{}",
]
_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_CONTEXT_CHARS = 160
_LABELLED_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})


def generate_synthetic_examples(
    docs: DataFrame, text: str = "text", examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate about `examples` rows of `text` and its ground-truth `spans`, regardless of the size of `docs`.

    Context snippets are taken from the middle of each text in a hash sample, with digits and @ signs removed to
    avoid introducing unlabelled PII. If `docs` has no text, the values are generated without surrounding prose.
    """
    texts_df = docs.select(valid_text(text).alias("text"))
    examples_per_context = 24
    contexts_df = (
        texts_df.where(
            F.pmod(
                F.xxhash64(F.lit(seed), "text"), F.lit(max(docs.count() // examples, 1))
            )
            == 0
        )
        .selectExpr(f"substr(text, length(text) DIV 2, {_CONTEXT_CHARS}) AS prose")
        .union(docs.sparkSession.range(1).selectExpr("'' AS prose"))
        .selectExpr("translate(prose, '0123456789@', '') AS prose")
        .distinct()
        .orderBy(F.xxhash64("prose"), "prose")
        .limit(max(examples // examples_per_context, 1))
        .agg(F.sort_array(F.collect_list("prose")).alias("carriers"))
    )
    return contexts_df.mapInArrow(
        partial(_generate_example_batches, examples=examples, seed=seed),
        from_arrow_schema(_LABELLED_SCHEMA),
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch], examples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    rng = Random(seed)
    for batch in batches:
        for contexts in batch["carriers"].to_pylist():
            rows = [
                _generate_example(contexts[i % len(contexts)], rng)
                for i in range(examples)
            ]
            yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)


def _generate_example(context: str, rng: Random) -> dict:
    kind = rng.choice(KINDS)
    pii_cue = rng.choice(CUES[kind].split())
    non_pii_cue = rng.choice([*NON_PII_CUES.split(), _fill_template("&", rng)])
    key_value_template = rng.choice(_KEY_VALUE_TEMPLATES)
    if kind == "secret" and rng.random() < 0.4:
        cue = rng.choice([pii_cue, pii_cue, non_pii_cue, None])
        value = _fill_template(rng.choice(_PASSPHRASE_TEMPLATES), rng)
        is_pii = cue == pii_cue and (
            "=" in key_value_template or ":" in key_value_template
        )
    elif is_pii := rng.random() < 0.5:
        template = rng.choice(
            _DISTINCTIVE_TEMPLATES.get(kind, []) + _AMBIGUOUS_TEMPLATES.get(kind, [])
        )
        cue = (
            pii_cue
            if template in _AMBIGUOUS_TEMPLATES.get(kind, [])
            else rng.choice([pii_cue, None])
        )
        value = _with_checksum(kind, _fill_template(template, rng))
    else:
        # For kinds with a checksum, the PII templates also yield hard negatives, provided the value fails the checksum.
        negative_templates = (
            _DISTINCTIVE_TEMPLATES[kind]
            if kind in ("card", "iban")
            else _AMBIGUOUS_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
        )
        template = rng.choice(rng.choice([_NON_PII_TEMPLATES, negative_templates]))
        cue = rng.choice([non_pii_cue, None])
        value = _fill_template(template, rng)
        if template in _DISTINCTIVE_TEMPLATES.get(kind, []) and is_valid(kind, value):
            return _generate_example(context, rng)

    phrase = (
        key_value_template.format(rng.choice([cue, cue.title(), cue.upper()]), value)
        if cue
        else value
    )
    # An adjacent number, such as a card's expiry date, causes the strict patterns to miss the value.
    prefix = (
        _fill_template(rng.choice(_ADJACENT_NUMBER_TEMPLATES), rng) + " "
        if kind == "card" and rng.random() < 0.3
        else ""
    )
    suffix = (
        " " + _fill_template(rng.choice(_ADJACENT_NUMBER_TEMPLATES), rng)
        if kind == "card" and rng.random() < 0.3
        else ""
    )
    phrase = f"{prefix}{phrase}{suffix}{rng.choice(['', '', '.', ','])}"
    insert_offset = context.find(" ", len(context) // 2) + 1
    start = insert_offset + phrase.rindex(value)
    spans = (
        [{"kind": kind, "start": start, "end": start + len(value)}] if is_pii else []
    )
    return {
        "text": f"{context[:insert_offset]}{phrase} {context[insert_offset:]}",
        "spans": spans,
    }


def _fill_template(template: str, rng: Random) -> str:
    uppercase_hex = rng.random() < 0.15

    def fill_placeholder(char: str) -> str:
        if char == "&":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        replacement = rng.choice(_MONTHS if char == "§" else _ALPHABETS.get(char, char))
        return replacement.upper() if uppercase_hex and char == "~" else replacement

    return "".join(map(fill_placeholder, template))


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + extract_digits(value[4:])):02}{value[4:]}"
    return value
