"""A small synthetic dataset for bootstrapping a PII tagger until real labels are available.

Sentences consist of random words and values generated from the templates below. In a template, # is
a digit, ^ an uppercase letter, & a hexadecimal digit, * any letter or digit, and ~ a word.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footlights.llm.shape_tagger import SPAN_FIELDS

# Common formats for each kind of PII.
PII_FORMATS = {
    "email": (
        *("~@~.~", "~.~@~.~", "~##@~.~.~", "~_~@~-~.~", "^~.^~@~.~", "~.##@~#.~.~"),
        *("~[at]~.~", "~(at)~.~", "~[at]~[dot]~", "~.~[at]~.~"),
    ),
    "ip": (
        *("&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&", "&&&&:&&&:&&&&:&:&:&&&&:&&&:&&&&"),
        *("&&&&:&&&::&&&&:&&&:&&&&", "&&&&::&&&:&&&&:&&&&:&&&&"),
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+# (###) ###-##-##",
            "+## ## #### ####",
            "+###########",
        ),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "#-###-###-####",
            "# (###) ###-##-##",
        ),
    ),
    "iban": (
        *(
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^## ^^^^ #### #### ##",
        ),
        *("^^####################", "^^##^^^^##############"),
    ),
    "mac": ("&&:&&:&&:&&:&&:&&", "&&-&&-&&-&&-&&-&&"),
    "national_id": ("###-##-####", "###.###.###-##", "^^######^"),
}
# Hard negatives that resemble PII: dates, amounts, versions, URLs, codes and markup.
NON_PII_FORMATS = (
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##-##-####",
        "##:##",
        "##:##:##",
        "####-####",
    ),
    *(
        "####-##-##^##:##:##",
        "(####)",
        "(###)",
        "(##)",
        "[##]",
        "###-###",
        "##-##",
        "#### ####",
    ),
    *(
        "#.##",
        "###.##",
        "#,###,###",
        "#.###.###",
        "# ### ###",
        "$###",
        "##%",
        "+##",
        "+#.#",
        "-##",
    ),
    *(
        "#.#",
        "#.#.##",
        "~#.##.#",
        "##.###.##.###",
        "###.###.###.###",
        "###-#-##-######-#",
    ),
    *(
        "~://~.~/~",
        "~://~.~.~/~/###",
        "~.~",
        "~.~.~",
        "/~/~/~.~",
        "~::~",
        "~-~",
        "~_~",
        "@~",
    ),
    *(
        "~(~)",
        "~[#]",
        "~[~]",
        "~.~(~)",
        "~=~",
        "~=###",
        "<~>",
        "</~>",
        "~'~",
        "^^^",
        "^^^^",
        "^^",
    ),
    *(
        "^^-####",
        "^^##",
        "^#",
        "^~ ^~",
        "| ~ | ### |",
        "-",
        "--",
        "=",
        "{",
        "}",
        "...",
        "/",
    ),
    *("#" * digits for digits in (1, 2, 3, 4, 5, 6, 8, 10, 11, 13, 16, 20)),
    *("&" * 8, "&" * 32, "&" * 40, "*" * 12, "*" * 20, "*" * 40, "~=" + "*" * 24),
    *("^^^^^#^^#^^^##^^^#^^", "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"),
)

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PUNCTUATION_TEMPLATES = ("{}",) * 14 + (
    "{},",
    "{},",
    "{}.",
    "{}.",
    "{}:",
    "{}?",
    '"{}"',
    "({})",
    "<{}>",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `count` labelled sentences (`text`, `spans`), deterministically for a given seed."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    rows = pa.Table.from_pylist([_generate_sentence(rng) for _ in range(count)], schema)
    return spark.createDataFrame(
        rows, f"text string, spans array<struct<{SPAN_FIELDS}>>"
    )


def _generate_sentence(rng: random.Random) -> dict[str, object]:
    text, spans = "", []
    for _ in range(rng.randint(1, 16)):
        kind, random_draw = None, rng.random()
        if random_draw < 0.12:
            kind = rng.choice(list(PII_FORMATS))
            value = _fill_template(rng, rng.choice(PII_FORMATS[kind]))
        elif random_draw < 0.18:
            noise_chars = string.punctuation + rng.choice(
                ["", string.digits, _PLACEHOLDER_ALPHABETS["*"]]
            )
            value = "".join(rng.choices(noise_chars, k=rng.randint(1, 24)))
        else:
            value = _fill_template(
                rng,
                rng.choice(NON_PII_FORMATS if random_draw < 0.42 else ("~", "~", "^~")),
            )
        prefix, suffix = rng.choice(_PUNCTUATION_TEMPLATES).split("{}")
        start = len(text) + len(prefix)
        if kind:
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        text += f"{prefix}{value}{suffix} "
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(
                rng.choices(string.ascii_lowercase, k=int(rng.triangular(1, 18, 2)))
            )
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
