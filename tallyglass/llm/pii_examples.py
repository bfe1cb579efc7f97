"""Synthetic training data for the PII model, for use when no annotated data is available.

Each example is a generated value with an optional cue word, surrounded by filler text. Unambiguous
formats are always labelled as PII; ambiguous formats only when they follow a cue of the same kind.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.llm.pii_candidates import RECOGNIZERS, NON_PII_CUES

# Each placeholder in a format is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "&": ascii_uppercase + digits,
    "*": ascii_letters + digits,
    "?": ascii_lowercase + " " * 6,
}

_UNAMBIGUOUS_FORMATS = {
    "tel": ["(###) ###-####", "###-###-####", "(0##) ### ####", "0# ## ## ## ##"],
    "ssn": ["###-##-####"],
    "iban": ["^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14, "^^" + "#" * 20],
    "device": ["%%:%%:%%:%%:%%:%%", "2001:%%%::%%%%:%%%:%%%%", ":".join(["%%%%"] * 8)],
    "address": ["## ^~~~~ Street", "#### ^~~~ ^~~~~~ Avenue", "# ^~~~~~~ Road"],
    "mailbox": ["~~~~ [at] ~~~~~ [dot] org", "~~~.~~~~(at)~~~~~~.com"],
    "secret": [
        "AKIA" + "&" * 16,
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
    ],
}
_AMBIGUOUS_FORMATS = {
    "tel": ["###-####", "#" * 10, "0### ######", "0##/#######", "### ### ###"],
    "ssn": ["#" * 9, "### ## ####"],
    "account": [
        "#" * 8,
        "#" * 12,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
    ],
    "birthdate": ["19##-0#-1#", "2#.0#.19##", "#/1#/##"],
    "secret": [
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "*" * 12,
        "*" * 24,
        "~~~~~~##",
        "^~~~~~~#",
    ],
}
_NON_PII_FORMATS = [
    *("~" * length for length in (7, 12, 20, 23, 30)),
    *("^" * length for length in (20, 26)),
    "^" + "~" * 21,
    "~~~~~-~~~~~~~-~~~~~~~~~",
    "~~~~_~~~~~~~_~~~~~~~~~~",
    "/~~~/~~~~~/~~~~~~/~~~~#",
    "1#:##:##",
    "#.##.##",
    "9##.3##.##.###",
    "#.#.#.#.###",
    "978-#-###-#####-#",
    "19##-20##",
    "# ### ###",
    "## ## ### # ## ####",
    "#.########",
    "+#######",
    "#" * 20,
]
_SEPARATORS = [" ", ": ", "=", ' = "', " is "]
_NEUTRAL_PREFIXES = ["", "~~~. ", "~~~~~: ", "~~~~=", '~~~ = "', "~~~\n"]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate ``num_rows`` deterministic examples with ``text`` and ``spans`` columns."""
    templates = [
        dict(zip(("kind", "value", "leads"), template))
        for template in _iter_templates()
    ]
    templates_schema = (
        "array<struct<kind: string, value: string, leads: array<string>>>"
    )
    template = _choose_by_hash(
        F.from_json(F.lit(json.dumps(templates)), templates_schema), "recipe"
    )
    templates_df = spark.range(num_rows).withColumn("recipe", template)
    prefix = F.concat(
        F.lit("?" * 30 + " "), _choose_by_hash(F.col("recipe.leads"), "lead")
    )
    parts_df = templates_df.select(
        "recipe.kind",
        _fill_template(prefix, "opening").alias("opening"),
        _fill_template(F.col("recipe.value"), "value").alias("value"),
    )
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat("opening", "value", F.lit(" and so on")).alias("text"),
        F.array_compact(F.array(F.when(F.isnotnull("kind"), span))).alias("spans"),
    )


def _iter_templates() -> Iterator[tuple[str | None, str, list[str]]]:
    """Yield ``(kind, format, prefixes)`` tuples, where ``kind`` is ``None`` for negative examples."""
    cue_prefixes = {
        r.kind: list(map("".join, product(r.cues, _SEPARATORS))) for r in RECOGNIZERS
    }
    non_pii_prefixes = [
        *map("".join, product(NON_PII_CUES, _SEPARATORS)),
        *_NEUTRAL_PREFIXES * 10,
    ]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        yield from product([kind], formats, [cue_prefixes[kind], _NEUTRAL_PREFIXES])
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        yield from product([kind], formats, [cue_prefixes[kind]])
        yield from product([None], formats, [non_pii_prefixes])
    yield from product([None], _NON_PII_FORMATS, [non_pii_prefixes])
    yield from product(
        [None], ["~" * 7, "~" * 11, "^~~~~~~~"], [cue_prefixes["secret"]]
    )


def _choose_by_hash(options: Column, salt: str) -> Column:
    return F.get(options, F.pmod(F.hash("id", F.lit(salt)), F.size(options)))


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def sample_char(placeholder: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, placeholder), placeholder)
        index = F.pmod(F.hash("id", F.lit(salt), position), F.length(alphabet))
        return F.substring(alphabet, index + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), sample_char), "")
