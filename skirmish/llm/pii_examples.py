"""A small synthetic dataset for training the PII tagger when no labelled data is available.

All values are randomly generated with a fixed seed, so the output is deterministic.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Value templates for each PII kind. `#` is a digit, `&` a number below 256, `~` a word, `^` a capitalised word,
# `!` an uppercase letter, `%` eight hexadecimal digits, and `*` eight alphanumeric characters.
FORMATS = {
    "email": ("~@~.~", "~.~@~.~", "~.##@~#.~.~", "~_~##@~.~", "^.^@~-~.~", "~+~@~.~"),
    "ip": ("&.&.&.&",),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "0# ## ## ## ##",
    ),
    "secret": (
        "%%%%",
        "%%%%%",
        "%%%%%%%%",
        "****",
        "~_*****",
        "~-****",
        "!!!!#!!#!!!##!!!!#!!",
    ),
    "national_id": ("###-##-####",),
    "iban": ("!!####################", "!!## #### #### #### #### ##"),
    "name": ("^ ^", "^ ^", "^ ^-^"),
    "address": ("## ^ Street", "### ^ Avenue", "# ^ ^ Lane", "#### ^ Drive"),
}
# Context templates for each PII kind. Names always need a cue because capitalisation alone is a weak signal.
CONTEXTS = {
    "email": ("{}", "{}", "write to {}", "email: {}", "<{}>"),
    "ip": ("{}", "{}", "from {}", "host {}"),
    "card": ("{}", "{}", "card {}", "card number: {}"),
    "phone": ("{}", "{}", "call {}", "phone: {}", "tel. {}"),
    "secret": (
        'token = "{}"',
        "token={}",
        'api_key: "{}"',
        "secret = '{}'",
        "password: {}",
        "Bearer {}",
        "key {}",
    ),
    "national_id": ("{}", "SSN {}", "social security number: {}"),
    "iban": ("{}", "IBAN {}", "account: {}"),
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "contact {}",
    ),
    "address": ("{}", "lives at {}", "address: {}"),
}
# Hard negatives: templates for text that resembles PII but is not.
NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#######",
    "#.#",
    "version #.#.#",
    "Version #.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "$##.##",
    "#,###,###",
    "pages ###-###",
    "####-####",
    "(####)",
    "# ## ### #",
    "!! !!-!! #.#",
    "~#",
    "^ ^",
    "^ ^ ^",
    "by ^ ^",
    "is ^ ^",
    "the ^ ^ ^, ~",
    "^ ^ ^ ^ ^ ^",
    "~-~",
    "~.~",
    "~/~",
    "@~",
    "checksum %%%%",
    '~ = "~"',
    "~~~~~",
    "^~~~~",
    "^. ^. ^",
    "~. !. ^",
    "^ !. ^ ~",
)
FILLER_WORDS = "the of and to a in is that for with was on by at from my de la le les des que en el der die und".split()
PUNCTUATION = (
    *"......,,,,",
    "!",
    "?",
    ";",
    ":",
    "!!",
    "...",
    " -",
    " |",
    "***",
    "###",
    "$$",
    "%%",
    "&&",
)

_SCHEMA = "text string, spans array<struct<kind: string, start: long, stop: long>>"


def generate_labelled_examples(spark: SparkSession, count: int = 2000) -> DataFrame:
    """Generate `count` rows of short `text` and its PII `spans`, each with a `kind`, `start` and `stop`."""
    rng = random.Random(0)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)]), _SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    punctuation_rate = rng.choice((0.15, 0.15, 0.4, 0.9))
    text = _random_filler(rng, punctuation_rate)
    spans = []
    if rng.random() < 0.6:
        kind = rng.choice([*FORMATS, "name"])
        prefix, _, suffix = rng.choice(CONTEXTS[kind]).partition("{}")
        value = _fill_template(rng, rng.choice(FORMATS[kind]))
        spans.append(
            {
                "kind": kind,
                "start": len(text + prefix),
                "stop": len(text + prefix + value),
            }
        )
        text += prefix + value + suffix
    else:
        text += _fill_template(rng, rng.choice(NON_PII_FORMATS))
    text += (
        rng.choice(PUNCTUATION) * (rng.random() < punctuation_rate)
        + " "
        + _random_filler(rng, punctuation_rate)
    )
    use_uppercase = rng.random() < 0.15 and not any(
        span["kind"] == "name" for span in spans
    )
    return {"text": text.upper() if use_uppercase else text, "spans": spans}


def _random_filler(rng: random.Random, punctuation_rate: float) -> str:
    text = ""
    for _ in range(rng.choice((0, 1, 3, 6, 9))):
        word = rng.choice(FILLER_WORDS) if rng.random() < 0.5 else _random_word(rng)
        should_capitalise = text.endswith(". ") or rng.random() < 0.3
        text += (
            (word.capitalize() if should_capitalise else word)
            + rng.choice(PUNCTUATION) * (rng.random() < punctuation_rate)
            + " "
        )
    return text


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "&": lambda: str(rng.randrange(256)),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).capitalize(),
        "!": lambda: rng.choice(string.ascii_uppercase),
        "%": lambda: rng.randbytes(4).hex(),
        "*": lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=8)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
