"""Labelled training sentences for the default span model. All names and numbers are synthetic.

Each sentence contains one value: either PII or a hard negative that resembles it. If you have your own
annotated texts, pass them to `fit_span_model` instead of, or in addition to, these examples.
"""

from __future__ import annotations

import calendar
import json
import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ValueGenerator = Callable[[random.Random], str]

_NAMES = "anna ben carla dev emre fatima georg hana ivan josé kim lena müller noor olga pierre rené sam".split()
_FILLER = "the a we it was and then of to in that for on with as they said later today here this is now".split()


def generate_example_texts(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic `text` with ground-truth `spans`."""
    draw = random.Random(seed)
    rows_json = json.dumps([_generate_sentence(draw) for _ in range(count)])
    # Use a JSON literal, since deserializing a list of rows would require Python workers.
    schema = "array<struct<text string, spans array<struct<start int, end int, kind string>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )


def _template_generator(*templates: str) -> ValueGenerator:
    """Build a generator that fills a random template: `#` digit, `%` hex digit, `^` uppercase letter, `~` name."""
    choices = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "^": string.ascii_uppercase,
        "~": _NAMES,
    }
    return lambda draw: re.sub(
        "[#%^~]", lambda match: draw.choice(choices[match[0]]), draw.choice(templates)
    )


def _generate_card_number(draw: random.Random) -> str:
    payload = _template_generator(
        "4### #### #### ###",
        "5###-####-####-###",
        "4###.####.####.###",
        "#" * 15,
        "37## ###### ####",
    )(draw)
    digits = [int(digit) for digit in reversed(payload) if digit.isdigit()]
    return payload + str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _generate_iban(draw: random.Random) -> str:
    country, template = draw.choice(
        [
            ("DE", "#" * 18),
            ("ES", "#" * 20),
            ("GB", "^^^^" + "#" * 14),
            ("FR", "#" * 23),
        ]
    )
    account = _template_generator(template)(draw)
    check_digits = (
        98 - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return draw.choice(["", " "]).join(
        re.findall(".{1,4}", f"{country}{check_digits:02}{account}")
    )


def _generate_date(draw: random.Random) -> str:
    day = draw.randint(1, 28)
    month = draw.randint(1, 12)
    year = draw.randint(1930, 2025)
    month_name = calendar.month_name[month]
    numeric_dates = [
        f"{day:02}.{month:02}.{year}",
        f"{month}/{day}/{year}",
        f"{year}-{month:02}-{day:02}",
    ]
    return draw.choice(
        [*numeric_dates, f"{day} {month_name} {year}", f"{month_name} {day}, {year}"]
    )


def _generate_street_address(draw: random.Random) -> str:
    name = draw.choice(
        ["Maple", "Old Mill", "Station", "Harbor", "North Elm", "Chapel"]
    )
    return f"{draw.randint(1, 9999)} {name} {draw.choice(['Street', 'Road', 'Ave', 'Lane', 'Drive'])}"


_EMAIL = _template_generator(
    "~ [at] example [dot] com",
    "~.~(at)example.org",
    "~ at example dot net",
    "~é@example.de",
)
_PLAIN_PHONE = _template_generator(
    "(###) 555-####",
    "###-555-####",
    "+1 (###) 555-####",
    "+44 20 7946 ####",
    "0## #### ####",
)
_AMBIGUOUS_PHONE = _template_generator(
    "###555####",
    "555-####",
    "### 555 ####",
    "###.555.####",
    "0###/######",
    "0# ## ## ## ##",
)
_NUMBER = _template_generator(
    "#######",
    "1########",
    "2#########",
    "###-####",
    "97#-#-###-#####-#",
    "#" * 13,
    "#" * 16,
    "##.#####",
)
_FIGURES = _template_generator(
    "19##-19##",
    "20## - 20##",
    "1# ### ###",
    "1# ## ## ## ##",
    "1.##.####",
    "19## 19## 20## 20##",
)

# Each case is (PII kind or None for negatives, value generator, pipe-separated cues that may precede the value).
_CASES: tuple[tuple[str | None, ValueGenerator, str], ...] = (
    ("email", _EMAIL, "email:|write to|contact|reach me:|"),
    (
        "ip",
        _template_generator(
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%", "2001:db8::%%%%:%%%"
        ),
        "client|IP|logged in from|",
    ),
    (
        "card",
        _generate_card_number,
        "card number|Visa|credit card:|paid with|Kreditkarte||",
    ),
    (
        "card",
        _template_generator("4### #### #### ####"),
        "card number|my card is|credit card:",
    ),
    ("phone", _PLAIN_PHONE, "call|phone:|Tel.|call me on|||"),
    (
        "phone",
        _AMBIGUOUS_PHONE,
        "call|phone:|Tel.|my mobile is|fax|Telefon|téléphone :|my phone number is",
    ),
    ("national_id", _template_generator("9##-##-####"), "SSN|social security number|"),
    (
        "national_id",
        _template_generator("9########", "9## ## ####"),
        "SSN:|social security number is|tax id",
    ),
    ("iban", _generate_iban, "IBAN|transfer to|account:|"),
    (
        "birth_date",
        _generate_date,
        "born on|date of birth:|DOB|was born|geboren am|birthday is",
    ),
    (
        "address",
        _generate_street_address,
        "lives at|home address:|deliver to|moved to|",
    ),
    (
        None,
        _template_generator(
            "logo@2x.png", "~@1.#.##", "look at the dot product", "~@#.#.#-beta"
        ),
        "icon|install|package|",
    ),
    (
        None,
        _template_generator("1#:3#:5#", "%%:%%:%%:%%:%%:%%", "1:#:#", "add::face:##"),
        "at|timestamp|",
    ),
    (
        None,
        _NUMBER,
        "order|invoice no.|ISBN|serial|tracking code|total|population of|ticket|||",
    ),
    (None, _NUMBER, "call about order|your card for item|phone model|checksum|batch|"),
    (None, _FIGURES, "years|scores|version|pages|in|||"),
    (
        None,
        _template_generator("###-###-####", "###-##-####", "0######"),
        "part number|SKU|order|model|reference",
    ),
    (
        None,
        _template_generator("^^##^^^^########", "^^## #### #### ####"),
        "tracking|voucher|serial|",
    ),
    (None, _generate_date, "published|updated on|due|held on|on|since||"),
    (None, _generate_street_address, "the film|the novel"),
)


def _generate_sentence(draw: random.Random) -> dict:
    kind, generate_value, cues = draw.choice(_CASES)
    prefix_words = [
        *draw.choices(_FILLER, k=draw.randint(0, 8)),
        draw.choice(cues.split("|")),
    ]
    prefix = "".join(f"{word} " for word in prefix_words if word)
    value = generate_value(draw)
    endings = [".", ",", "", "", "\n"] + (
        [] if kind else [" units", " people", "%", "x"]
    )
    suffix = " ".join(
        [draw.choice(endings), *draw.choices(_FILLER, k=draw.randint(0, 6))]
    )
    span = {"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}
    return {"text": prefix + value + suffix, "spans": [span] if kind else []}
