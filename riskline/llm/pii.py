"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A value that passes its kind's validation is read as a mixed-radix number, permuted under a key by `feistel`, and
written back with its own separators and, where it has any, fresh check digits. Equal values get equal pseudonyms
in every document, however they are punctuated, and different values different ones. No table of values is kept,
nothing is shuffled, and whoever has the key can undo it.
"""

from __future__ import annotations

import string
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    isnotnull,
    left,
    lit,
    lower,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from riskline.llm.expressions import nested_literal, let, total
from riskline.llm.feistel import digit, permute

# A character is replaced by one of its own alphabet, and keeps its case.
_DIGITS = (string.digits,)
_HEXADECIMAL = (string.digits, "abcdef")
_ALPHANUMERIC = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)
# The international calling codes of one and two digits; all others have three.
_CALLING_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# The countries of the IBAN registry by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DATE = "1900-01-01"
_DATE_RADICES = (17, 4297)
# The days of every year that can't be taken for a month, and the 7 * 7 leap years from 1904 to 2096.
_LATE_DAYS = [
    f"{day}/{month:02}"
    for month in range(1, 13)
    for day in range(13, monthrange(1900, month)[1] + 1)
]
_LEAP_DAY = "29/02"
_FIRST_LEAP_YEAR = 1904
# A value stands apart from ASCII letters and digits, though a time may follow a date. It has a digit or an at
# sign in or right after its first word, which rules out most words quickly.
_VALUE_START_BOUNDARY = r"(?<![0-9A-Za-z])(?=[^\s\d@]{0,64}+ ?[\d@])"
_VALUE_END_BOUNDARY = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"


@dataclass(frozen=True)
class PiiKind:
    """Values of the `shape`, a pattern without groups, that stand `after` a context and pass `is_valid`.

    `digits` reads a value as a mixed-radix number, and `written` puts other digits' values in their place.
    `tweak` is a part of the value that stays, and that chooses the permutation together with the key.
    """

    name: str
    shape: str
    digits: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    tweak: Callable[[Column], Column] = lambda _: lit("")
    after: str = ""


def pseudonymize_text(text: Column | str, key: str, inverse: bool = False) -> Column:
    """A struct of the `text` with every value of `KINDS` replaced, and the `kinds` of those values in order.

    With `inverse`, pseudonyms are turned back into their values. Anything that only looks like a value, such as
    a card number with a wrong check digit, stays. A null text stays null and has no kinds.
    """
    text = col(text) if isinstance(text, str) else text
    shapes = "|".join(f"{kind.after}(?:{kind.shape})" for kind in PII_KINDS)
    pattern = f"{_VALUE_START_BOUNDARY}(?:{shapes}){_VALUE_END_BOUNDARY}"

    def replace(value: Column) -> Column:
        kind_name = coalesce(
            *[
                when(
                    value.rlike(f"^(?:{kind.shape})$") & kind.is_valid(value), kind.name
                )
                for kind in PII_KINDS
            ]
        )
        return let(
            kind_name,
            lambda name: struct(
                name.alias("kind"), pseudonym(value, name).alias("value")
            ),
        )

    def pseudonym(value: Column, name: Column) -> Column:
        def by_kind(choice: Callable[[PiiKind], Column]) -> Column:
            return coalesce(
                *[when(name == kind.name, choice(kind)) for kind in PII_KINDS]
            )

        tweak = concat_ws(":", name, by_kind(lambda kind: kind.tweak(value)))
        others = permute(by_kind(lambda kind: kind.digits(value)), tweak, key, inverse)
        written = let(
            others, lambda values: by_kind(lambda kind: kind.written(value, values))
        )
        return when(name.isNull(), value).otherwise(written)

    def rewritten(replaced: Column) -> Column:
        woven = _interleave(split(text, pattern), replaced["value"])
        return struct(
            woven.alias("text"), array_compact(replaced["kind"]).alias("kinds")
        )

    untouched = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    values = regexp_extract_all(text, lit(pattern), 0)
    return when(
        text.rlike(r"[\d@]"), let(transform(values, replace), rewritten)
    ).otherwise(untouched)


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """`docs` with `pseudonyms` in its `text`. Every row and every other column stays as it is."""
    return docs.withColumn("text", pseudonymize_text("text", key, inverse)["text"])


def pseudonymize_and_report(docs: DataFrame, key: str) -> DataFrame:
    """For every row: `doc_id`, the `text` with `pseudonyms`, `n_replaced`, and the `kinds` of those values."""
    rewritten = docs.select("doc_id", pseudonymize_text("text", key).alias("result"))
    n_replaced = size("result.kinds").cast("long").alias("n_replaced")
    return rewritten.select("doc_id", "result.text", n_replaced, "result.kinds")


def _interleave(gaps: Column, fillings: Column) -> Column:
    """The text that has the `fillings` between the `gaps`, of which there is one more."""
    return array_join(
        zip_with(gaps, fillings, lambda gap, filling: concat_ws("", gap, filling)), ""
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _make_characterwise_kind(
    name: str,
    shape: str,
    parts: str,
    alphabets: tuple[str, ...],
    finish: Callable[[Column], Column] = lambda value: value,
    **options,
) -> PiiKind:
    """A kind whose characters are permuted in place, within the second of the three groups of `parts`."""
    every_letter = "".join(alphabets)
    character = f"[{every_letter}{every_letter.upper()}]"

    def alphabet(letter: Column) -> Column:
        return coalesce(
            *[
                when(lit(letters).contains(lower(letter)), letters)
                for letters in alphabets
            ]
        )

    def digits(value: Column) -> Column:
        return transform(
            _extract_all(regexp_extract(value, parts, 2), character),
            lambda letter: digit(
                position(lower(letter), alphabet(letter)) - 1,
                F.length(alphabet(letter)),
            ),
        )

    def respelled(letter: Column, number: Column) -> Column:
        other = substr(alphabet(letter), number.cast("int") + 1, lit(1))
        return when(letter == lower(letter), other).otherwise(upper(other))

    def written(value: Column, values: Column) -> Column:
        head, body, tail = (regexp_extract(value, parts, group) for group in (1, 2, 3))
        body = _interleave(
            split(body, character),
            zip_with(_extract_all(body, character), values, respelled),
        )
        return let(concat(head, body, tail), finish)

    return PiiKind(name, shape, digits, written, **options)


def _luhn_remainder(number: Column) -> Column:
    def weighted(character: Column, place: Column) -> Column:
        return let(
            character.cast("int") * (1 + place % 2),
            lambda product: product % 10 + floor(product / 10),
        )

    return total(transform(reverse(_extract_all(number, r"\d")), weighted)) % 10


def _with_luhn_check_digit(card: Column) -> Column:
    payload = regexp_replace(card, r"\d$", "")
    return concat(
        payload,
        pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10)).cast("string"),
    )


def _build_iban_pattern() -> str:
    """In one piece or in groups of four. Only its country's length tells the last group from a word after it."""

    def groups(length: int) -> str:
        whole, rest = divmod(length - 4, 4)
        return rf"(?: [A-Z\d]{{4}}){{{whole}}}" + (
            rf" [A-Z\d]{{{rest}}}" if rest else ""
        )

    registered = "|".join(
        rf"(?:{countries})\d\d{groups(length)}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    any_other = r"....(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{registered}|{any_other})"


def _iban_remainder(iban: Column) -> Column:
    rotated = _extract_all(concat(substr(iban, lit(5)), left(iban, lit(4))), r"\w")
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        numbers,
        lit(0),
        lambda rest, one: (rest * when(one < 10, 10).otherwise(100) + one) % 97,
    )


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _with_iban_check_digits(iban: Column) -> Column:
    return overlay(
        iban,
        format_string("%02d", 98 - _iban_remainder(overlay(iban, lit("00"), 3))),
        3,
    )


def _min_octet_value(octet: Column) -> Column:
    return element_at(lit([0, 10, 100]), F.length(octet))


def _ip_address_to_digits(address: Column) -> Column:
    """Each octet among those with as many figures, so that the address keeps its length."""
    radices = lit([10, 90, 156])
    return transform(
        split(address, r"\."),
        lambda octet: digit(
            octet.cast("int") - _min_octet_value(octet),
            element_at(radices, F.length(octet)),
        ),
    )


def _format_ip_address(address: Column, values: Column) -> Column:
    octets = zip_with(
        split(address, r"\."),
        values,
        lambda octet, value: _min_octet_value(octet) + value,
    )
    return array_join(octets.cast("array<string>"), ".")


def _ssn_to_digits(number: Column) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""
    area, group, serial = (split(number, "-")[place].cast("int") for place in range(3))
    return array(
        digit(area - 1 - (area > 666).cast("int"), 898),
        digit(group - 1, 99),
        digit(serial - 1, 9999),
    )


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _date(value: Column) -> Column:
    return coalesce(*[try_to_date(value, layout) for layout in _DATE_FORMATS])


def _date_to_digits(value: Column) -> Column:
    low, high = _DATE_RADICES
    days = datediff(_date(value), lit(_FIRST_DATE).cast("date"))
    return let(
        days, lambda day: array(digit(day % low, low), digit(floor(day / low), high))
    )


def _format_date(value: Column, values: Column) -> Column:
    def in_same_format(date: Column) -> Column:
        return coalesce(
            *[
                when(try_to_date(value, layout).isNotNull(), date_format(date, layout))
                for layout in _DATE_FORMATS
            ]
        )

    days = (values[1] * _DATE_RADICES[0] + values[0]).cast("int")
    return let(date_add(lit(_FIRST_DATE).cast("date"), days), in_same_format)


def _day_first_date_to_digits(value: Column) -> Column:
    day = left(value, lit(5))
    year = right(value, lit(4)).cast("int")
    leaps = floor((year - _FIRST_LEAP_YEAR) / 4)
    in_any_year = digit(
        array_position(nested_literal(_LATE_DAYS, "array<string>"), day) - 1,
        len(_LATE_DAYS),
    )
    of_leap_day = array(digit(leaps % 7, 7), digit(floor(leaps / 7), 7))
    return when(day == _LEAP_DAY, of_leap_day).otherwise(
        array(in_any_year, digit(year - 1900, 200))
    )


def _format_day_first_date(value: Column, values: Column) -> Column:
    leap_day = concat_ws(
        "/", lit(_LEAP_DAY), _FIRST_LEAP_YEAR + 4 * (values[0] + 7 * values[1])
    )
    other = concat_ws(
        "/",
        get(nested_literal(_LATE_DAYS, "array<string>"), values[0].cast("int")),
        1900 + values[1],
    )
    return when(value.startswith(_LEAP_DAY), leap_day).otherwise(other)


# The kinds of personal data, in the order in which they are tried. An e-mail address keeps its domain, an IBAN
# its country, a card its first digit, which tells the network, and a telephone number its calling code. A date
# with slashes that can only be read day first becomes another such date, or it couldn't be turned back.
PII_KINDS = (
    _make_characterwise_kind(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        "^()([^@]+)(@.+)$",
        _ALPHANUMERIC,
        tweak=lambda address: lower(substring_index(address, "@", -1)),
    ),
    _make_characterwise_kind(
        "secret",
        "[0-9a-fA-F]{32,128}",
        "^()(.+)()$",
        _HEXADECIMAL,
        after=r"(?=[0-9a-fA-F]{32})(?<=(?i:token|secret|key|password)\W{1,12})",
    ),
    _make_characterwise_kind(
        "iban",
        _build_iban_pattern(),
        "^(....)(.+)()$",
        _ALPHANUMERIC,
        _with_iban_check_digits,
        is_valid=_is_valid_iban,
        tweak=lambda iban: left(iban, lit(2)),
    ),
    _make_characterwise_kind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        rf"|\+1(?:[ .()-]{{0,2}}\d){{10}}|\+(?>{_CALLING_CODE})(?:[ .()-]{{0,2}}\d){{7,12}}",
        rf"^((?:\+(?:{_CALLING_CODE}))?)(.+)()$",
        _DIGITS,
    ),
    _make_characterwise_kind(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        "^(.)(.+)(.)$",
        _DIGITS,
        _with_luhn_check_digit,
        is_valid=lambda card: _luhn_remainder(card) == 0,
        tweak=lambda card: left(card, lit(1)),
    ),
    PiiKind(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        _ssn_to_digits,
        _format_ssn,
    ),
    PiiKind(
        "ipv4",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        _ip_address_to_digits,
        _format_ip_address,
        after=r"(?<!\d\.)",
    ),
    PiiKind(
        "date",
        rf"{_YEAR}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]{_YEAR}|{_MONTH} [1-9]\d?, {_YEAR}|[1-9]\d? {_MONTH} {_YEAR}",
        _date_to_digits,
        _format_date,
        is_valid=lambda value: _date(value).isNotNull(),
    ),
    PiiKind(
        "day_first_date",
        rf"\d\d/\d\d/{_YEAR}",
        _day_first_date_to_digits,
        _format_day_first_date,
        is_valid=lambda value: try_to_date(value, "dd/MM/yyyy").isNotNull(),
    ),
)
