"""PII format definitions: how each is matched, validated, parsed into numeric fields and formatted back to text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.llm.columns import let, total
from yenbook.llm.feistel import field, fixed_field

_NOT_AFTER_WORD = "(?<![0-9A-Za-z])"
_NOT_BEFORE_WORD = "(?![0-9A-Za-z])"
# A space between digit groups, unless followed by a date, an IP address or another number with its own separators.
_SPACE_SEPARATOR = (
    r" (?!\d{3}-\d{2,3}-\d{4}(?!\d)|\d{4}-\d\d-\d\d(?!\d)|\d++(?:[./]\d++){2}|\d++年)"
)


@dataclass(frozen=True)
class PiiFormat:
    """One textual format for a kind of PII.

    ``read`` parses text that matches ``pattern`` into fields, or returns null if validation fails. ``write`` returns
    that text with new values in those fields. ``before`` and ``after`` are lookaround assertions on the context.
    All formats of a kind parse equal values into equal fields, which keeps their pseudonyms consistent. A suffix that
    matches ``optional_end`` may be a separate number, so it is included only if the value is invalid without it.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    before: str = _NOT_AFTER_WORD
    after: str = _NOT_BEFORE_WORD
    optional_end: str | None = None


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(segments, "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0).cast("array<bigint>")


def _replace_digits(text: Column, digits: Column) -> Column:
    return replace_matches(text, "[0-9]", digits)


def _range_field(number: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return a field bounded by the inclusive range that contains ``number``, or null if none does."""
    return F.coalesce(
        *(
            F.when(number.between(low, high), field(number, low, high - low + 1))
            for low, high in ranges
        )
    )


def _all_or_null(fields: Column) -> Column:
    return let(
        fields,
        lambda values: F.when(
            F.forall(values, lambda value: value.isNotNull()), values
        ),
    )


def _character_fields(characters: Column, alphabets: Sequence[str]) -> Column:
    """Map each lowercased character to a field over its alphabet (a first/last pair); other characters are fixed."""
    ranges = [(ord(first), ord(last)) for first, last in alphabets]
    codes = F.transform(characters, lambda character: F.ascii(F.lower(character)))
    return F.transform(
        codes, lambda code: F.coalesce(_range_field(code, ranges), fixed_field(code))
    )


def _replace_characters(text: Column, codes: Column) -> Column:
    """Replace the leading characters of ``text`` with the given character codes, preserving case."""

    def replace_character(old: Column, code: Column) -> Column:
        new = F.when(old == F.lower(old), F.char(code)).otherwise(F.upper(F.char(code)))
        return F.when(code != F.ascii(F.lower(old)), new).otherwise(old)

    return F.array_join(F.zip_with(F.split(text, ""), codes, replace_character), "")


def _luhn_check_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit > 4, digit * 2 - 9)
            .otherwise(digit * 2)
        )

    return F.pmod(-total(F.transform(F.reverse(payload), apply_weight)), 10)


def _shift_sixteenth_digit(payload: Column, direction: int) -> Column:
    """Add the check digit of the first 15 digits to the 16th, or subtract it, modulo 10."""
    shift = _luhn_check_digit(F.slice(payload, 1, 15)) * direction
    return F.transform(
        payload,
        lambda digit, index: F.when(index == 15, F.pmod(digit + shift, 10)).otherwise(
            digit
        ),
    )


def _read_card(text: Column) -> Column:
    """Parse a Luhn-valid card number, preserving the first (network) digit. The check digit is recomputed on write.

    Numbers longer than 16 digits preserve the offset of the 16th digit from a valid check digit, so that the pseudonym
    is never mistaken for a shorter card number followed by an unrelated number.
    """

    def to_field(digit: Column, index: Column) -> Column:
        return F.when(index.isin(0, 15), fixed_field(digit)).otherwise(
            field(digit, 0, 10)
        )

    def parse_if_valid(payload: Column) -> Column:
        is_valid = text.endswith(_luhn_check_digit(payload).cast("string"))
        return F.when(
            is_valid, F.transform(_shift_sixteenth_digit(payload, -1), to_field)
        )

    return let(_extract_digits(F.left(text, F.length(text) - 1)), parse_if_valid)


def _write_card(text: Column, numbers: Column) -> Column:
    digits = let(
        _shift_sixteenth_digit(numbers, 1),
        lambda payload: F.array_append(payload, _luhn_check_digit(payload)),
    )
    return _replace_digits(text, digits)


_CARD_SEPARATOR = f"(?:-|{_SPACE_SEPARATOR})"

# Matches international card networks first, then 16-digit fuel cards and national schemes.
CARD = PiiFormat(
    "card",
    r"(?:2[2-7]|[3-6]\d)\d\d"
    rf"(?:\d{{9,15}}|(?:{_CARD_SEPARATOR}\d{{4}}){{3}}(?:{_CARD_SEPARATOR}\d{{1,3}})?|[ -]\d{{6}}{_CARD_SEPARATOR}\d{{4,5}})"
    rf"|[7-9]\d{{3}}(?:\d{{12}}|(?:{_CARD_SEPARATOR}\d{{4}}){{3}})",
    _read_card,
    _write_card,
    before=rf"{_NOT_AFTER_WORD}(?<!\d\.)",
    optional_end=r"[ -]\d{1,3}",
)

# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _read_iban(text: Column) -> Column:
    account = F.replace(F.substr(text, F.lit(5)), F.lit(" "))
    is_valid = F.substring(text, 3, 2) == _iban_check_digits(
        F.substring(text, 1, 2), account
    )
    return F.when(is_valid, _character_fields(F.split(account, ""), ["09", "az"]))


def _write_iban(text: Column, codes: Column) -> Column:
    country = F.substring(text, 1, 2)
    account = F.upper(F.array_join(F.transform(codes, lambda code: F.char(code)), ""))
    return replace_matches(
        text,
        "[^ ]",
        F.split(F.concat(country, _iban_check_digits(country, account), account), ""),
    )


IBAN = PiiFormat(
    "iban",
    r"(?=[A-Z]{2}\d)(?:%s)"
    % "|".join(
        rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    _read_iban,
    _write_iban,
)


def _read_social_security(text: Column) -> Column:
    area, group, serial = (F.split(text, "-")[index].cast("int") for index in range(3))
    fields = (
        _range_field(area, [(1, 665), (667, 899)]),
        _range_field(group, [(1, 99)]),
        _range_field(serial, [(1, 9999)]),
    )
    return _all_or_null(F.array(*fields))


SOCIAL_SECURITY = PiiFormat(
    "social_security",
    r"\d{3}-\d\d-\d{4}",
    _read_social_security,
    lambda _, parts: F.format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
)


def _read_ip_address(text: Column) -> Column:
    octets = F.split(text, r"\.").cast("array<int>")
    return _all_or_null(
        F.transform(
            octets, lambda octet: _range_field(octet, [(0, 9), (10, 99), (100, 255)])
        )
    )


IP_ADDRESS = PiiFormat(
    "ip_address",
    r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
    _read_ip_address,
    lambda _, octets: F.array_join(octets, "."),
    before=rf"{_NOT_AFTER_WORD}(?<!\d\.)",
    after=rf"{_NOT_BEFORE_WORD}(?!\.\d)",
)


def _read_american_phone(text: Column) -> Column:
    """Parse a North American number. Valid area codes and exchanges start with 2-9, and so do their pseudonyms."""

    def to_field(digit: Column, index: Column) -> Column:
        return F.when(
            index.isin(0, 3), _range_field(digit, [(0, 1), (2, 9)])
        ).otherwise(field(digit, 0, 10))

    return F.transform(F.slice(_extract_digits(text), -10, 10), to_field)


AMERICAN_PHONE = PiiFormat(
    "phone",
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    _read_american_phone,
    lambda text, digits: replace_matches(text, r"(?<!\+)[0-9]", digits),
)

# Country calling codes by typical national number length. All other codes default to nine digits.
_CALLING_CODES_BY_LENGTH = {
    7: "354|372",
    8: "45|47|53|65|216|356|357|370|371|386|852|853|965|968|973|974",
    10: "7|20|30|39|43|44|49|52|54|55|57|58|62|63|90|91|92|98|234|880",
}
# Any digit except the "(0)" trunk prefix, which is dialled only on domestic calls.
_DIALLED_DIGIT = r"(?!(?<=\()0\))[0-9]"


def _national_number_pattern(num_digits: int) -> str:
    """Build a regex for digit groups. No group starts after ``num_digits`` digits, so the next number is left alone."""
    leading_digit = r"(?:[ ()-]{0,2}\d)"
    trailing_digit = rf"(?:(?:{_SPACE_SEPARATOR}|[()-]){{0,2}}\d)"
    return rf"(?: ?\(0\))?+{leading_digit}{{5}}{trailing_digit}{{1,{num_digits - 5}}}\d{{0,4}}"


def _read_international_phone(text: Column) -> Column:
    """Parse an international number, preserving the first three digits, which contain the country code."""
    digits = F.regexp_extract_all(text, F.lit(_DIALLED_DIGIT), 0).cast("array<bigint>")
    return F.transform(
        digits,
        lambda digit, index: F.when(index < 3, fixed_field(digit)).otherwise(
            field(digit, 0, 10)
        ),
    )


INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+(?:%s|%s)"
    % (
        "|".join(
            f"(?:{codes}){_national_number_pattern(num_digits)}"
            for num_digits, codes in _CALLING_CODES_BY_LENGTH.items()
        ),
        r"(?:2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
        + _national_number_pattern(9),
    ),
    _read_international_phone,
    lambda text, digits: replace_matches(text, _DIALLED_DIGIT, digits),
)

# The local part is replaced and the domain is preserved.
_EMAIL_LOCAL_CHAR = "[0-9A-Za-zÀ-ÖØ-öø-ÿ._%+-]"
EMAIL = PiiFormat(
    "email",
    rf"{_EMAIL_LOCAL_CHAR}++@(?:[0-9A-Za-z-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    lambda text: _character_fields(
        F.split(F.substring_index(text, "@", 1), ""), ["09", "az", "àö", "øþ"]
    ),
    _replace_characters,
    before=f"(?<!{_EMAIL_LOCAL_CHAR})",
)

# The four-character issuer prefix is preserved.
PREFIXED_KEY = PiiFormat(
    "access_key",
    "A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}",
    lambda text: _character_fields(F.split(F.substr(text, F.lit(5)), ""), ["09", "az"]),
    lambda text, codes: F.concat(
        F.substring(text, 1, 4), _replace_characters(F.substr(text, F.lit(5)), codes)
    ),
)

HEXADECIMAL_KEY = PiiFormat(
    "access_key",
    "[0-9A-Fa-f]{32,}",
    lambda text: _character_fields(F.split(text, ""), ["09", "af"]),
    _replace_characters,
    before=r"""(?=[0-9A-Fa-f]{32})(?<=(?i:token|secret|key|password)\W{1,16})""",
)

# The 17 * 4297 days from 1900 to 2099 are permuted as one range.
_FIRST_DAY = date(1900, 1, 1)
_DAY_BLOCKS = 17
_DAYS_PER_BLOCK = 4297
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"


def date_format(pattern: str, layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099 that match ``pattern`` and the Spark date format ``layout``."""

    def to_fields(day_offset: Column) -> Column:
        block = _range_field(
            F.floor(day_offset / _DAYS_PER_BLOCK), [(0, _DAY_BLOCKS - 1)]
        )
        return _all_or_null(
            F.array(block, field(day_offset % _DAYS_PER_BLOCK, 0, _DAYS_PER_BLOCK))
        )

    def read(text: Column) -> Column:
        return let(
            F.datediff(F.try_to_date(text, layout), F.lit(_FIRST_DAY)), to_fields
        )

    def write(_: Column, parts: Column) -> Column:
        return F.date_format(
            F.date_add(
                F.lit(_FIRST_DAY), (parts[0] * _DAYS_PER_BLOCK + parts[1]).cast("int")
            ),
            layout,
        )

    after = rf"(?:{_NOT_BEFORE_WORD}|(?=T\d)|(?<=日))"
    return PiiFormat("date", pattern, read, write, after=after)


# If several formats accept a value, the first takes precedence, so 03/05/2024 is in March and 13/05/2024 in May.
STANDARD_FORMATS = (
    EMAIL,
    HEXADECIMAL_KEY,
    PREFIXED_KEY,
    IBAN,
    SOCIAL_SECURITY,
    AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    CARD,
    IP_ADDRESS,
    date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    date_format(r"\d{4}/\d\d?/\d\d?", "yyyy/M/d"),
    date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    date_format(r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    date_format(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    date_format(r"\d{4}年\d\d?月\d\d?日", "yyyy年M月d日"),
    date_format(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    date_format(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    date_format(rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    date_format(rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
)
