"""Tests for format-preserving pseudonymization. All numbers, addresses and keys are synthetic."""

import hashlib
import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    records,
    uses_python_udf,
    with_conflicting_columns,
)
from yenbook.llm import queries
from yenbook.llm.__main__ import main
from yenbook.llm.feistel import field, permute_fields
from yenbook.llm.personal_formats import CARD
from yenbook.llm.pseudonyms import pseudonymize, depseudonymize

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "6011 0000 0000 0000 001": "card",
    "6011000000000000001": "card",
    "3782-822463-10005": "card",
    "9792000000000003": "card",
    "8600 0000 0000 0007": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "social_security",
    "192.0.2.41": "ip_address",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "+44 (0)20 7946 0958": "phone",
    "+81 90-1234-5678": "phone",
    "+33 1 23 45 67 89": "phone",
    "Renée.Doe7@mail.example.com": "email",
    "RENÉE.DOE7@MAIL.EXAMPLE.COM": "email",
    "AKIA" + "EXAMPLE0" * 2: "access_key",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "2024年2月29日": "date",
    "February 29, 2024": "date",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "2100-01-01",
    "13/13/2024",
    "version 2.0 costs 1,200 yen",
    "commit " + "ab12" * 10,
]
PII_IN_CONTEXT = [
    "4111111111111111 4111111111111112 192.0.2.41###",
    "since 2024 4111 1111 1111 1111",
    "at 2024-02-29T10:00:00Z",
    'token = "' + "ab12" * 10 + '"',
    f"{LONG_TEXT} 4111111111111111",
]
TEXTS = [*PII_SAMPLES, *NON_PII_SAMPLES, *PII_IN_CONTEXT, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    return dict(
        zip(TEXTS, records(pseudonymize(documents(spark, TEXTS), "made up"), "doc_id"))
    )


def _format_mask(text: str) -> str:
    return re.sub("[a-zà-þ]", "a", re.sub("[A-ZÀ-Þ]", "A", re.sub(r"\d", "9", text)))


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_feistel_network_permutes_entire_domain(spark):
    id_col = F.col("id")
    fields = F.array(
        field(id_col % 7 + 3, 3, 7),
        field(F.floor(id_col / 7) % 2, 0, 2),
        field(id_col / 14, 0, 30),
    )
    permuted_df = (
        spark.range(420)
        .select(fields.alias("fields"))
        .select(permute_fields(F.col("fields"), F.lit("key")))
    )
    permuted = [tuple(values) for (values,) in permuted_df.collect()]
    originals = [(i % 7 + 3, i // 7 % 2, i // 14) for i in range(420)]
    assert (
        sorted(permuted) == sorted(originals)
        and sum(a == b for a, b in zip(permuted, originals)) < 8
    )


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonymization_preserves_format(replaced, value):
    row = replaced[value]
    assert row["text"] != value and row["pseudonyms"] == [
        {"kind": PII_SAMPLES[value], "value": row["text"]}
    ]
    assert PII_SAMPLES[value] == "date" or _format_mask(row["text"]) == _format_mask(
        value
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(replaced):
    pseudonyms = {value: row["text"] for value, row in replaced.items()}
    assert pseudonyms["4111111111111111"] == _digits(
        pseudonyms["4111 1111 1111 1111"]
    ) and _passes_luhn(pseudonyms["4111111111111111"])
    assert _digits(pseudonyms["+1 (212) 555-0142"]) == "1" + _digits(
        pseudonyms["212-555-0142"]
    )
    assert (
        pseudonyms["Renée.Doe7@mail.example.com"].upper()
        == pseudonyms["RENÉE.DOE7@MAIL.EXAMPLE.COM"]
    )
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    date_formats = {
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
        "February 29, 2024": "%B %d, %Y",
    }
    assert {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in date_formats.items()
    } == {day}
    assert pseudonyms["2024年2月29日"] == f"{day.year}年{day.month}月{day.day}日"


def test_replaces_embedded_pii_and_preserves_surrounding_text(replaced):
    card, ip_address, day = (
        replaced[value]["text"]
        for value in ("4111111111111111", "192.0.2.41", "2024-02-29")
    )
    multi_value, year_prefixed, timestamp, token, long_text = (
        replaced[text]["text"] for text in PII_IN_CONTEXT
    )
    assert _digits(year_prefixed) == f"2024{card}"
    assert (multi_value, timestamp) == (
        f"{card} 4111111111111112 {ip_address}###",
        f"at {day}T10:00:00Z",
    )
    assert re.fullmatch('token = "[0-9a-f]{40}"', token) and token != PII_IN_CONTEXT[2]
    assert long_text == f"{LONG_TEXT} {card}"


def test_non_pii_and_edge_case_texts_are_unchanged(replaced):
    for text in NON_PII_SAMPLES + EDGE_CASE_TEXTS:
        assert (replaced[text]["text"], replaced[text]["pseudonyms"]) == (text, [])


def test_depseudonymize_restores_original_texts(spark, replaced):
    restored_df = depseudonymize(
        documents(spark, [row["text"] for row in replaced.values()]), "made up"
    )
    assert [row["text"] for row in records(restored_df, "doc_id")] == TEXTS


def test_handles_different_secret_duplicate_rows_and_conflicting_columns(
    spark, replaced
):
    docs = with_conflicting_columns(
        documents(spark, ["4111111111111111"] * 2, [None, None])
    ).withColumn("pseudonyms", F.lit(1))
    first, second = records(pseudonymize(docs, "another", formats=[CARD]))
    assert (
        first == second
        and first["values"] == "mine"
        and first["pseudonyms"][0]["kind"] == "card"
    )
    assert first["text"] != replaced["4111111111111111"]["text"]
    assert pseudonymize(documents(spark, []), "another", formats=[CARD]).count() == 0


def test_replaces_only_pii_in_sample(spark, sample):
    with pytest.warns(UserWarning, match="anyone can undo"):
        result_df = queries.pseudonymized_documents(spark, sample)
    assert not uses_python_udf(result_df) and "Exchange" not in physical_plan(result_df)
    originals = records(queries.read_corpus_table(spark, sample, "documents"), "doc_id")
    for original, pseudonymized in zip(
        originals, records(result_df, "doc_id"), strict=True
    ):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+", original["text"]
        )
        pii_values += filter(_passes_luhn, re.findall(r"\b4\d{15}\b", original["text"]))
        assert not any(value in pseudonymized["text"] for value in pii_values)
        assert pseudonymized["text"] == original["text"] or re.search(
            r"\d|AKIA", original["text"]
        )


def test_unpadded_and_abbreviated_dates_map_to_same_date(spark):
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29/2/2024": "%d/%m/%Y",
        "29.2.2024": "%d.%m.%Y",
        "Feb 29, 2024": "%b %d, %Y",
        "29 Feb 2024": "%d %b %Y",
    }
    rows = records(
        pseudonymize(documents(spark, list(date_formats)), "secret"), "doc_id"
    )
    [day] = {
        datetime.strptime(row["text"], fmt).date()
        for row, fmt in zip(rows, date_formats.values())
    }
    assert day != date(2024, 2, 29)


def test_adjacent_digits_do_not_prevent_or_extend_pii_matches(spark, replaced):
    pseudonyms = {value: row["text"] for value, row in replaced.items()}
    card = "4111 1111 1111 1111"
    phone = "+44 20 7946 0958"
    ssn = "078-05-1120"
    day = "2024-02-29"
    parts = [
        ["order 5521", card],
        [card, "123"],
        [phone, "24 hours"],
        [phone, ssn],
        ["+33 1 23 45 67 89", "10", day],
        [card, ssn, day, "212-555-0142"],
        [card] * 3_000,
    ]
    texts = [*map(" ".join, parts), f"token={'ab12' * 33}"]
    *actual, token = (
        row["text"]
        for row in records(pseudonymize(documents(spark, texts), "made up"), "doc_id")
    )
    assert actual == [
        " ".join(pseudonyms.get(part, part) for part in text_parts)
        for text_parts in parts
    ]
    assert re.fullmatch("token=[0-9a-f]{132}", token) and "ab12ab12" not in token
    assert (
        _digits(pseudonyms["6011 0000 0000 0000 001"])
        == pseudonyms["6011000000000000001"]
    )
    assert pseudonyms["+44 (0)20 7946 0958"].replace("(0)", "") == pseudonyms[phone]


def _reference_permutation(
    kind: str, numbers: list[int], ranges: list[range]
) -> list[int]:
    def digest(*parts) -> str:
        texts = (
            json.dumps(part, separators=",:") if isinstance(part, list) else str(part)
            for part in parts
        )
        return hashlib.sha256(":".join(texts).encode()).hexdigest()

    subkey = digest(
        digest("made up") + kind,
        [domain.start for domain in ranges],
        list(map(len, ranges)),
    )
    digits = [domain.index(number) for number, domain in zip(numbers, ranges)]
    for round_number in range(1, 13):
        seed = digest(subkey, round_number, digits[1 - round_number % 2 :: 2])
        for pos in range(round_number % 2, len(digits), 2):
            digits[pos] = (digits[pos] + int(digest(seed, pos)[:15], 16)) % len(
                ranges[pos]
            )
    return [domain[digit] for digit, domain in zip(digits, ranges)]


def _with_check_digit(payload: str) -> str:
    return next(
        payload + digit for digit in "0123456789" if _passes_luhn(payload + digit)
    )


def _reference_card_pseudonym(payload: list[int]) -> str:
    def shift_by_check_digit(digits: list[int], direction: int) -> list[int]:
        check_digit = int(_with_check_digit("".join(map(str, digits[:15])))[-1])
        return [
            (digit + direction * check_digit * (i == 15)) % 10
            for i, digit in enumerate(digits)
        ]

    numbers = shift_by_check_digit(payload, -1)
    ranges = [
        range(number, number + 1) if i in (0, 15) else range(10)
        for i, number in enumerate(numbers)
    ]
    return _with_check_digit(
        "".join(
            map(
                str,
                shift_by_check_digit(
                    _reference_permutation("card", numbers, ranges), 1
                ),
            )
        )
    )


def _reference_pseudonym(groups: list[str]) -> str | None:
    """Return the replacement digits if the groups form one valid PII value, otherwise None."""
    sizes = tuple(map(len, groups))
    text = "".join(groups)
    numbers = list(map(int, _digits(text)))
    fixed_ranges = [range(number, number + 1) for number in numbers]
    if groups[0] == "+44" and sizes == (3, 2, 4, 4):
        return "".join(
            map(
                str,
                _reference_permutation(
                    "phone", numbers, fixed_ranges[:3] + [range(10)] * 9
                ),
            )
        )
    if sizes == (11,):
        parts = list(map(int, text.split("-")))
        ranges = [range(1, 666), range(1, 100), range(1, 10_000)]
        return "%03d%02d%04d" % tuple(
            _reference_permutation("social_security", parts, ranges)
        )
    is_long_card = (
        sizes[:4] == (4,) * 4 and sizes[4:] in [(1,), (2,), (3,)] and text < "7"
    )
    if (
        (sizes == (4,) * 4 or is_long_card)
        and text.isdigit()
        and text >= "22"
        and text[:2] not in ("28", "29")
    ):
        return _reference_card_pseudonym(numbers[:-1]) if _passes_luhn(text) else None
    return None


def _reference_pseudonymize_groups(groups: list[str]) -> list[str]:
    for count in range(1, min(len(groups), 5) + 1):
        if pseudonym := _reference_pseudonym(groups[:count]):
            formatted = re.sub(r"\d", "%s", " ".join(groups[:count])) % tuple(pseudonym)
            return [formatted, *_reference_pseudonymize_groups(groups[count:])]
    return groups and [groups[0], *_reference_pseudonymize_groups(groups[1:])]


def test_pseudonymization_of_random_digit_groups_matches_python_reference(spark):
    rng = random.Random(4)

    def random_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    def random_fragment() -> str:
        card = " ".join(
            re.findall(
                r"\d{1,4}",
                _with_check_digit(
                    rng.choice("456") + random_digits(rng.choice([14, 17]))
                ),
            )
        )
        others = [
            f"+44 20 {random_digits(4)} {random_digits(4)}",
            f"1{random_digits(2)}-1{random_digits(1)}-1{random_digits(3)}",
            "word",
        ]
        return rng.choice(
            [
                card,
                card,
                *others,
                random_digits(rng.randint(1, 3)),
                *[random_digits(4)] * 4,
            ]
        )

    texts = [" ".join(random_fragment() for _ in range(8)) for _ in range(400)]
    rows = records(pseudonymize(documents(spark, texts), "made up"), "doc_id")
    assert [row["text"] for row in rows] == [
        " ".join(_reference_pseudonymize_groups(text.split())) for text in texts
    ]


def test_cli_rejects_demo_secret(spark, sample, tmp_path):
    with pytest.raises(SystemExit):
        main(["pseudonymized-documents", sample, str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()
