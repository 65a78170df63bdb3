"""All personal data and secrets here are made up for the tests."""

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest

from landlattice.llm.feistel import FeistelCipher
from landlattice.llm.pii import (
    SECRET_SETTING,
    pseudonymize,
    pseudonymized_documents,
    get_session_secret,
)
from tests.llm.texts import (
    assert_native_plan,
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)

SECRET = "made up for the test"


def digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


def make_card_numbers(count):
    rng = random.Random(0)
    candidates = (
        str(rng.randrange(10 ** (12 + i % 7), 10 ** (13 + i % 7)))
        for i in range(10 * count)
    )
    return list(filter(passes_luhn, candidates))


DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
DATE_VARIANTS = [date(1984, 2, 29).strftime(fmt) for fmt in DATE_FORMATS]
CARD_VARIANTS = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
PHONE_VARIANTS = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "(202) 555-0143",
    "+12025550143",
    "1-202-555-0143",
]
VALID_PII = {
    "card": [*CARD_VARIANTS, "3782 822463 10005", *make_card_numbers(60)],
    "phone": [*PHONE_VARIANTS, "+44 20 7946 0958", "+4930123456"],
    "credential": [
        "AKIA" + "MADEUPFORTHETEST",
        "password=madeup123",
        'token = "0123456789abcdef"',
    ],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": [
        "001-01-0001",
        "899-99-9999",
        *(f"{area}-45-6789" for area in range(600, 700) if area != 666),
    ],
    "ipv4": ["0.0.0.0", "255.255.255.255", *(f"192.0.2.{host}" for host in range(60))],
    "email": [
        "a@example.com",
        "Jo.Doe+7@mail.example.org",
        "jo.doe+7@mail.example.org",
        "ñandú.12@example.com",
    ]
    + ["somebody@example.com"],
    "date": [
        *DATE_VARIANTS,
        "1900-01-01",
        "2099-12-31",
        *(str(date(2020, 2, 1) + timedelta(day)) for day in range(60)),
    ],
}
PII_NEAR_MISSES = [
    *[
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "123-00-6789",
        "256.1.1.1",
        "01.2.3.4",
    ],
    *[
        "1.2.3.4.5",
        "2021-02-29",
        "1899-12-31",
        "13/13/2020",
        "version 4.0",
        "x4111111111111111",
        "3.4111111111111111",
    ],
    *[
        "name@host",
        "555-0143",
        "100 200 3000",
        "token = something",
        "a token: the smallest unit",
        "abcd::ef",
    ],
]


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each test value to its pseudonym and reported PII kinds."""
    values = [
        value for group in VALID_PII.values() for value in group
    ] + PII_NEAR_MISSES
    masked = pseudonymize(
        make_documents_df(
            spark, [(i, f"see {value}. End") for i, value in enumerate(values)]
        ),
        SECRET,
    )
    return {
        values[row.doc_id]: (row.text.removeprefix("see ")[:-5], row.pii_kinds)
        for row in masked.collect()
    }


@pytest.mark.parametrize("kind", VALID_PII)
def test_pseudonyms_are_distinct_valid_and_format_preserving(replaced, kind):
    is_valid = {
        "card": passes_luhn,
        "iban": passes_mod_97,
        "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
        "ipv4": ipaddress.IPv4Address,
    }.get(kind, bool)
    for value in VALID_PII[kind]:
        pseudonym, kinds = replaced[value]
        assert kinds == [kind] and pseudonym != value and is_valid(pseudonym)
        assert shape(pseudonym) == shape(value) or kind == "ipv4" or "February" in value
    assert len({replaced[value][0] for value in VALID_PII[kind]}) == len(
        VALID_PII[kind]
    )


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert len({digits(replaced[value][0]) for value in CARD_VARIANTS}) == 1
    assert len({digits(replaced[value][0])[-10:] for value in PHONE_VARIANTS}) == 1
    assert (
        len(
            {
                datetime.strptime(replaced[value][0], fmt)
                for value, fmt in zip(DATE_VARIANTS, DATE_FORMATS)
            }
        )
        == 1
    )
    assert len({replaced[value][0].lower() for value in VALID_PII["email"][1:3]}) == 1


def test_near_misses_are_unchanged(replaced):
    assert [replaced[value] for value in PII_NEAR_MISSES] == [
        (value, []) for value in PII_NEAR_MISSES
    ]


def test_mistyped_cards_get_luhn_invalid_pseudonyms_when_enabled(spark, replaced):
    mistyped = [f"4111 1111 1111 111{digit}" for digit in "023456789"]
    values = [*mistyped, *VALID_PII["card"], "9111111111111111", "41111111111111112"]
    docs = make_documents_df(spark, list(enumerate(values)))
    options = {"kinds_column": None, "mistyped_cards": True}
    masked = pseudonymize(docs, SECRET, **options)
    pseudonyms = {values[row.doc_id]: row.text for row in masked.collect()}
    assert all(
        pseudonyms[card] != card
        and shape(pseudonyms[card]) == shape(card)
        and not passes_luhn(pseudonyms[card])
        for card in mistyped
    )
    assert all(
        pseudonyms[card] == replaced[card][0] for card in VALID_PII["card"]
    ) and all(pseudonyms[card] == card for card in values[-2:])
    assert collect_multiset(
        pseudonymize(masked, SECRET, restore=True, **options)
    ) == collect_multiset(docs)


def test_credentials_of_any_length_are_fully_replaced(spark):
    # These tokens are synthetic test data.
    tokens = [
        ("0123456789abcdef" * 400)[:length] for length in (64, 65, 128, 129, 5000)
    ] + ["x" * 200 + "1"]
    docs = make_documents_df(
        spark, [(i, f'token = "{token}" end') for i, token in enumerate(tokens)]
    )
    masked = pseudonymize(docs, SECRET)
    rows = masked.collect()
    assert sum(row.pii_kinds == ["credential"] for row in rows) == len(tokens)
    for row in rows:
        original, (prefix, pseudonym, suffix) = tokens[row.doc_id], row.text.split('"')
        assert (prefix, shape(pseudonym), suffix) == (
            "token = ",
            shape(original),
            " end",
        )
        windows = [pseudonym[i : i + 16] for i in range(len(pseudonym) - 15)]
        assert len(set(windows)) == len(windows) and not any(
            window in original for window in windows
        )
    assert collect_multiset(
        pseudonymize(masked.drop("pii_kinds"), SECRET, restore=True, kinds_column=None)
    ) == collect_multiset(docs)


def test_restore_requires_correct_secret(spark):
    mixed_pii_text = "; ".join(
        value for group in VALID_PII.values() for value in group[:6]
    )
    rows = make_edge_case_documents() + [
        (1, mixed_pii_text),
        (1, mixed_pii_text),
        (2, "word " * 50_000 + CARD_VARIANTS[0]),
        (3, PHONE_VARIANTS[0]),
    ]
    docs = make_documents_df(spark, rows)
    masked = pseudonymize(docs, SECRET, kinds_column=None)
    assert collect_multiset(
        pseudonymize(masked, SECRET, restore=True, kinds_column=None)
    ) == collect_multiset(docs)
    for unrestored in (
        masked,
        pseudonymize(masked, "another", restore=True, kinds_column=None),
    ):
        assert {
            row[0] for row in collect_multiset(unrestored) - collect_multiset(docs)
        } == {1, 2, 3}


AMBIGUOUS_CARD_TEXT = "2020 7777-4111-1111-1111-1111 0123"
REDACTION_CASES = {
    "token=abc12345_SECRETTAIL99": ("credential", "abc12345", "SECRETTAIL99"),
    "password=abc1234": ("credential", "abc1234"),
    "password: hunter": ("credential", "hunter"),
    "Password=p@ssw0rd!&more": ("credential", "ssw0rd", "more"),
    '{"db_password": "correct horse battery"}': (
        "credential",
        "correct",
        "horse",
        "battery",
    ),
    "api_key=madeupkey": ("credential", "madeupkey"),
    "accessToken: ghp_16C7e42F292c6912E7710c838347Ae178B4a": (
        "credential",
        "16C7e42F",
        "Ae178B4a",
    ),
    "пароль password=секретное": ("credential", "секретное"),
    "a" * 65 + "@example.com": ("email", "aaaaa"),
    "first." * 30 + "last@example.com": ("email", "first", "last"),
    "иван@example.com": ("email", "иван"),
    "δοκιμή.łucja@example.com": ("email", "δοκιμή", "łucja"),
    "山田太郎@example.com": ("email", "山田", "太郎"),
    "1999 4111 1111 1111 1111": ("card", "4111", "1111 1111"),
    "2020 7778-4111-1111-1111-1111 0123": ("card", "4111", "1111-1111"),
    AMBIGUOUS_CARD_TEXT: ("card", "4111", "1111"),
    "NO12 4111 1111 1111 1111": ("card", "4111", "1111 1111"),
    "3/4/1984": ("date", "3/4/1984"),
    "2001:db8::8a2e:370:7334": ("ipv6", "8a2e", "7334"),
    "2001:0db8:85a3:0000:0000:8a2e:0370:7334": ("ipv6", "85a3", "7334"),
}


@pytest.mark.parametrize("mistyped_cards", [False, True])
def test_reported_values_leak_no_plaintext_fragments(spark, replaced, mistyped_cards):
    docs = make_documents_df(
        spark, [(i, f"see {value} here") for i, value in enumerate(REDACTION_CASES)]
    )
    masked = pseudonymize(
        docs.selectExpr("*", "1 AS pii_kinds"), SECRET, mistyped_cards=mistyped_cards
    )
    for row, (value, (kind, *fragments)) in zip(
        masked.orderBy("doc_id").collect(), REDACTION_CASES.items(), strict=True
    ):
        assert row.pii_kinds == [kind] and not any(
            fragment in row.text for fragment in fragments
        ), row.text
        assert shape(row.text) == shape(f"see {value} here") or kind == "date"
        if kind == "card" and value != AMBIGUOUS_CARD_TEXT:
            assert digits(replaced[CARD_VARIANTS[0]][0]) in digits(row.text)
    restored = pseudonymize(
        masked.drop("pii_kinds"), SECRET, restore=True, kinds_column=None
    )
    assert {
        REDACTION_CASES[row[1][4:-5]][0]
        for row in collect_multiset(docs) - collect_multiset(restored)
    } <= {"card", "date"}


def test_adjacent_cards_and_date_are_all_replaced(spark, replaced):
    values = [CARD_VARIANTS[1], CARD_VARIANTS[2], DATE_VARIANTS[0]]
    row = pseudonymize(
        make_documents_df(spark, [(1, " ".join(values))]), SECRET
    ).first()
    assert (row.text, row.pii_kinds) == (
        " ".join(replaced[value][0] for value in values),
        ["card", "card", "date"],
    )


def test_values_that_map_to_themselves_are_not_reported(spark):
    rows = [(i, f"7@host{i}.example.com") for i in range(80)]
    masked = pseudonymize(make_documents_df(spark, rows), SECRET).collect()
    assert {
        (row.text != rows[row.doc_id][1], len(row.pii_kinds)) for row in masked
    } == {(True, 1), (False, 0)}


def reference_round_function(algorithm, tweak, round_index, half):
    return hashlib.new(
        algorithm,
        f"{hashlib.sha256(SECRET.encode()).hexdigest()}|{tweak}|{round_index}|{half}".encode(),
    ).hexdigest()


def reference_encrypt_number(value, high_modulus, low_modulus, tweak):
    halves = list(divmod(value, low_modulus))
    moduli = (high_modulus, low_modulus)
    for round_index in range(10):
        shift = int(
            reference_round_function(
                "sha256", tweak, round_index, halves[1 - round_index % 2]
            )[:15],
            16,
        )
        halves[round_index % 2] = (halves[round_index % 2] + shift) % moduli[
            round_index % 2
        ]
    return halves[0] * low_modulus + halves[1]


def reference_encrypt_letters(word, tweak):
    halves = [word[: len(word) // 2], word[len(word) // 2 :]]
    for round_index in range(10):
        digest = reference_round_function(
            "sha512", tweak, round_index, halves[1 - round_index % 2]
        )
        shifts = (int(digest[i : i + 4], 16) for i in range(0, 128, 4))
        halves[round_index % 2] = "".join(
            chr(97 + (ord(c) - 97 + shift) % 26)
            for c, shift in zip(halves[round_index % 2], shifts)
        )
    return "".join(halves)


def test_pseudonyms_match_reference_feistel_cipher(replaced):
    expected = {
        "a@example.com": reference_encrypt_letters("a", "example.com") + "@example.com"
    }
    expected["somebody@example.com"] = (
        reference_encrypt_letters("somebody", "example.com") + "@example.com"
    )
    for address in VALID_PII["ipv4"]:
        expected[address] = str(
            ipaddress.ip_address(
                reference_encrypt_number(
                    int(ipaddress.ip_address(address)), 2**16, 2**16, "ipv4"
                )
            )
        )
    for iso_date in VALID_PII["date"][len(DATE_VARIANTS) :]:
        day_offset = reference_encrypt_number(
            (date.fromisoformat(iso_date) - date(1900, 1, 1)).days, 17, 4297, "date"
        )
        expected[iso_date] = str(date(1900, 1, 1) + timedelta(day_offset))
    for card in make_card_numbers(60):
        num_digits = len(card) - 2
        body = reference_encrypt_number(
            int(card[1:-1]),
            10 ** (num_digits // 2),
            10 ** (num_digits - num_digits // 2),
            f"card{card[0]}/{num_digits}",
        )
        (expected[card],) = filter(
            passes_luhn,
            (
                f"{card[0]}{body:0{num_digits}d}{check_digit}"
                for check_digit in range(10)
            ),
        )
    assert {value: replaced[value][0] for value in expected} == expected


def test_feistel_cipher_permutes_entire_domain(spark):
    permuted = (
        spark.range(7 * 143)
        .selectExpr(FeistelCipher.from_secret(SECRET).number("id", 7, 143, "'test'"))
        .collect()
    )
    assert (
        sorted(row[0] for row in permuted)
        == list(range(1001))
        != [row[0] for row in permuted]
    )


def test_handles_empty_input_and_warns_on_missing_secret(spark):
    assert pseudonymize(make_documents_df(spark, []), SECRET).count() == 0
    with pytest.warns(UserWarning, match=SECRET_SETTING):
        get_session_secret(spark)


@pytest.mark.filterwarnings("ignore:.*pseudonyms")
def test_job_replaces_pii_and_preserves_other_text(spark, corpus_dir, corpus_sql):
    result = pseudonymized_documents(spark, corpus_dir)
    texts = dict(corpus_sql("SELECT doc_id, text FROM documents"))
    assert_native_plan(result)
    assert "Exchange" not in get_physical_plan(result)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|(?i:[\da-f]{40})"
    )
    pii_count = 0
    for row in result.collect():
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])
        pii_count += len(pii_values)
    assert pii_count > 20
