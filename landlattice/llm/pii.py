"""Format-preserving pseudonymization of PII, using only Spark SQL expressions and no shuffle.

A single regular expression finds candidates. Each is validated and then mapped by a keyed permutation to a valid value
of the same kind, so card numbers still pass the Luhn check and dates remain valid. Equal values get the same pseudonym
across documents regardless of punctuation, and distinct values never collide.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, with_columns_once
from landlattice.functions.sql import let, text
from landlattice.llm.corpus import nest_row, read_table, unnest_row
from landlattice.llm.feistel import HEX_SAFE, FeistelCipher

SECRET_SETTING = "spark.landlattice.pseudonymSecret"
_DEMO_SECRET = "for trial runs only"

# English month names.
_MONTHS = "January February March April May June July August September October November December".split()

# There are 17 * 4,297 days in the years 1900 to 2099.
_FIRST_DAY = "DATE'1900-01-01'"
_DAY_FACTORS = (17, 4297)

# Match boundaries: a candidate must not be part of a longer word or dotted number.
_OPENS = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_CLOSES = r"(?![\p{L}\p{N}]|\.\d)"

# Sixteen digits, with a leading digit used by the card networks.
_BANK_CARD = "^[2-6][0-9]{15}$"

# Case-insensitive credential labels. They may be the suffix of a longer name, as in DB_PASSWORD or accessToken.
_PASSWORD = "(?i:pass(?:word|wd|phrase)|pwd)"
_TOKEN = "(?i:token|secret|(?:api|access|auth|client|private|refresh|secret)[_-]?(?:key|token|secret))"

# The operator after a label, and a quoted value. An unquoted value extends to the next whitespace.
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]*+(?::=|=>|=|:)(?![=:])[ \t]*+"""
_QUOTED = r"""(?:"[^"\n]++"|'[^'\n]++')"""

# The four-digit groups of one card, and a run too long for one card. The year of a following date is excluded.
_CARD_GROUPS = r"\d{4}(?:[ -]\d{4}){3}"
_EXTENDED_CARD_GROUPS = rf"{_CARD_GROUPS}(?:[ -]\d{{4}}{_CLOSES}(?!-\d\d-))++[ -]?"

# A cheap prefilter that rejects most texts but never one that contains a candidate.
_PII_PREFILTER = "row.text RLIKE '[0-9@=:]' OR contains(row.text, 'AKIA')"


class _PiiFormat(NamedTuple):
    """One format of a PII kind. ``pseudonym`` builds SQL over the match ``_m`` that is null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[FeistelCipher], str]


def _replace_symbols(replacement_sql: str, char_class: str = "0-9") -> str:
    """Build SQL that replaces the match's ``char_class`` characters, bound to ``_s``, and preserves separators."""
    separators = f"split(_m, '[{char_class}]')"
    interleaved = f"array_join(zip_with({separators}, split({replacement_sql}, ''), (_gap, _new) -> concat_ws('', _gap, _new)), '')"
    return let("_s", f"regexp_replace(_m, '[^{char_class}]', '')", interleaved)


def _luhn_sum(payload: str) -> str:
    """Build SQL for the payload's Luhn sum. Adding the correct check digit gives a multiple of ten."""
    doubled = (
        "IF(_place % 2 = 0, int(substr('0246813579', int(_digit) + 1, 1)), int(_digit))"
    )
    terms = f"transform(split(reverse({payload}), ''), (_digit, _place) -> {doubled})"
    return f"aggregate({terms}, 0, (_sum, _term) -> _sum + _term)"


def _pseudonymize_card(also_mistyped: bool, cipher: FeistelCipher) -> str:
    """Build SQL for a card pseudonym that preserves the first digit (the issuer category) and the Luhn remainder.

    Any digit groups after the card number are also permuted.
    """
    payload = f"concat(left(_s, 1), {cipher.digits('substr(_s, 2, length(_s) - 2)', text('card') + ' || left(_s, 1)')})"
    luhn_remainder = (
        f"({_luhn_sum('left(_s, length(_s) - 1)')} + int(right(_s, 1))) % 10"
    )
    is_valid = (
        f"_error = 0 OR _s RLIKE '{_BANK_CARD}'" if also_mistyped else "_error = 0"
    )
    with_check_digit = let(
        "_body",
        payload,
        f"concat(_body, string(pmod(_error - {_luhn_sum('_body')}, 10)))",
    )
    card = let(
        "_m",
        "left(_m, 19)",
        _replace_symbols(
            let("_error", luhn_remainder, f"IF({is_valid}, {with_check_digit}, NULL)")
        ),
    )
    trailing_groups = cipher.characters("substr(_m, 20)", text("card"), ("0-9",))
    return f"concat({card}, IF(length(_m) > 19, {trailing_groups}, ''))"


def _iban_check_digits(account: str) -> str:
    step = "(_rest * IF(_symbol > '9', 100, 10) + int(conv(_symbol, 36, 10))) % 97"
    remainder = f"aggregate(split(concat({account}, left(_s, 2), '00'), ''), 0, (_rest, _symbol) -> {step})"
    return f"lpad(string(98 - {remainder}), 2, '0')"


def _pseudonymize_iban(cipher: FeistelCipher) -> str:
    account = cipher.characters("substr(_s, 5)", "'iban' || left(_s, 2)")
    with_check_digits = let(
        "_account",
        account,
        f"concat(left(_s, 2), {_iban_check_digits('_account')}, _account)",
    )
    return _replace_symbols(
        f"IF(substr(_s, 3, 2) = {_iban_check_digits('substr(_s, 5)')}, {with_check_digits}, NULL)",
        "0-9A-Z",
    )


def _pseudonymize_ssn(cipher: FeistelCipher) -> str:
    """Build SQL for an SSN pseudonym. Valid SSNs have area 1-899 (except 666), group 1-99 and serial 1-9999."""
    area = "int(left(_s, 3))"
    group = "int(substr(_s, 4, 2))"
    serial = "int(right(_s, 4))"
    rank = (
        f"(({area} - IF({area} > 666, 2, 1)) * 99 + {group} - 1) * 9999 + {serial} - 1"
    )
    new_area = "_n div (99 * 9999) + IF(_n div (99 * 9999) >= 665, 2, 1)"
    formatted = f"format_string('%03d%02d%04d', {new_area}, _n div 9999 % 99 + 1, _n % 9999 + 1)"
    is_valid = (
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0"
    )
    permuted = let("_n", cipher.number(rank, 898 * 99, 9999, "'ssn'"), formatted)
    return _replace_symbols(f"IF({is_valid}, {permuted}, NULL)")


def _pseudonymize_phone(kept: str, tweak: str, cipher: FeistelCipher) -> str:
    return _replace_symbols(
        f"concat(left(_s, {kept}), {cipher.digits(f'substr(_s, {kept} + 1)', tweak)})"
    )


def _pseudonymize_ipv4(cipher: FeistelCipher) -> str:
    octets = "split(_m, '[.]')"
    address = cipher.number(
        f"aggregate({octets}, 0L, (_sum, _o) -> _sum * 256 + int(_o))",
        65536,
        65536,
        "'ipv4'",
    )
    formatted = "array_join(transform(array(24, 16, 8, 0), _bits -> shiftright(_n, _bits) & 255), '.')"
    return f"IF(forall({octets}, _o -> int(_o) <= 255 AND string(int(_o)) = _o), {let('_n', address, formatted)}, NULL)"


def _pseudonymize_email(cipher: FeistelCipher) -> str:
    local_part = "substring_index(_m, '@', 1)"
    domain = "substring_index(_m, '@', -1)"
    return f"concat({cipher.characters(local_part, f'lower({domain})')}, '@', {domain})"


def _pseudonymize_credential(cipher: FeistelCipher) -> str:
    """Build SQL for a credential pseudonym that preserves the label or key prefix and any punctuation.

    Leading and trailing punctuation does not affect the value's pseudonym.
    """
    prefix_pattern = text(rf"^(?:AKIA|[^=:]*+)[^\p{{L}}\p{{N}}]*+")
    value = (
        r"regexp_extract(substr(_m, length(_head) + 1), r'(?s)^.*[\p{L}\p{M}\p{N}]', 0)"
    )
    permuted = cipher.characters("_value", "'credential'", HEX_SAFE)
    replacement = (
        f"concat(_head, {permuted}, substr(_m, length(_head) + length(_value) + 1))"
    )
    return let(
        "_head",
        f"regexp_extract(_m, {prefix_pattern}, 0)",
        let("_value", value, replacement),
    )


def _split_card_numbers_sql(also_mistyped: bool) -> str:
    """Build SQL that splits a match with too many digit groups into card numbers and the text between them.

    When validation fails, the search resumes at the next group, so a preceding number cannot hide a card. If two
    valid cards overlap, either could be the real one, so the trailing groups stay attached to the first.
    """

    def is_card_at(offset: str, is_valid: str) -> str:
        digit_check = let("_s", "translate(_w, ' -', '')", is_valid)
        return let(
            "_w",
            f"substr(_m, {offset} + 1, 19)",
            f"IF(_w RLIKE r'^{_CARD_GROUPS}', {digit_check}, false)",
        )

    passes_luhn = f"({_luhn_sum('left(_s, 15)')} + int(right(_s, 1))) % 10 = 0"
    is_accepted = is_card_at("_first", passes_luhn)
    if also_mistyped:
        overlaps_valid = f"exists(array(5, 10, 15), _gap -> {is_card_at('_first + _gap', passes_luhn)})"
        is_accepted += f" OR {is_card_at('_first', f'_s RLIKE {text(_BANK_CARD)}')} AND NOT {overlaps_valid}"
    step = f"IF(_first >= element_at(_cuts, -1) AND ({is_accepted}), concat(_cuts, array(_first, _first + 19)), _cuts)"
    split_points = (
        f"aggregate(sequence(0, length(_m), 5), array(0), (_cuts, _first) -> {step})"
    )
    segment = "substr(_m, _cut + 1, coalesce(get(_all, _no + 1), length(_m)) - _cut)"
    is_iban = let(
        "_s",
        "replace(_m, ' ')",
        f"substr(_s, 3, 2) = {_iban_check_digits('substr(_s, 5)')}",
    )
    is_overlapped = (
        f"exists(array(4, 9, 14), _gap -> {is_card_at('_cut - _gap', passes_luhn)})"
    )
    is_card_end = "_no > 0 AND _no % 2 = 0 AND NOT get(_every, _no + 1) <=> _cut + 1"
    split_points = let(
        "_every",
        split_points,
        f"filter(_every, (_cut, _no) -> NOT ({is_card_end} AND {is_overlapped}))",
    )
    should_split = f"_m RLIKE {text(f'^{_EXTENDED_CARD_GROUPS}$')} OR _m RLIKE '^[A-Z]{{2}}[0-9]{{2}} ' AND NOT {is_iban}"
    return f"IF({should_split}, {let('_all', split_points, f'transform(_all, (_cut, _no) -> {segment})')}, array(_m))"


def _pseudonymize_date_sql(order: str, layout: str, cipher: FeistelCipher) -> str:
    """Build SQL for a date pseudonym. ``order`` is the order of the year, month and day fields, such as "dmy"."""
    year, month, day = (f"split(_m, '[-/., ]+')[{order.index(part)}]" for part in "ymd")
    if "MMMM" in layout:
        month = f"string(find_in_set({month}, '{','.join(_MONTHS)}'))"
    day_offset = f"datediff(try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE), {_FIRST_DAY})"
    permuted = f"CAST(date_add({_FIRST_DAY}, int({cipher.number('_days', *_DAY_FACTORS, text('date'))})) AS TIMESTAMP_NTZ)"
    is_valid = f"_days >= 0 AND _days < {_DAY_FACTORS[0] * _DAY_FACTORS[1]}"
    return let(
        "_days",
        day_offset,
        f"IF({is_valid}, date_format({permuted}, '{layout}'), NULL)",
    )


def _build_pii_formats(day_first: bool, mistyped_cards: bool) -> list[_PiiFormat]:
    month = f"(?:{'|'.join(_MONTHS)})"
    order, slash_format = ("dmy", "d/M/yyyy") if day_first else ("mdy", "M/d/yyyy")
    padded_format = slash_format.replace("d", "dd").replace("M", "MM")
    # After "token:" or "token =", a plain word is more likely to be prose than a secret.
    assignment = (
        rf"(?:{_PASSWORD}|{_TOKEN}(?!(?::|[ \t]++[=:])[ \t]++\p{{L}}{{1,19}}+[.,;!?]?(?!\S)))"
        rf"{_ASSIGNMENT_OPERATOR}(?:{_QUOTED}|\S++)"
    )
    # Try unbounded local parts only at the start of a run of allowed characters, to keep the search linear.
    email_char = r"[\p{L}\p{M}\p{N}._%+-]"
    local_part = rf"(?:[\p{{L}}\p{{N}}]{email_char}{{0,63}}+|(?<!{email_char}){email_char}{{65,}}+)"
    card = rf"\d{{13,19}}|{_CARD_GROUPS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}"
    hextet = r"\p{XDigit}{1,4}+"
    ipv6 = rf"(?=[A-Fa-f:]{{0,38}}+\d)\p{{XDigit}}{{4}}(?:(?::{hextet}){{7}}|(?::{hextet}){{0,5}}:(?::{hextet}){{1,6}})"
    north_american_phone = (
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    )
    return [
        _PiiFormat(
            "email",
            local_part + r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,16}\p{L}{2,24}",
            _pseudonymize_email,
        ),
        _PiiFormat(
            "credential",
            rf"(?:AKIA[A-Z\d]{{16}}|{assignment}){_CLOSES}",
            _pseudonymize_credential,
        ),
        _PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
            + _CLOSES,
            _pseudonymize_iban,
        ),
        _PiiFormat(
            "card",
            f"(?:{_EXTENDED_CARD_GROUPS}|(?:{card}){_CLOSES})",
            partial(_pseudonymize_card, mistyped_cards),
        ),
        _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}" + _CLOSES, _pseudonymize_ssn),
        _PiiFormat(
            "phone",
            f"(?:{north_american_phone}){_CLOSES}",
            partial(_pseudonymize_phone, "length(_s) - 10", "'phone1'"),
        ),
        _PiiFormat(
            "phone",
            r"\+[2-9](?:[ -]?\d){8,13}" + _CLOSES,
            partial(_pseudonymize_phone, "2", "'phone' || left(_s, 2)"),
        ),
        _PiiFormat("ipv4", r"(?:\d{1,3}\.){3}\d{1,3}" + _CLOSES, _pseudonymize_ipv4),
        _PiiFormat(
            "ipv6",
            f"(?:{ipv6}){_CLOSES}",
            lambda cipher: cipher.characters("_m", "'ipv6'", HEX_SAFE),
        ),
        _PiiFormat(
            "date",
            rf"\d{{4}}-\d\d-\d\d(?:(?=T\d)|{_CLOSES})",
            partial(_pseudonymize_date_sql, "ymd", "yyyy-MM-dd"),
        ),
        _PiiFormat(
            "date",
            r"\d\d/\d\d/\d{4}" + _CLOSES,
            partial(_pseudonymize_date_sql, order, padded_format),
        ),
        _PiiFormat(
            "date",
            r"\d\d?/\d\d?/\d{4}" + _CLOSES,
            partial(_pseudonymize_date_sql, order, slash_format),
        ),
        _PiiFormat(
            "date",
            r"\d\d\.\d\d\.\d{4}" + _CLOSES,
            partial(_pseudonymize_date_sql, "dmy", "dd.MM.yyyy"),
        ),
        _PiiFormat(
            "date",
            month + r" [1-9]\d?, \d{4}" + _CLOSES,
            partial(_pseudonymize_date_sql, "mdy", "MMMM d, yyyy"),
        ),
        _PiiFormat(
            "date",
            rf"[1-9]\d? {month} \d{{4}}{_CLOSES}",
            partial(_pseudonymize_date_sql, "dmy", "d MMMM yyyy"),
        ),
    ]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    day_first: bool = False,
    restore: bool = False,
    kinds_column: str | None = "pii_kinds",
    mistyped_cards: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each replaced value in ``kinds_column``.

    Covers payment cards that pass the Luhn check, IBANs with valid check digits, plausible US social security
    numbers, phone numbers, IP addresses, email local parts, access key IDs, and entire values assigned to a password,
    token, secret or API key. Valid dates from 1900 to 2099 are also replaced if formatted like 1984-03-04, 3/4/1984,
    04.03.1984, March 4, 1984 or 4 March 1984; ``day_first`` controls how the slash format is parsed. Local parts and
    secrets may have any length and script. Country codes, email domains and a plain word after "token:" are preserved.

    Pseudonyms are deterministic for a given secret, and ``restore`` recovers the originals, with two exceptions: a
    date may gain leading zeros, and a card among other digit groups may not be restored. A key derived from the
    secret appears in the query plan, so protect Spark's event logs as you would the secret.

    A card number with one wrong digit still leaks the others. With ``mistyped_cards``, a number with a bank card's
    length and first digit is replaced even if it fails the Luhn check, by one with the same Luhn remainder.

    Candidates that fail validation are left unchanged. A very short value can map to itself, in which case it is not
    reported. Null text stays null, with no kinds. Texts are scanned in full regardless of length. All rows and columns
    are kept, including duplicate rows and null IDs, as rows are processed independently. An existing ``kinds_column``
    is overwritten. Empty input returns no rows.
    """
    cipher = FeistelCipher.from_secret(secret, restore)
    formats = _build_pii_formats(day_first, mistyped_cards)
    candidate_pattern = text(f"{_OPENS}(?:{'|'.join(fmt.pattern for fmt in formats)})")
    cases = " ".join(
        f"WHEN _m RLIKE {text(f'^{fmt.pattern}$')} THEN struct(_m AS old, {fmt.pseudonym(cipher)} AS new, "
        f"'{fmt.kind}' AS kind)"
        for fmt in formats
    )
    fallback = "struct(_m AS old, string(NULL) AS new, string(NULL) AS kind)"
    matches = f"IF({_PII_PREFILTER}, regexp_extract_all(row.text, {candidate_pattern}, 0), array())"
    replacements = f"transform(matches, _m -> transform({_split_card_numbers_sql(mistyped_cards)}, _m -> CASE {cases} ELSE {fallback} END))"
    matched_df = with_columns_once(
        with_columns(nest_row(docs), matches=matches), found=replacements
    )
    segment = "concat_ws('', gap, transform(parts, part -> nvl(part.new, part.old)))"
    segments = f"zip_with(split(row.text, {candidate_pattern}), found, (gap, parts) -> {segment})"
    rewritten_df = with_columns(
        matched_df, text=f"IF(size(found) > 0, array_join({segments}, ''), row.text)"
    )
    kinds = (
        {kinds_column: "filter(flatten(found), part -> part.new != part.old).kind"}
        if kinds_column
        else {}
    )
    return unnest_row(
        rewritten_df.withColumn(
            "row", rewritten_df["row"].withField("text", rewritten_df["text"])
        ),
        **kinds,
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If it is unset, warn and fall back to a public demo secret."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    warnings.warn(
        f"{SECRET_SETTING} is not set, so anyone can reverse these pseudonyms",
        stacklevel=2,
    )
    return _DEMO_SECRET


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of the replaced values."""
    masked_df = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_session_secret(spark),
    )
    return masked_df.selectExpr(
        "doc_id",
        "text",
        "size(pii_kinds) AS n_replaced",
        "array_join(pii_kinds, ',') AS kinds",
    )
