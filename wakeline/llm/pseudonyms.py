"""Replace PII with format-preserving pseudonyms, so that equal values stay linked across documents.

Each value is validated, split into bounded integers, permuted with a key and rendered in its original
layout. A pseudonym is a valid value of the same kind, and distinct values never collide. Length is preserved too,
except for dates with month names. This is a single projection of built-in Spark functions: no lookup table, no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    expr,
    floor,
    format_string,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from wakeline.llm.feistel import field, permute
from wakeline.llm.frames import let, select_texts
from wakeline.runtime import with_column_once

# Dates are permuted within the 270 * 270 days starting at this date, a range that ends in August 2099.
FIRST_DATE = "1900-01-01"
_DAYS_ROOT = 270
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# 26^12 is below 2^63, so a chunk of this many letters fits in a bigint.
_CHUNK_CHARACTERS = 12

Shuffle = Callable[..., Column]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<bigint>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<bigint>")


def _interleave(gaps: Column, inserts: Column) -> Column:
    """Concatenate alternating elements of ``gaps`` and ``inserts``, starting with a gap."""
    return array_join(
        zip_with(gaps, inserts, lambda gap, insert: concat_ws("", gap, insert)), ""
    )


def _replace_digits(layout: Column, digits: Column) -> Column:
    return _interleave(split(layout, r"\d"), digits)


def _luhn_remainder(digits: Column) -> Column:
    weighted = transform(reverse(digits), lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(
            weighted, expr("0L"), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        % 10
    )


def _pseudonymise_card(value: Column, shuffle: Shuffle) -> Column:
    """Permute a Luhn-valid card number, preserving its first digit and recomputing the check digit."""

    def permute_digits(digits: Column) -> Column:
        fields = transform(
            F.slice(digits, 2, size(digits) - 2), lambda digit: field(digit, 0, 10)
        )
        new_digits = let(
            concat(F.slice(digits, 1, 1), shuffle(fields, digits[0])),
            lambda body: array_append(
                body, (10 - _luhn_remainder(array_append(body, expr("0L")))) % 10
            ),
        )
        return when(_luhn_remainder(digits) == 0, _replace_digits(value, new_digits))

    return let(_extract_digits(value), permute_digits)


def _iban_remainder(value: Column) -> Column:
    """Return the IBAN modulo 97, after moving its first four characters to the end and mapping A-Z to 10-35."""
    characters = regexp_extract_all(
        concat(substring(value, 5, 99), substring(value, 1, 4)), lit(r"\w"), 0
    )
    numbers = transform(characters, lambda character: conv(character, 36, 10))
    return aggregate(
        numbers,
        lit(0),
        lambda acc, number: concat(acc.cast("string"), number).cast("int") % 97,
    )


def _pseudonymise_iban(value: Column, shuffle: Shuffle) -> Column:
    """Permute the last 18 account digits of a valid IBAN and recompute its check digits."""

    def permute_digits(digits: Column) -> Column:
        prefix = F.slice(digits, 1, greatest(size(digits) - 18, lit(0)))
        fields = transform(
            F.slice(digits, size(prefix) + 1, 18), lambda digit: field(digit, 0, 10)
        )
        return _replace_digits(
            account, concat(prefix, shuffle(fields, country, prefix))
        )

    def with_check_digits(bban: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - _iban_remainder(concat(country, lit("00"), bban)),
            bban,
        )

    country = substring(value, 1, 2)
    account = substring(value, 5, 99)
    return when(
        _iban_remainder(value) == 1,
        let(let(_extract_digits(account), permute_digits), with_check_digits),
    )


def _pseudonymise_north_american_phone(value: Column, shuffle: Shuffle) -> Column:
    """Permute all but the country code. An area code or exchange with a valid first digit (2-9) stays valid."""

    def to_field(digit: Column, index: Column) -> Column:
        leading_field = when(digit >= 2, field(digit, 2, 8)).otherwise(
            field(digit, 0, 2)
        )
        return when(index.isin(0, 3), leading_field).otherwise(field(digit, 0, 10))

    digits = _extract_digits(value)
    fields = transform(F.slice(digits, -10, 10), to_field)
    return _replace_digits(
        value, concat(F.slice(digits, 1, size(digits) - 10), shuffle(fields))
    )


def _pseudonymise_international_phone(value: Column, shuffle: Shuffle) -> Column:
    """Permute all but the first two digits, which identify the country or region."""
    digits = _extract_digits(value)
    fields = transform(F.slice(digits, 3, 15), lambda digit: field(digit, 0, 10))
    return _replace_digits(
        value, concat(F.slice(digits, 1, 2), shuffle(fields, digits[0], digits[1]))
    )


def _pseudonymise_ssn(value: Column, shuffle: Shuffle) -> Column:
    """Map a valid SSN to another: the area is 001-899 excluding 666, and no part is all zeros."""

    def permute_parts(parts: Column) -> Column:
        area = parts[0] - (parts[0] > 666).cast("int")
        permuted = shuffle(
            array(field(area, 1, 898), field(parts[1], 1, 99), field(parts[2], 1, 9999))
        )
        ssn = let(
            permuted,
            lambda n: format_string(
                "%03d-%02d-%04d", n[0] + (n[0] >= 666).cast("int"), n[1], n[2]
            ),
        )
        return when((array_min(parts) > 0) & (parts[0] < 900) & (parts[0] != 666), ssn)

    return let(_extract_numbers(value), permute_parts)


def _pseudonymise_ip_address(value: Column, shuffle: Shuffle) -> Column:
    """Permute an IPv4 address, keeping each octet within 0-255 and preserving its digit count."""

    def to_field(octet: Column) -> Column:
        cases = when(octet < 10, field(octet, 0, 10)).when(
            octet < 100, field(octet, 10, 90)
        )
        return cases.otherwise(field(octet, 100, 156))

    return when(
        array_max(_extract_numbers(value)) <= 255,
        concat_ws(".", shuffle(transform(_extract_numbers(value), to_field))),
    )


def _permute_date(
    parts: list[Column],
    shuffle: Shuffle,
    formatter: Callable[[Column, Column, Column], Column],
) -> Column:
    """Permute a valid date given as year, month and day. It maps to the same date in every layout."""
    epoch = lit(FIRST_DATE).cast("date")

    def permute_day(day: Column) -> Column:
        fields = array(
            field(floor(day / _DAYS_ROOT), 0, _DAYS_ROOT),
            field(day % _DAYS_ROOT, 0, _DAYS_ROOT),
        )
        new_date = date_add(
            epoch,
            let(
                shuffle(fields),
                lambda permuted: (permuted[0] * _DAYS_ROOT + permuted[1]).cast("int"),
            ),
        )
        formatted = let(
            new_date, lambda date: formatter(F.year(date), F.month(date), F.day(date))
        )
        return when(day.between(0, _DAYS_ROOT**2 - 1), formatted)

    return let(date_diff(concat_ws("-", *parts).try_cast("date"), epoch), permute_day)


def _pseudonymise_numeric_date(value: Column, shuffle: Shuffle, layout: str) -> Column:
    parts = [
        substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    template = (
        layout.replace("yyyy", "%1$04d").replace("MM", "%2$02d").replace("dd", "%3$02d")
    )
    return _permute_date(parts, shuffle, partial(format_string, template))


def _pseudonymise_text_date(value: Column, shuffle: Shuffle, template: str) -> Column:
    months = lit(_MONTHS.split("|"))
    numbers = _extract_numbers(value)
    parts = [
        numbers[1],
        array_position(months, regexp_substr(value, lit(_MONTHS))),
        numbers[0],
    ]
    return _permute_date(
        parts,
        shuffle,
        lambda year, month, day: format_string(template, year, months[month - 1], day),
    )


def _pseudonymise_email(value: Column, shuffle: Shuffle) -> Column:
    """Permute the local part's letters and digits in chunks, each tweaked by its prefix. Preserve case and domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)

    def to_field(character: Column) -> Column:
        code = F.ascii(character)
        cases = when(character.between("0", "9"), field(code, ord("0"), 10))
        cases = cases.when(character.between("A", "Z"), field(code, ord("A"), 26))
        return cases.when(
            character.between("a", "z"), field(code, ord("a"), 26)
        ).otherwise(field(code, code, 1))

    def permute_chunk(start: Column) -> Column:
        fields = transform(
            split(substring(local_part, start, _CHUNK_CHARACTERS), ""), to_field
        )
        codes = shuffle(
            fields, lower(substring(local_part, 1, start - 1)), lower(domain)
        )
        return array_join(transform(codes, lambda code: char(code)), "")

    chunks = transform(
        sequence(lit(1), length(local_part), lit(_CHUNK_CHARACTERS)), permute_chunk
    )
    return concat_ws("@", array_join(chunks, ""), domain)


@dataclass(frozen=True)
class PiiFormat:
    """A regex ``pattern`` without capturing groups, and a ``replace`` function that returns null for invalid matches."""

    kind: str
    pattern: str
    replace: Callable[[Column, Shuffle], Column]


_OCTET = r"(?:0|[1-9]\d{0,2})"

# Order matters: the first matching format is used.
_TEXT_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![_.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "date",
        rf"(?:{_MONTHS}) \d\d?, \d{{4}}\b",
        partial(_pseudonymise_text_date, template="%2$s %3$d, %1$d"),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)\b",
        _pseudonymise_iban,
    ),
)
_NUMERIC_FORMATS = (
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d",
        partial(_pseudonymise_numeric_date, layout="yyyy-MM-dd"),
    ),
    PiiFormat(
        "date",
        r"\d\d\.\d\d\.\d{4}",
        partial(_pseudonymise_numeric_date, layout="dd.MM.yyyy"),
    ),
    PiiFormat(
        "date",
        r"(?:0\d|1[0-2])/\d\d/\d{4}",
        partial(_pseudonymise_numeric_date, layout="MM/dd/yyyy"),
    ),
    PiiFormat(
        "date",
        r"\d\d/\d\d/\d{4}",
        partial(_pseudonymise_numeric_date, layout="dd/MM/yyyy"),
    ),
    PiiFormat(
        "date",
        r"\d{4}/\d\d/\d\d",
        partial(_pseudonymise_numeric_date, layout="yyyy/MM/dd"),
    ),
    PiiFormat(
        "date",
        rf"\d\d? (?:{_MONTHS}) \d{{4}}",
        partial(_pseudonymise_text_date, template="%3$d %2$s %1$d"),
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymise_card,
    ),
    PiiFormat(
        "phone",
        r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"(?:1 )?[2-9]\d\d [2-9]\d\d[ .-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymise_international_phone),
)
FORMATS = _TEXT_FORMATS + _NUMERIC_FORMATS

# A numeric match must not be part of a word or a longer dotted or dashed number. A date may be followed by a time.
_ANY_WORDED, _ANY_NUMBER = (
    "|".join(fmt.pattern for fmt in formats)
    for formats in (_TEXT_FORMATS, _NUMERIC_FORMATS)
)
_CANDIDATE_PATTERN = (
    rf"(?<![0-9A-Za-z])(?:{_ANY_WORDED}"
    rf"|(?=[\d+(])(?<!\d[.-])(?:{_ANY_NUMBER})(?:(?=T\d\d:)|(?![0-9A-Za-z]|[.-]\d)))"
)


def _pseudonymise_candidate(value: Column, key: str) -> Column:
    """Return a struct of the candidate's ``kind`` and ``pseudonym``; the pseudonym is null for an invalid value."""

    def try_format(fmt: PiiFormat) -> Column:
        def permute_fields(fields: Column, *context: Column) -> Column:
            return permute(fields, key, concat_ws("/", lit(fmt.kind), *context))

        result = struct(
            lit(fmt.kind).alias("kind"),
            fmt.replace(value, permute_fields).alias("pseudonym"),
        )
        return when(value.rlike(f"^(?:{fmt.pattern})$"), result)

    return coalesce(*map(try_format, FORMATS))


def pseudonymise_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymised ``text`` and its ``replacements``, in order of appearance."""
    if not key:
        raise ValueError("Pseudonyms need a key.")

    def apply_replacements(values: Column, results: Column) -> Column:
        inserts = zip_with(
            results["pseudonym"],
            values,
            lambda pseudonym, original: coalesce(pseudonym, original),
        )
        rewritten = when(
            size(values) > 0, _interleave(split(text, _CANDIDATE_PATTERN), inserts)
        ).otherwise(text)
        replacements = F.filter(results, lambda result: result["pseudonym"].isNotNull())
        return struct(rewritten.alias("text"), replacements.alias("replacements"))

    def replace_candidates(values: Column) -> Column:
        return let(
            transform(values, lambda value: _pseudonymise_candidate(value, key)),
            partial(apply_replacements, values),
        )

    return let(
        regexp_extract_all(coalesce(text, lit("")), lit(_CANDIDATE_PATTERN), 0),
        replace_candidates,
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, pseudonymised ``text``, ``n_replaced`` and ``replacements`` (kind and pseudonym) per row.

    Covers e-mail addresses, phone numbers, payment cards, IBANs, US social security numbers, IPv4 addresses
    and dates. Values that fail validation, such as a card with a wrong check digit or 30 February, are unchanged. Null
    text stays null, and rows with a null id are processed like any other.

    Anyone with ``key`` can reverse the pseudonyms. It appears in the query plan, so protect Spark's logs as well.
    """
    result = with_column_once(
        select_texts(docs), "new", pseudonymise_text(col("text"), key)
    )
    return result.selectExpr(
        "doc_id",
        "new.text",
        "bigint(size(new.replacements)) AS n_replaced",
        "new.replacements",
    )
