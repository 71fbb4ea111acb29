"""Tests for format-preserving pseudonymization. All PII and keys are synthetic."""

import hashlib
import re
from datetime import date

import pytest
from pyspark.sql.functions import array, expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import feistel, queries
from wakeline.llm.pseudonyms import pseudonymise

KEY = "test key"
PII_PATTERN = (
    r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
)


def pseudonymize_texts(spark, texts: list, key: str = KEY) -> list:
    rows_by_id = collect_by_id(
        pseudonymise(make_documents_df(spark, dict(enumerate(texts))), key)
    )
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = reversed(re.findall(r"\d", number))
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def test_replaces_only_pii_in_corpus(spark, folder, texts):
    result_df = queries.pseudonymised_documents(spark, folder)
    assert result_df.columns == ["doc_id", "text", "n_replaced", "replacements"]
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = collect_by_id(result_df)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        before = text or ""
        after = rows_by_id[doc_id]["text"] or ""
        assert (shape(after), re.sub(PII_PATTERN, "", after)) == (
            shape(before),
            re.sub(PII_PATTERN, "", before),
        )
        values, pseudonyms = re.findall(PII_PATTERN, before), re.findall(
            PII_PATTERN, after
        )
        is_valid = [not value.isdigit() or passes_luhn(value) for value in values]
        assert [
            value != pseudonym for value, pseudonym in zip(values, pseudonyms)
        ] == is_valid
        assert rows_by_id[doc_id]["n_replaced"] == sum(is_valid)


def test_feistel_network_is_a_permutation_invertible_with_key(spark):
    def decrypt(number, left_size=13, right_size=7):
        for round_number in reversed(range(feistel.NUM_ROUNDS)):
            unchanged_half, mixed_half = divmod(number, left_size)
            message = f"{hashlib.sha256(KEY.encode()).hexdigest()}:t:{left_size}:{right_size}:{round_number}:{unchanged_half}"
            number = (
                mixed_half - int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
            ) % left_size * right_size + unchanged_half
        return number

    fields = array(
        feistel.field(expr("id div 13 + 2"), 2, 7),
        feistel.field(expr("id % 13"), 0, 13),
    )
    permuted_df = spark.range(91).withColumn(
        "new", feistel.permute(fields, KEY, lit("t"))
    )
    ciphertexts = dict(collect_sorted_tuples(permuted_df, "id", "new"))
    assert sorted(ciphertexts.values()) == [
        [first, second] for first in range(2, 9) for second in range(13)
    ]
    assert all(
        decrypt((first - 2) * 13 + second) == number
        for number, (first, second) in ciphertexts.items()
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    values = [
        "4111 1111 1111 1111",
        "378282246310005",
        "2001-02-03",
        "667-01-0001",
        "10.0.200.255",
        "+44 20 7946 0000",
    ]
    values += ["(212) 555-0100", "A.very-long.Name_42+tag@mail.example.com"]
    pseudonyms = pseudonymize_texts(spark, values)
    assert all(
        shape(after) == shape(before) and after != before
        for before, after in zip(values, pseudonyms)
    )
    assert (
        passes_luhn(pseudonyms[0])
        and passes_luhn(pseudonyms[1])
        and pseudonyms[0][0] + pseudonyms[1][0] == "43"
    )
    assert 1900 <= date.fromisoformat(pseudonyms[2]).year < 2100
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms[3])
    assert max(map(int, pseudonyms[4].split("."))) <= 255
    assert (
        pseudonyms[5].startswith("+44")
        and re.match(r"\([2-9]..\) [2-9]", pseudonyms[6])
        and pseudonyms[7].endswith("@mail.example.com")
    )


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        "2001-02-03T10:00",
        "03.02.2001",
        "02/03/2001",
        "+1 (212) 555-0100",
        "212.555.0100",
    ]
    texts += [
        "4111111111111111",
        "4111-1111-1111-1111",
        "ann.lee@example.com",
        "Ann.Lee@Example.com",
    ]
    pseudonyms = pseudonymize_texts(spark, texts)
    day = date.fromisoformat(pseudonyms[0].removesuffix("T10:00"))
    assert pseudonyms[1:3] == [f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"]
    assert re.sub(r"\D", "", pseudonyms[3]) == "1" + pseudonyms[4].replace(".", "")
    assert (pseudonyms[5], pseudonyms[7]) == (
        pseudonyms[6].replace("-", ""),
        pseudonyms[8].lower(),
    )
    assert not set(pseudonyms) & set(pseudonymize_texts(spark, texts, "another key"))


def test_month_name_and_day_first_formats_map_to_same_date(spark):
    texts = [
        "1985-03-25",
        "25 March 1985",
        "March 25, 1985",
        "25/03/1985",
        "1985/03/25",
        "31 June 1985",
    ]
    pseudonyms = pseudonymize_texts(spark, texts)
    day = date.fromisoformat(pseudonyms[0])
    month_name_dates = [f"{day.day} {day:%B %Y}", f"{day:%B} {day.day}, {day.year}"]
    assert pseudonyms[1:] == [
        *month_name_dates,
        f"{day:%d/%m/%Y}",
        f"{day:%Y/%m/%d}",
        "31 June 1985",
    ]


def test_ibans_keep_country_code_and_valid_checksum(spark):
    ibans = [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "FR1420041010050500013M02606",
    ]
    *pseudonyms, invalid_iban = pseudonymize_texts(
        spark, [*ibans, "GB83WEST12345698765432"]
    )
    assert (pseudonyms[0].replace(" ", ""), invalid_iban) == (
        pseudonyms[1],
        "GB83WEST12345698765432",
    )
    for before, after in zip(ibans, pseudonyms):
        assert (shape(after), after[:2]) == (
            shape(before),
            before[:2],
        ) and after != before
        assert (
            int(
                "".join(
                    str(int(character, 36))
                    for character in (after[4:] + after[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )


def test_different_values_never_share_a_pseudonym(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    assert (
        sorted(pseudonymize_texts(spark, [" ".join(addresses)])[0].split()) == addresses
    )


def test_invalid_values_and_partial_matches_are_unchanged(spark):
    text = "4111111111111112, 2001-02-30, 1850-01-01, 666-12-3456, 1.2.3.256, 1.2.3.4.5, x4111111111111111, v2.0, a@b"
    assert pseudonymize_texts(spark, [text]) == [text]


def test_handles_edge_case_rows_and_rejects_empty_key(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "9" * 100_000),
        (9, "word " * 200_000 + "1.2.3.4"),
        *[(None, "1.2.3.4")] * 2,
    ]
    pseudonym = pseudonymize_texts(spark, ["1.2.3.4"])[0]
    expected = sorted(
        (
            (doc_id, text and text.replace("1.2.3.4", pseudonym))
            for doc_id, text in rows
        ),
        key=repr,
    )
    assert (
        collect_sorted_tuples(
            pseudonymise(with_conflicting_columns(make_documents_df(spark, rows)), KEY),
            "doc_id",
            "text",
        )
        == expected
    )
    assert pseudonymise(make_documents_df(spark, []), KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        pseudonymise(make_documents_df(spark, []), "")
