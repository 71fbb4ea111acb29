"""Tests for word tokenization, hashing and the shared DataFrame helpers."""

import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_tuples
from wakeline.llm.frames import with_row_number, broadcast_by_value
from wakeline.llm.words import (
    ALPHANUMERIC,
    WHITESPACE_DELIMITED,
    WITH_PUNCTUATION,
    Words,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ9 \t\n\x0b\x1c\0_-é \U0001f600", max_size=40), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert to_word_lists(Words.of(sliced, WHITESPACE_DELIMITED)) == [
        brute_force.split_on_whitespace(text) for text in texts
    ]
    assert to_word_lists(Words.of(sliced, ALPHANUMERIC, lower=True)) == [
        brute_force.normalized_words(text) for text in texts
    ]


@given(st.lists(st.text("ab\0", min_size=1, max_size=30), max_size=40))
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = (
        Words.of(pa.array([" ".join(words), "\n".join(words)]), WHITESPACE_DELIMITED)
        .hashes()
        .tolist()
    )
    assert len(set(zip(words * 2, hashes))) == len(set(words)) == len(set(hashes))


def test_tokenizes_punctuation_and_line_breaks():
    assert to_word_lists(Words.of(pa.array(["Buy!! now |\nok"]), WITH_PUNCTUATION)) == [
        ["Buy", "!!", "now", "|", "\n", "ok"]
    ]


def test_broadcast_value_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_by_value(
        spark, Words.of(pa.array(["two words"]), WHITESPACE_DELIMITED)
    )
    script = (
        f"import pickle; print(*pickle.load(open({broadcast._path!r}, 'rb')).counts())"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-E", "-c", script], cwd=tmp_path, timeout=60
        )
        == b"2\n"
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("id", "IF(id < 2500, 0, id % 2 + 1) AS kind")
    expected = [
        (row_id, row_id if row_id < 2500 else (row_id - 2500) // 2)
        for row_id in range(3000)
    ]
    assert (
        sorted(
            collect_sorted_tuples(with_row_number(df, ["kind"], ["id"]), "id", "number")
        )
        == expected
    )
