r"""Parse NMEA feed lines: ``[\tag block\]!AIVDM,total,number,sequence id,channel,payload,fill*checksum``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    conv,
    greatest,
    instr,
    lit,
    locate,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    substr,
    substring,
    substring_index,
    transform,
    unix_seconds,
    when,
)

# Characters trimmed from a line: ASCII whitespace controls and Unicode separators, excluding no-break spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)
# Characters trimmed from a field: every code point up to and including the space.
FIELD_PADDING = "".join(map(chr, range(0x21)))
LINE_END = "\r\n"

WELL_FORMED_PATTERN = r"\A![A-Z]{2}VD[MO],[0-9],[0-9],[^,*]*+,[^,*]*+,[^,*]*+,[0-5](?:\*[0-9A-Fa-f]{2})?\z"
# Matches the common case: a line prefix that needs no normalization and declares a single-fragment message.
SINGLE_FRAGMENT_PATTERN = r"\A(?:\\(?!r:)[^\\!\x00]++\\)?![A-Z]{5},1,"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Reception time and source station tags. Neither pattern matches in the middle of a word.
TIME_TAG_PATTERN = r"[^\p{L}\p{Nd}_]c:(-?[0-9]+)"
STATION_TAG_PATTERN = r"[^\p{L}\p{Nd}_]s:([^*,\\]+)"

_CHECKSUM_STRIDE = 7


def strip_line(raw_line: Column) -> Column:
    """Remove NUL characters and surrounding whitespace. A blank line becomes an empty string."""
    return btrim(replace(raw_line, lit("\0")), lit(WHITESPACE))


def repair_line(stripped_line: Column, tag_checksum_digits: int = 1) -> Column:
    r"""Repair tag blocks malformed by upstream feeds and append CRLF.

    Collapses doubled backslashes, removes the ``\r:`` relay prefix, and inserts the closing backslash when
    the tag block checksum (up to ``tag_checksum_digits`` digits) is directly followed by the sentence.
    """
    line = replace(stripped_line, lit("\\\\"), lit("\\"))
    from_time_tag = substr(line, greatest(instr(line, "\\c:"), lit(1)))
    line = when(line.startswith("\\r:"), from_time_tag).otherwise(line)
    line = regexp_replace(
        line, rf"\*([0-9A-F]{{1,{tag_checksum_digits}}})!AIV", r"*$1\\!AIV"
    )
    return concat(line, lit(LINE_END))


def sentence_of(line: Column) -> Column:
    """Extract the sentence from a normalized line by removing its tag block and line ending."""
    after_tags = substr(line, locate("\\", line, 2) + 1)
    return btrim(
        when(line.startswith("\\"), after_tags).otherwise(line), lit(WHITESPACE)
    )


def trim_field(field: Column) -> Column:
    """Trim padding from a sentence or tag field."""
    return btrim(field, lit(FIELD_PADDING))


def try_parse_int(text: Column) -> Column:
    """Strictly parse a string as a 32-bit integer, returning null if it is invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def received_timestamp(line: Column, arrival_ts: Column) -> Column:
    """Return the tagged reception time in epoch seconds, falling back to ``arrival_ts``; null without a tag block."""
    tag_seconds = regexp_extract(line, TIME_TAG_PATTERN, 1).try_cast("bigint")
    return when(line.startswith("\\"), coalesce(tag_seconds, unix_seconds(arrival_ts)))


def source_station(line: Column) -> Column:
    """Return the receiving station from the tag block, or null if it is missing."""
    station = regexp_extract(when(line.startswith("\\"), line), STATION_TAG_PATTERN, 1)
    return trim_field(nullif(station, lit("")))


def is_well_formed(sentence: Column) -> Column:
    """Check whether a sentence has the syntax required by the functions below."""
    return coalesce(sentence.rlike(WELL_FORMED_PATTERN), lit(False))


def stated_checksum(sentence: Column) -> Column:
    """Return the trailing checksum of a well-formed sentence, or null if it has none."""
    return when(
        sentence.contains("*"),
        conv(substring_index(sentence, "*", -1), 16, 10).cast("int"),
    )


def computed_checksum(sentence: Column) -> Column:
    """XOR the bytes between ``!`` and ``*`` in a well-formed sentence, seven bytes at a time."""
    sentence_bytes = substring_index(sentence, "*", 1).cast("binary")
    word_starts = sequence(lit(2), octet_length(sentence_bytes), lit(_CHECKSUM_STRIDE))

    def xor_bytes(word: Column) -> Column:
        checksum = word
        for byte_index in range(1, _CHECKSUM_STRIDE):
            checksum = checksum.bitwiseXOR(shiftright(word, 8 * byte_index))
        return checksum.bitwiseAND(0xFF).cast("int")

    def aggregate_checksum(data: Column) -> Column:
        def xor_word(acc: Column, start: Column) -> Column:
            return acc.bitwiseXOR(
                conv(F.hex(substring(data, start, _CHECKSUM_STRIDE)), 16, 10).cast(
                    "bigint"
                )
            )

        return aggregate(word_starts, lit(0).cast("bigint"), xor_word, xor_bytes)

    # Bind the bytes to a lambda variable so they are extracted once rather than once per word.
    return transform(array(sentence_bytes), aggregate_checksum)[0]


def extract_fragment_numbering(sentence: Column) -> Column:
    """Extract the ``total,number`` fields of a well-formed sentence."""
    return substring(sentence, 8, 3)


def payload_of(sentence: Column) -> Column:
    """Extract the payload of a well-formed sentence. Fields are indexed from the end, so a full line also works."""
    return substring_index(substring_index(sentence, ",", -2), ",", 1)


def extract_fill_bits(sentence: Column) -> Column:
    """Return the number of padding bits at the end of a well-formed sentence's payload."""
    return substring(substring_index(sentence, ",", -1), 1, 1).try_cast("int")
