"""SQL expressions for extracting bit fields, so that payloads are decoded inside the JVM.

A payload is first split into 60-bit integer columns (``word_columns``). Fields are extracted by shifting and
masking one or two words, and Catalyst prunes the words that the selected fields do not use. Expressions require
a ``bit_count`` column alongside the words and return null for fields that extend beyond it.
"""

import string
from dataclasses import dataclass

WORD_BITS = 60

# Three encodings of the values 0..63: payload armour, base64, and six-bit ASCII.
ARMOUR_ALPHABET = "".join(map(chr, [*range(48, 88), *range(96, 120)]))
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
SIX_BIT_ALPHABET = "".join(map(chr, [*range(64, 96), *range(32, 64)]))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def payload_to_hex(payload: str) -> str:
    """Return SQL that converts an armoured payload to hexadecimal, right-padded with zeros."""
    as_base64 = f"translate({payload}, {_quote_sql_string(ARMOUR_ALPHABET)}, {_quote_sql_string(BASE64_ALPHABET)})"
    return (
        f"hex(unbase64(concat({as_base64}, repeat('A', pmod(-length({payload}), 4)))))"
    )


def word_columns(hex_digits: str, last_bit: int) -> list[str]:
    """Return SQL expressions for the word columns covering bits 0..``last_bit``."""
    hex_width = WORD_BITS // 4
    return [
        f"IF(bit_count > {index * WORD_BITS}, CAST(conv(rpad(substr({hex_digits}, {index * hex_width + 1}, {hex_width}), "
        f"{hex_width}, '0'), 16, 10) AS BIGINT), 0L) AS word{index}"
        for index in range(last_bit // WORD_BITS + 1)
    ]


def _extract_unsigned(first_bit: int, last_bit: int) -> str:
    index, bit_offset = divmod(last_bit, WORD_BITS)
    word_start = last_bit - bit_offset
    if first_bit < word_start:
        return f"(shiftleft({_extract_unsigned(first_bit, word_start - 1)}, {bit_offset + 1}) | {_extract_unsigned(word_start, last_bit)})"
    return f"(shiftright(word{index}, {WORD_BITS - 1 - bit_offset}) & {2 ** (last_bit - first_bit + 1) - 1}L)"


def _decode_six_bit_text(hex_digits: str, length: str | int) -> str:
    """Return SQL that decodes ``length`` characters, up to any ``@`` padding, and strips base64 line breaks."""
    base64_chars = _quote_sql_string(BASE64_ALPHABET + "\r\n")
    decoded = f"translate(base64(unhex({hex_digits})), {base64_chars}, {_quote_sql_string(SIX_BIT_ALPHABET)})"
    return f"substring_index(substr({decoded}, 1, {length}), '@', 1)"


@dataclass(frozen=True)
class BitField:
    """Payload bits ``first``..``last`` (inclusive, zero-based, most significant bit first)."""

    first: int
    last: int

    def value(self) -> str:
        """Return SQL for the field's value without checking the payload length."""
        return _extract_unsigned(self.first, self.last)

    def sql(self) -> str:
        """Return SQL for the field's value, which is null if the payload is too short."""
        return f"IF(bit_count > {self.last}, {self.value()}, NULL)"


@dataclass(frozen=True)
class NumericField(BitField):
    """An integer field, or fixed-point if ``divisor`` is set. The raw sentinel ``missing`` decodes to null."""

    signed: bool = False
    divisor: int | None = None
    offset: int = 0
    missing: int | None = None

    def value(self) -> str:
        return self._from_unsigned(super().value())

    def value_in(self, bit_string: str) -> str:
        """Return SQL that reads the field from a bit string instead of word columns, without a length check."""
        digits = f"substr({bit_string}, {self.first + 1}, {self.last - self.first + 1})"
        return self._from_unsigned(f"CAST(conv({digits}, 2, 10) AS BIGINT)")

    def _from_unsigned(self, raw: str) -> str:
        if self.signed:
            unused_bits = 63 - (self.last - self.first)
            raw = f"shiftright(shiftleft({raw}, {unused_bits}), {unused_bits})"
        shifted = f"({raw} + {self.offset})" if self.offset else raw
        scaled = (
            f"{shifted} / {self.divisor}D"
            if self.divisor
            else f"CAST({shifted} AS INT)"
        )
        return (
            scaled
            if self.missing is None
            else f"IF({raw} = {self.missing}, NULL, {scaled})"
        )


@dataclass(frozen=True)
class BooleanField(BitField):
    """A single-bit flag that is true when it equals ``true_bit``."""

    true_bit: int = 1

    def value(self) -> str:
        return f"{super().value()} = {self.true_bit}"


@dataclass(frozen=True)
class TextField(BitField):
    """A fixed-length six-bit text field."""

    trimmed: bool = True

    def value(self) -> str:
        chunks = []
        for start in range(self.first, self.last + 1, WORD_BITS):
            width = min(WORD_BITS, self.last + 1 - start)
            chunks.append(
                f"lpad(hex(shiftleft({_extract_unsigned(start, start + width - 1)}, {WORD_BITS - width})), 15, '0')"
            )
        byte_aligned = ", ".join(chunks + ["'0'"] * (len(chunks) % 2))
        text = _decode_six_bit_text(
            f"concat({byte_aligned})", (self.last - self.first + 1) // 6
        )
        return f"trim({text})" if self.trimmed else text


def text_to_end(hex_digits: str, first_bit: int) -> str:
    """Return SQL for the six-bit text from byte-aligned ``first_bit`` onwards; null if the payload is too short."""
    text = _decode_six_bit_text(
        f"substr({hex_digits}, {first_bit // 4 + 1})",
        f"CAST((bit_count - {first_bit}) DIV 6 AS INT)",
    )
    return f"IF(bit_count >= {first_bit}, {text}, NULL)"


def bits_to_end(hex_digits: str, first_bit: int) -> str:
    """Return SQL for the bit string from ``first_bit`` onwards; null if the payload is too short."""
    words = f"regexp_extract_all({hex_digits}, '.{{1,15}}', 0)"
    bits = f"array_join(transform({words}, w -> lpad(conv(w, 16, 2), 4 * length(w), '0')), '')"
    return f"IF(bit_count >= {first_bit}, substr({bits}, {first_bit + 1}, bit_count - {first_bit}), NULL)"
