"""File mode expressions: octal permission text, special bits and type letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type bits of st_mode and the letter each one lists as (find's %y).
TYPE_BITS = {
    "f": 0o100000,
    "d": 0o040000,
    "l": 0o120000,
    "p": 0o010000,
    "s": 0o140000,
    "c": 0o020000,
    "b": 0o060000,
}

SETUID = 0o4000
SETGID = 0o2000
STICKY = 0o1000
WORLD_WRITE = 0o002


def is_octal(text: Column) -> Column:
    return text.rlike("^[0-7]+$")


def octal_value(text: Column) -> Column:
    """Numeric value of octal text such as ``04755``; NULL when it is not octal."""
    return F.when(is_octal(text), F.conv(text, 8, 10).cast("bigint"))


def has_bit(text: Column, bit: int) -> Column:
    return (octal_value(text).bitwiseAND(F.lit(bit))) != 0


def mode_from(type_letter: Column, permissions: Column) -> Column:
    """The numeric st_mode of a stored entry; NULL for unknown letters or non-octal text."""
    bits = F.lit(None).cast("bigint")
    for letter, value in TYPE_BITS.items():
        bits = F.when(type_letter == letter, F.lit(value)).otherwise(bits)
    return bits + octal_value(permissions)


def permissions_text(mode: Column) -> Column:
    """Low 12 bits as octal with one leading zero (``0644``, ``04755``), ``0`` when zero."""
    low = mode.bitwiseAND(F.lit(0o7777))
    return F.when(low == 0, F.lit("0")).otherwise(F.concat(F.lit("0"), F.conv(low.cast("string"), 10, 8)))


def type_letter(mode: Column) -> Column:
    """The letter of the type bits of a mode, ``U`` when they are unknown."""
    fmt = mode.bitwiseAND(F.lit(0o170000))
    out = F.lit("U")
    for letter, value in TYPE_BITS.items():
        out = F.when(fmt == value, F.lit(letter)).otherwise(out)
    return F.when(mode.isNull(), F.lit(None).cast("string")).otherwise(out)
