"""Splitting raw click-log lines into fields.

Two tokenizers are in use for click logs and they disagree:

* the default one trims characters U+0000-U+0020 from both ends and splits at
  *runs* of ASCII whitespace;
* the positional one only drops trailing ASCII whitespace and splits at *each*
  whitespace character, so a leading space or a doubled tab makes an empty
  field in place.

Both keep the first six tokens.  Everything is a built-in expression, so the
split runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.schema import CLICK_FIELDS

# The six ASCII whitespace characters of Java's \s: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"


# Characters U+0000 to U+0020, trimmed from both ends of a line by the default parser.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))
# The six ASCII whitespace characters as a trim set.
ASCII_SPACE_CHARS = " \t\n\x0b\f\r"


def strip_controls(c: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def run_tokens(value: Column) -> Column:
    """Tokens of the default parser: trimmed, split at whitespace runs (empty line: no token).

    After the trim no token is empty, except the single one of an empty line,
    which ``array_remove`` drops; the line is trimmed and split only once.
    """
    return F.array_remove(F.split(strip_controls(value), ASCII_SPACE + "+"), "")


def positional_tokens(value: Column) -> Column:
    """Tokens of the positional parser: trailing whitespace dropped, split at each whitespace."""
    return F.split(F.rtrim(value, F.lit(ASCII_SPACE_CHARS)), ASCII_SPACE)


# A line whose query, from "[" to the first "]" that fits, may hold white space; the numbers are at most 2^31 - 1.
_INT = ("0*(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}|2147[0-3][0-9]{5}|21474[0-7][0-9]{4}"
        "|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-7])")
_SPACE, _WORD = r"[ \t\n\x0B\f\r]+", r"[^ \t\n\x0B\f\r]+"
BRACKETED_LINE = (rf"(?s)^({_WORD}){_SPACE}({_WORD}){_SPACE}(\[.*?\]){_SPACE}({_INT}){_SPACE}({_INT}){_SPACE}({_WORD})"
                  rf"(?:{_SPACE}.*)?\z")


def spaced_query_tokens(value: Column) -> Column:
    """The six fields of a line whose bracketed query holds white space; null for every other line."""
    line = strip_controls(value)
    parts = F.array(*(F.regexp_extract(line, BRACKETED_LINE, i) for i in range(1, 7)))
    return F.when(F.regexp_extract(line, BRACKETED_LINE, 3).rlike(ASCII_SPACE), parts)


def whole_query_tokens(value: Column) -> Column:
    """Tokens of the default parser, but with a bracketed query left whole where white space would cut it."""
    return F.coalesce(spaced_query_tokens(value), run_tokens(value))


def digits_to_int(tok: Column) -> Column:
    """A token as a 32-bit integer when it is all ASCII digits and fits, else null."""
    return F.when(tok.rlike(r"^[0-9]+\z"), tok.try_cast("int"))


def date_from_path(path: Column) -> Column:
    """The day of a log file: the date after ``dt=`` in its path."""
    return F.regexp_extract(path, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def fields_from_tokens(tokens: Column) -> list[Column]:
    """The six typed click fields from the first six tokens."""
    out = []
    for i, name in enumerate(CLICK_FIELDS):
        tok = F.get(tokens, i)
        if name in ("result_rank", "click_order"):
            tok = digits_to_int(tok)
        out.append(tok.alias(name))
    return out
