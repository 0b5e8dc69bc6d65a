"""Text expressions.

Python-style string semantics re-expressed with built-in Spark functions so
they stay inside whole-stage code generation: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# Runs of cased letters and runs of everything else.
_CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"

# A double-quoted part (with "" escapes).  The possessive loops never step
# back, so a field of any length is matched without growing the Java stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# One CSV field after a separating comma: quoted parts, other text, and
# quotes that are never closed.
_CSV_FIELD = rf',((?:{_QUOTED}|[^,"]++|")*+)'

# A field that begins with a quoted part, and what follows that part.
_CSV_QUOTED_FIELD = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip``).

    ``trim`` only removes ASCII spaces; tabs and no-break spaces survive it.
    """
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_spaces(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Null for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def title_case(c: Column | str) -> Column:
    """Title-case every run of letters (``str.title``).

    Each run of cased letters gets an upper-case first letter and lower-case
    rest; other characters pass unchanged, so ``re-opened`` becomes
    ``Re-Opened`` where ``initcap`` alone would give ``Re-opened``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def _raw_fields(line: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)


def _unquoted(field: Column) -> Column:
    quoted = F.when(
        field.rlike(_CSV_QUOTED_FIELD),
        F.concat(
            F.replace(F.regexp_extract(field, _CSV_QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, _CSV_QUOTED_FIELD, 2),
        ),
    ).otherwise(field)
    # Few fields begin with a quote; only those are matched.
    return F.when(field.startswith('"'), quoted).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its unquoted fields.

    Commas inside double quotes do not split, and ``""`` inside quotes is one
    quote.  Text after a closing quote stays part of the field.  An empty line gives one empty field.  Prefixing the line with a
    comma makes every field, including an empty first one, start with its
    separator, so no field is skipped.
    """
    return F.transform(_raw_fields(line), _unquoted)


def csv_field(line: Column | str, position: Column) -> Column:
    """The field at ``position`` (from 1) of :func:`csv_fields`, null if there is none."""
    return _unquoted(F.try_element_at(_raw_fields(line), position))


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, left by Windows line endings."""
    return F.regexp_replace(_col(line), r"\r$", "")
