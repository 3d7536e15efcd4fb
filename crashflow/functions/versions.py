"""Dotted product versions: sort keys, release types and major versions.

A version such as `3.5b2` is split on `.` into four parts (missing parts are
`0`).  Each part reads as (number, text, number, text): `5b2` is
(5, "b", 2, "").  Missing text sorts after any text, so `3.5b2 < 3.5 = 3.5.0`
and `3.0pre < 3`.  The key is an `array<struct>`, which Spark orders
element by element, so it can drive `orderBy`, windows and `array_sort`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashflow.functions.common import col_

_PART = r"^([0-9]*)([^0-9]*)([0-9]*)(.*)$"


def _num(text: Column) -> Column:
    return F.coalesce(F.when(text != "", text.try_cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def _text(text: Column) -> Column:
    # (0, text) for present text, (1, "") for absent text: absent sorts last.
    return F.struct(F.when(text == "", 1).otherwise(0).alias("absent"), text.alias("text"))


def _part_key(part: Column) -> Column:
    return F.struct(
        _num(F.regexp_extract(part, _PART, 1)).alias("n1"),
        _text(F.regexp_extract(part, _PART, 2)).alias("t1"),
        _num(F.regexp_extract(part, _PART, 3)).alias("n2"),
        _text(F.regexp_extract(part, _PART, 4)).alias("t2"),
    )


def version_parts(version) -> Column:
    """The first four dot-separated parts, padded with `0`."""
    parts = F.split(F.coalesce(col_(version), F.lit("")), r"\.", -1)
    return F.transform(
        F.array(*[F.lit(i) for i in range(4)]),
        lambda i: F.coalesce(F.get(parts, i), F.lit("0")),
    )


def version_sort_key(version) -> Column:
    """Orderable key implementing the dotted-version comparison."""
    parts = version_parts(version)
    return F.array(*[_part_key(F.get(parts, i)) for i in range(4)])


def release_type(version) -> Column:
    """beta, aurora, nightly, development or release, from the version text."""
    v = col_(version)
    return (
        F.when(v.contains("b"), F.lit("beta"))
        .when(v.contains("a2"), F.lit("aurora"))
        .when(v.contains("a1"), F.lit("nightly"))
        .when(v.contains("pre"), F.lit("development"))
        .otherwise(F.lit("release"))
    )


def major_version(version) -> Column:
    """The leading numbers of the first two parts joined by a dot: `3.6.24` gives `3.6`."""
    parts = version_parts(version)
    first = _num(F.regexp_extract(F.get(parts, 0), _PART, 1)).cast("string")
    second = _num(F.regexp_extract(F.get(parts, 1), _PART, 1)).cast("string")
    return F.concat(first, F.lit("."), second)


def version_less(a, b) -> Column:
    return version_sort_key(a) < version_sort_key(b)


def strip_beta_suffix(version) -> Column:
    """`7.0b3` gives `7.0`: the release a beta belongs to."""
    return F.regexp_replace(col_(version), r"b[0-9]+$", "")
