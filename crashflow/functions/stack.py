"""Parsing of stack-walk text and JSON annotations with Spark's own expressions.

Stack-walk text is a header (`OS|…`, `CPU|…`, `Crash|…`, `Module|…` lines),
an empty line, then frame lines `thread|frame|module|function|source|line|offset`.
Each helper returns a column; operators bind the parsed arrays to columns
once so the interpreted higher-order functions run once per crash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashflow.functions.common import col_, empty_to_null

FRAME_TYPE = (
    "struct<thread:int,frame:int,module:string,function:string,source:string,line:int,line_text:string,offset:string>"
)


def parse_meta(meta_json) -> Column:
    """JSON annotations to `map<string,string>`: strings as they are, numbers as their JSON text,
    nested values as JSON text.  Unparsable or non-object text gives NULL.

    Values go through Spark's variant type; a number's text is taken from the
    document itself, so `1774598940.00` stays `1774598940.00`.
    """
    text = col_(meta_json)
    m = F.from_json(text, "map<string,variant>")

    def number_text(k: Column) -> Column:
        pattern = F.concat(F.lit('"\\Q'), k, F.lit('\\E"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'))
        return F.get(F.regexp_extract_all(text, pattern, F.lit(1)), 0)

    def value(k: Column, v: Column) -> Column:
        js = F.to_json(v)
        return (
            F.when(F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", v.cast("string"))
            .when(js.rlike("^-?[0-9]"), F.coalesce(F.nullif(number_text(k), F.lit("")), js))
            .otherwise(js)
        )

    return F.transform_values(m, value)


def meta_value(meta, key: str) -> Column:
    """An annotation value, NULL when absent."""
    return F.try_element_at(col_(meta), F.lit(key))


def stack_lines(stackwalk) -> Column:
    return F.split(F.coalesce(col_(stackwalk), F.lit("")), "\n", -1)


def _blank_pos(lines: Column) -> Column:
    return F.array_position(lines, "")


def header_lines(lines: Column) -> Column:
    """Lines before the first empty line."""
    pos = _blank_pos(lines)
    return F.when(pos > 0, F.slice(lines, F.lit(1), pos - 1)).otherwise(lines)


def body_lines(lines: Column) -> Column:
    """Lines after the first empty line."""
    pos = _blank_pos(lines)
    return F.when(pos > 0, F.slice(lines, pos + 1, F.greatest(F.size(lines) - pos, F.lit(0)))).otherwise(
        F.array().cast("array<string>")
    )


def split_fields(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.split(line, r"\|", -1))


def header_fields(stackwalk) -> Column:
    """Header lines split on `|`."""
    return split_fields(header_lines(stack_lines(stackwalk)))


def _field(fields: Column, i: int) -> Column:
    """The 1-based field `i`, NULL when missing or empty."""
    return empty_to_null(F.get(fields, i - 1))


def last_header(headers: Column, kind: str) -> Column:
    """Fields of the last usable (3 or more fields) header line of a kind, or NULL."""
    matching = F.filter(headers, lambda f: (F.get(f, 0) == kind) & (F.size(f) >= 3))
    return F.try_element_at(matching, F.lit(-1))


def crashing_thread(headers: Column) -> Column:
    crash = last_header(headers, "Crash")
    return F.when(F.get(crash, 3).rlike(r"^[0-9]+$"), F.get(crash, 3).try_cast("int"))


def header_struct(headers: Column) -> Column:
    """OS, CPU and crash fields of the header; a repeated header takes its last line."""
    os_ = last_header(headers, "OS")
    cpu = last_header(headers, "CPU")
    crash = last_header(headers, "Crash")
    cpu_info = F.when(
        F.size(cpu) >= 4,
        F.concat(F.coalesce(F.get(cpu, 2), F.lit("")), F.lit(" | "), F.get(cpu, 3)),
    ).otherwise(_field(cpu, 3))
    return F.struct(
        _field(os_, 2).alias("os_name"),
        _field(os_, 3).alias("os_version"),
        _field(cpu, 2).alias("cpu_name"),
        empty_to_null(cpu_info).alias("cpu_info"),
        _field(crash, 2).alias("reason"),
        _field(crash, 3).alias("address"),
        crashing_thread(headers).alias("crashing_thread"),
        F.size(F.filter(headers, lambda f: F.size(f) < 3)).alias("short_lines"),
    )


def module_structs(headers: Column) -> Column:
    """`Module|` header lines with at least 7 fields, in order, as structs (empty fields NULL)."""
    mods = F.filter(headers, lambda f: (F.get(f, 0) == "Module") & (F.size(f) >= 7))
    return F.transform(
        mods,
        lambda f, i: F.struct(
            i.alias("pos"),
            _field(f, 2).alias("filename"),
            _field(f, 3).alias("version"),
            _field(f, 4).alias("debug_file"),
            _field(f, 5).alias("debug_id"),
            _field(f, 6).alias("base_address"),
            _field(f, 7).alias("end_address"),
        ),
    )


def frame_structs(stackwalk) -> Column:
    """Frame lines after the first empty line: exactly 7 fields with integer thread and frame."""
    fields = split_fields(body_lines(stack_lines(stackwalk)))
    ok = F.filter(
        fields,
        lambda f: (F.size(f) == 7) & F.get(f, 0).rlike(r"^[0-9]+$") & F.get(f, 1).rlike(r"^[0-9]+$"),
    )
    return F.transform(
        ok,
        lambda f: F.struct(
            F.get(f, 0).try_cast("int").alias("thread"),
            F.get(f, 1).try_cast("int").alias("frame"),
            _field(f, 3).alias("module"),
            _field(f, 4).alias("function"),
            _field(f, 5).alias("source"),
            _field(f, 6).try_cast("int").alias("line"),
            _field(f, 6).alias("line_text"),
            _field(f, 7).alias("offset"),
        ),
    )


def thread_frames(frames: Column, thread: Column) -> Column:
    """Frames of one thread, in line order."""
    return F.filter(frames, lambda fr: fr["thread"] == thread)


def distinct_threads(frames: Column) -> Column:
    return F.size(F.array_distinct(F.transform(frames, lambda fr: fr["thread"])))


def hg_source_link(source, line) -> Column:
    """`hg:HOST/REPO:PATH:REV` to `https://HOST/REPO/annotate/REV/PATH#l<line>`; NULL otherwise."""
    s = col_(source)
    pattern = r"^hg:([^:]+):(.+):([^:]+)$"
    return F.when(
        s.rlike(pattern),
        F.concat(F.regexp_replace(s, pattern, "https://$1/annotate/$3/$2#l"), F.coalesce(col_(line).cast("string"), F.lit(""))),
    )
