"""Quality rules whose thresholds follow each language and source.

Every text gets a few surface measures. Two plain rules reject texts that are
too short or mostly repeat themselves. All other limits are learned: quantile
sketches of each measure are built per language and source, and a text is
rejected when a measure lies far outside the middle half of its own group.
Sketches merge, so a group with few texts borrows its language's sketch, and a
rare language the sketch of the whole corpus, without reading the texts again.
A source full of poor texts would set wide limits for itself, so no group's
limits reach beyond those of its language and of the corpus, in which all
sources weigh the same.

Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import ROW, WORD, let, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Measure -> the least width of a group's middle half. Groups in which nearly
# all texts agree would otherwise reject ordinary variation.
SPREAD_FLOORS = {"symbol_share": 0.01, "mark_share": 0.02, "word_length": 0.5, "dup_line_share": 0.12, "repeat_share": 0.1}
# Only the word length is suspicious at either end; the others only when high.
TWO_SIDED = {"word_length"}
# These depend on the script, so only texts of the same language can hold them back.
BY_LANGUAGE = {"word_length", "mark_share"}
STEPS = 20  # quantiles that stand for a source where all sources weigh the same


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words lying in a window of `size` words that occurs at least twice in the text, first occurrence included.

    Windows are compared by 64-bit hash. Texts without a repeated window, the
    usual case, stop after one pass through a hash set.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(
            ordered,
            lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["at"],
            )),
        )
        # A window adds its words up to where the next repeated window starts.
        steps = let(starts, lambda p: F.transform(
            p, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - at, F.lit(size)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(
        F.size(words) > size,
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))),
    ).otherwise(F.lit(0)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """One struct column with the caller's row, and the measures of its text (a null text has no words)."""
    whole = F.coalesce(F.col(f"{ROW}.`{text}`"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    found = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW))
        .withColumn("words", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
        .withColumn("lines", lines)
    )
    counted = found.select(
        ROW,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace(whole, r"[\p{L}\p{M}\p{N}\s]+", "")).alias("n_marks"),
        F.size("lines").alias("n_lines"),
    )

    def share(part: str, of: str) -> Column:
        return F.when(F.col(of) > 0, F.col(part) / F.col(of)).otherwise(F.lit(0.0))

    return counted.select(
        ROW, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
    )


def quantile(sketch: str, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank))


def limits_of(sketch: str, measure: str, reach: float) -> tuple[Column, Column]:
    """The lowest and highest value of a measure that its sketch accepts."""
    low, high = quantile(sketch, 0.25), quantile(sketch, 0.75)
    width = F.greatest(high - low, F.lit(SPREAD_FLOORS[measure]))
    return low - reach * width if measure in TWO_SIDED else F.lit(float("-inf")), high + reach * width


def even_values(fine: DataFrame, lang: str, source: str, min_group: int) -> DataFrame:
    """STEPS rows of typical measures for each source of a language; its sources of fewer than `min_group` texts count as one."""
    large = F.col("n") >= min_group
    pooled = fine.groupBy(lang, large.alias("large"), F.when(large, F.col(source)).alias("pool")).agg(
        *[F.kll_merge_agg_double(m).alias(m) for m in SPREAD_FLOORS])
    steps = [F.struct(*[quantile(m, (i + 0.5) / STEPS).alias(m) for m in SPREAD_FLOORS]) for i in range(STEPS)]
    return pooled.select(lang, F.explode(F.array(*steps)).alias("v")).select(lang, "v.*")


def learned_limits(measures: DataFrame, groups: tuple[str, str], min_group: int, reach: float) -> DataFrame:
    """One row per (language, source) with the lowest and highest accepted value of each measure.

    `measures` holds the two group columns and the measures. A group of fewer
    than `min_group` texts uses the merged sketch of its language, or of the
    whole corpus when the language is as rare. Its limits are then held back by
    those of the language and the corpus with equal weight per source.
    """
    lang, source = groups
    names = list(SPREAD_FLOORS)
    fine = stored(
        measures.groupBy(lang, source).agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]),
        "quality-sketches",
    )
    merged = [F.kll_merge_agg_double(m).alias(m) for m in names]
    by_lang = fine.groupBy(lang).agg(F.sum("n").alias("n"), *merged)
    overall = fine.agg(F.sum("n").alias("n"), *merged)
    even = even_values(fine, lang, source, min_group)
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in names]
    even_lang = even.groupBy(F.col(lang).alias("_even_lang")).agg(*sketches).select("_even_lang", F.struct(*names).alias("even_lang"))
    even_all = even.agg(*sketches).select(F.struct(*names).alias("even_all"))
    pack = F.struct("n", *names)
    levels = (
        fine.select(lang, source, pack.alias("fine"))
        .join(by_lang.select(F.col(lang).alias("_wide_lang"), pack.alias("wide")), F.col(lang).eqNullSafe(F.col("_wide_lang")), "left")
        .join(F.broadcast(overall.select(pack.alias("all"))), how="left")  # a single row
        .join(even_lang, F.col(lang).eqNullSafe(F.col("_even_lang")), "left")
        .join(F.broadcast(even_all), how="left")  # a single row
    )
    chosen = (
        F.when(F.col("fine.n") >= min_group, F.col("fine"))
        .when(F.col("wide.n") >= min_group, F.col("wide"))
        .otherwise(F.col("all"))
    )
    limits = []
    for m in names:
        bounds = [limits_of(f"{level}.{m}", m, reach) for level in ("used", "even_lang", *([] if m in BY_LANGUAGE else ["even_all"]))]
        least, most = zip(*bounds)
        limits.append(F.struct(F.greatest(*least).alias("least"), F.least(*most).alias("most")).alias(m))
    return levels.select(lang, source, chosen.alias("used"), "even_lang", "even_all").select(lang, source, *limits)


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_group: int = 200,
    reach: float = 3.0,
) -> DataFrame:
    """The caller's rows as a struct column, with their measures, `base_failed` and `kept`.

    `reach` says how many widths of the group's middle half a measure may lie
    beyond its quartiles. Null texts count as empty and fail; null languages
    and sources are groups of their own; repeated rows are judged alike; an
    empty table gives an empty result. Columns of any other name pass through
    inside the struct.
    """
    rows = stored(measured(docs, text), "quality-measures")
    keys = [F.col(f"{ROW}.`{lang}`").alias("_lang"), F.col(f"{ROW}.`{source}`").alias("_source")]
    limits = stored(
        learned_limits(rows.where(~F.col("base_failed")).select(*keys, *SPREAD_FLOORS), ("_lang", "_source"), min_group, reach),
        "quality-limits",
    )
    own = limits.select(F.struct("*").alias("limit"))
    joined = rows.join(
        own,
        F.col(f"{ROW}.`{lang}`").eqNullSafe(F.col("limit._lang")) & F.col(f"{ROW}.`{source}`").eqNullSafe(F.col("limit._source")),
        "left",
    )
    inside = F.lit(True)
    for m in SPREAD_FLOORS:
        inside = inside & F.col(m).between(F.col(f"limit.{m}.least"), F.col(f"limit.{m}.most"))
    return joined.select(*rows.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of `docs` that the rules keep, unchanged."""
    return judge_quality(docs, **options).where("kept").select(f"{ROW}.*")
