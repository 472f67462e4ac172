"""Line-first cleaning: remove lines that are not prose, then reject documents that lost too much.

Everything is worked out inside a document's own row with built-in functions. Nothing is shuffled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from logspike.llm.columns import (
    WORD_PATTERN,
    unused_column_names,
    sanitize_text,
    with_column_evaluated_once,
    extract_words,
)

RULES = ("navigation", "boilerplate", "punctuation")

# Characters that are common in markup and spam, and rare in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# What stands between the items of a menu or a breadcrumb trail.
_MENU_SEPARATOR_PATTERN = r" [|>»›·•](?= |$)"
# The end of a sentence, with any closing quotes; in East Asian scripts no space follows it.
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""


@dataclass(frozen=True)
class QualityRules:
    """What makes a line or a document fail. Phrases match in any letter case."""

    # Captions of links and buttons, which fail when they make up a whole line.
    navigation_labels: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "skip to content",
    )
    # Legal and technical notices, which fail wherever they occur in a short line.
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "released under the",
        "terms of service",
        "terms of use",
        "uses cookies",
        "©",
    )
    short_line_chars: int = 200
    menu_item_chars: int = 25
    max_noise_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add measures of each ``text``, its cleaned form and the verdict.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters, and symbols.
    - ``n_dup_lines`` counts the lines with a word that equal an earlier line.
    - ``n_repeat_words`` counts the words inside any run of three words that occurs twice or more.
    - ``base_failed`` says that the text has too few words, or too many repeated ones.
    - ``n_<rule>_lines`` counts the lines that each of the :data:`RULES` removed.
    - ``clean_text`` is what remains, and ``lost_share`` the removed share of the lines' characters.
    - ``kept`` says that the base holds and that not too much was lost.

    A null text is an empty one: its counts are 0 and it is rejected. Texts of any length are read
    whole. Rows are judged one by one, so repeated rows get the same verdict, and an empty table
    stays empty. Other columns pass through, nulls and all, unless they have one of these names.
    """
    tokens, windows, lines, found = unused_column_names(
        docs, "tokens", "windows", "lines", "found"
    )
    text = sanitize_text("text")
    ruled = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )
    measures = {
        "n_words": size(tokens).cast("long"),
        "word_chars": F.length(concat_ws("", tokens)).cast("long"),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
        "n_repeat_words": _count_repeated_words(col(windows)).cast("long"),
        **_line_metrics(col(lines)),
    }
    rows = with_column_evaluated_once(docs, tokens, extract_words("text"))
    rows = with_column_evaluated_once(rows, windows, _sorted_trigrams(col(tokens)))
    rows = with_column_evaluated_once(rows, lines, ruled)
    rows = with_column_evaluated_once(
        rows, found, struct(*(measures[name].alias(name) for name in measures))
    )

    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    return (
        rows.withColumns({name: col(found)[name] for name in measures})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
        .drop(tokens, windows, lines, found)
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with cleaned ``text`` and no other change."""
    wrapped = docs.select("text", struct("*").alias("original"))
    kept = evaluate_documents(wrapped, rules).filter("kept")
    cleaned = col("original").withField("text", col("clean_text"))
    return kept.select(cleaned.alias("cleaned")).select("cleaned.*")


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The first of the :data:`RULES` that a line breaks, or null. Blank lines break none.

    - navigation: it is a row of three or more short items, or just the caption of a link.
    - boilerplate: it is short and holds a legal or technical notice.
    - punctuation: no sentence ends in its second half, or it is thick with symbols and ``!!``.
    """
    length = F.length(line)
    short = length <= rules.short_line_chars
    items = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
    menu = items >= greatest(lit(3), length / rules.menu_item_chars)
    caption = short & line.rlike(
        rf"(?iU)^\W*{_build_phrase_pattern(rules.navigation_labels)}\W*$"
    )
    notice = short & line.rlike(
        f"(?iU){_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    unfinished = ~substr(line, shiftright(length, 1) + 1).rlike(_SENTENCE_END_PATTERN)
    noise = length - F.length(regexp_replace(line, f"{_SYMBOL_PATTERN}|[!?][!?]+", ""))
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(menu | caption, "navigation")
        .when(notice, "boilerplate")
        .when(unfinished | (noise > rules.max_noise_share * length), "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _line_metrics(lines: Column) -> dict[str, Column]:
    def chars(some: Column) -> Column:
        return F.length(concat_ws("", some))

    def removed_by(rule: str) -> Column:
        return size(F.filter(lines.rule, lambda broken: broken == rule)).cast("long")

    worded = F.filter(lines.line, lambda line: line.rlike(WORD_PATTERN))
    passed = F.filter(lines, lambda ruled: ruled.rule.isNull()).line
    failed = F.filter(lines, lambda ruled: ruled.rule.isNotNull()).line
    return {
        "n_dup_lines": (size(worded) - size(array_distinct(worded))).cast("long"),
        **{f"n_{rule}_lines": removed_by(rule) for rule in RULES},
        "lost_share": chars(failed) / greatest(chars(lines.line), lit(1)),
        "clean_text": array_join(passed, "\n"),
    }


def _sorted_trigrams(tokens: Column) -> Column:
    """Each run of three words with its ``start``, sorted so that equal runs are neighbours."""
    count = greatest(size(tokens) - 2, lit(1))
    parts = [F.slice(tokens, place, count).alias(f"word{place}") for place in (1, 2, 3)]
    return sort_array(arrays_zip(*parts, sequence(lit(1), count).alias("start")))


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        this = get(windows, index)
        last = get(windows, index - 1)
        return (
            (this.word3 == last.word3)
            & (this.word2 == last.word2)
            & (this.word1 == last.word1)
        )

    def places(index: Column) -> Column:
        starts = (get(windows, index).start, get(windows, index - 1).start)
        return array(*(start + offset for start in starts for offset in range(3)))

    twins = F.filter(sequence(lit(1), size(windows)), equals_previous)
    return size(array_distinct(flatten(transform(twins, places))))
