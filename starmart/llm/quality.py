"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

All logic uses per-row column expressions, so there is no shuffle. A text of n words takes O(n log n) time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import ProjectionBuilder, split_words, text_or_empty

NAVIGATION = "navigation"
BOILERPLATE = "boilerplate"
PUNCTUATION = "punctuation"

_SYMBOLS = tuple("#*$%&|<>")
_NOISE = (*_SYMBOLS, "{", "}", "!!", "??")
_MENU_SEPARATORS = ("| ", "> ", "» ", "› ", "• ", "· ", "/ ")
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""

# Link and button labels. A line containing only one of these is classified as navigation.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share this",
    "add to cart",
)

# Boilerplate phrases from legal and technical notices, in English, German, French and Spanish.
NOTICE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "we use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line with three or more delimited items is a menu if their average length is at most this.
    max_menu_item_chars: int = 30
    # Longer lines are treated as prose that merely mentions a notice phrase. Phrases must be lowercase.
    max_notice_chars: int = 160
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    # Maximum occurrences of symbols, !! or ?? per character of a line, excluding the first two.
    max_noise_share: float = 0.06

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first rule a line fails, or null. Blank lines pass. Each rule runs its cheapest check first."""
    length = F.length(line)
    n_items = _count_marks(line, _MENU_SEPARATORS) + 1
    is_menu = (n_items >= 3) & (length <= n_items * rules.max_menu_item_chars)
    is_short = F.substring(line, rules.max_notice_chars + 1, 1) == ""
    is_label = is_short & line.rlike(
        rf"(?i)^[\s\p{{P}}>]*+(?:{'|'.join(MENU_LABELS)})[\s\p{{P}}>]*+\z"
    )
    is_notice = is_short & F.exists(
        F.array(F.lower(line)), lambda x: _has_any(x, rules.notice_phrases)
    )
    n_noise = _count_marks(line, _NOISE)
    is_noisy = (n_noise > 2) & (n_noise > 2 + length * rules.max_noise_share)
    # A paragraph may end with a link or footnote marker, so accept a sentence terminator anywhere in its second half.
    is_unterminated = ~line.endswith(".") & ~F.substr(
        line, F.ceil(length / 2).cast("int")
    ).rlike(_SENTENCE_END)
    return (
        F.when(~_has_word(line), F.lit(None))
        .when(is_menu | is_label, NAVIGATION)
        .when(is_notice, BOILERPLATE)
        .when(is_unterminated | is_noisy, PUNCTUATION)
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for ``text``, the cleaned text and a ``kept`` flag to each row of ``docs``.

    Words are split on ASCII whitespace and lines on line feeds. Metrics of the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``base_failed``: whether the text has too few words or too many repeated words.

    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the removed lines, ``clean_text``
    is the remaining text, and ``lost_share`` is the fraction of characters removed. ``kept`` is false if
    ``base_failed`` is true or ``lost_share`` exceeds its threshold. Null text is treated as empty, so all its metrics
    are 0. Duplicate rows get identical results.
    """
    builder = ProjectionBuilder(docs)
    text = builder.bind(text_or_empty())

    lines = builder.bind(F.split(text, "\n"))
    labelled = builder.bind(
        F.transform(
            lines,
            lambda x: F.struct(
                x.alias("line"), first_failed_line_rule(x, rules).alias("fault")
            ),
        )
    )
    removed = builder.bind(F.filter(labelled, lambda x: x.fault.isNotNull()))
    non_blank_lines = builder.bind(F.filter(lines, _has_word))
    line_chars = F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1))
    lost_share = builder.bind(F.length(F.array_join(removed["line"], "")) / line_chars)

    words = builder.bind(split_words(text))
    n_words = F.size(words).cast("long")
    n_repeat_words = builder.bind(_count_repeated_ngram_words(builder, words))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(removed, lambda x: x.fault == rule)).cast("long")

    return builder.finish(
        n_words=n_words,
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=_count_marks(text, _SYMBOLS).cast("long"),
        n_dup_lines=(
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        **{
            f"n_{rule}_lines": count_failed_lines(rule)
            for rule in (NAVIGATION, BOILERPLATE, PUNCTUATION)
        },
        lost_share=lost_share,
        clean_text=F.array_join(
            F.filter(labelled, lambda x: x.fault.isNull())["line"], "\n"
        ),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass, with the same columns, ``text`` cleaned and ``n_chars`` recomputed if present."""
    passing_docs = assess_quality(
        docs.select(F.struct("*").alias("row"), "text"), rules
    ).filter("kept")
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return passing_docs.select(row.alias("row")).select("row.*")


def _has_word(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _has_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def _count_marks(text: Column, substrings: Sequence[str]) -> Column:
    """Sum the occurrences of each substring, counted independently. Literal searches are much faster than one regex."""
    counts = [
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(x))))
        / len(x.encode())
        for x in substrings
    ]
    return F.when(_has_any(text, substrings), sum(counts)).otherwise(0)


def _count_repeated_ngram_words(builder: ProjectionBuilder, words: Column) -> Column:
    """Count words covered by repeated trigrams. Sort by hash to find candidates, then sort those by text to verify."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = builder.bind(
        F.arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    )
    keys = builder.bind(
        F.transform(
            trigrams, lambda x, start: F.shiftleft(F.xxhash64(x), 32).bitwiseOR(start)
        )
    )
    candidates = _find_duplicate_items(
        builder, keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            trigrams[start].cast("string").alias("words"), start.alias("start")
        )

    repeated = _find_duplicate_items(
        builder,
        builder.bind(F.transform(candidates, decode_key)),
        lambda a, b: a.words == b.words,
    )
    starts = builder.bind(F.sort_array(repeated["start"]))
    newly_covered = F.transform(
        starts, lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1))
    )
    return F.aggregate(newly_covered, F.lit(0).cast("long"), lambda acc, n: acc + n)


def _find_duplicate_items(
    builder: ProjectionBuilder,
    items: Column,
    are_equal: Callable[[Column, Column], Column],
) -> Column:
    """Return all items that have a duplicate under ``are_equal``. Equal items must be adjacent when sorted."""
    sorted_items = builder.bind(F.sort_array(items))
    equals_next = F.zip_with(
        sorted_items, F.slice(sorted_items, 2, F.size(sorted_items)), are_equal
    )
    left_idx = builder.bind(
        F.array_compact(
            F.transform(equals_next, lambda is_equal, index: F.when(is_equal, index))
        )
    )
    right_idx = F.transform(left_idx, lambda index: index + 1)
    return F.transform(
        F.array_union(left_idx, right_idx), lambda index: sorted_items[index]
    )
