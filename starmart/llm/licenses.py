"""License detection by phrase matching on names and fuzzy matching of text blocks against notice templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are scanned once, and
each block retains only the words in the template vocabulary.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.containment import containment_join
from starmart.llm.frames import ProjectionBuilder, text_or_empty
from starmart.llm.license_templates import NAME_PHRASES, NOTICE_TEMPLATES, LicenseText
from starmart.sources.scratch import materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_FOLD_FROM = ascii_uppercase + _SEPARATORS
_FOLD_TO = ascii_lowercase + " " * len(_SEPARATORS)

# A block ends at a blank line or a line that ends a sentence, so a wrapped sentence stays in one block.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"


@dataclass(frozen=True)
class LicenseScan:
    """The results of a license scan.

    ``matches`` has one row per (block, template) pair that meets the threshold: ``doc_id``, ``block`` (zero-based),
    ``template`` (its index), ``label`` and ``containment``.

    ``documents`` has one row per input row: ``doc_id``, ``n_words``; the number of license name matches (``n_base``)
    and their minimum and maximum starting word index (``first_word``, ``last_word``, null if there are none); the
    labels from names (``base_labels``) and from names and notices combined (``labels``), both sorted and
    comma-separated; and ``score``, the highest containment among the row's matches, or 0.
    """

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseText] = NOTICE_TEMPLATES,
    names: Sequence[LicenseText] = NAME_PHRASES,
    threshold: float = 0.85,
) -> LicenseScan:
    """Scan ``docs`` (``doc_id``, ``text``) for blocks with at least ``threshold`` of a template's distinct words.

    A match contributes no label if a better match in the same block covers all its words; for example, "CC BY-NC"
    suppresses "CC BY". Ties are kept. Null and empty texts have no words or labels. Each row is scanned
    independently, even if its id is null or duplicated.
    """
    template_words = [set(_tokenize(template.text)) for template in templates]
    scanned = materialize(
        _scan_texts(docs, names, sorted(set().union(*template_words)))
    )
    blocks = scanned.select("row", "doc_id", F.inline("blocks"))
    labels = F.lit([template.label for template in templates]).cast("array<string>")
    matches = containment_join(
        blocks, ["row", "doc_id", "block"], template_words, threshold
    )
    matches = matches.withColumn("label", labels[F.col("template")])

    def format_labels(*label_lists: Column) -> Column:
        return F.array_join(
            F.sort_array(
                F.array_distinct(F.flatten(F.array_compact(F.array(*label_lists))))
            ),
            ",",
        )

    documents = scanned.join(_aggregate_matches(matches), "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.col("places.label"), F.col("notice_labels")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    return LicenseScan(
        documents, matches.select("doc_id", "block", "template", "label", "containment")
    )


def build_templates(
    label: str, license_text: str, min_words: int = 15
) -> list[LicenseText]:
    """Build one template per block of a full license text, since no single document block could contain all of it.

    Blocks with fewer than ``min_words`` distinct words, such as headings, are skipped to avoid false positives.
    """
    blocks = re.split(BLOCK_END, license_text)
    return [
        LicenseText(label, block.strip())
        for block in blocks
        if len(set(_tokenize(block))) >= min_words
    ]


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(_FOLD_FROM, _FOLD_TO)).split(" ")
        if word
    ]


def _scan_texts(
    docs: DataFrame, names: Sequence[LicenseText], vocabulary: list[str]
) -> DataFrame:
    """Compute a unique row id, the word count, license name matches and per-block tokens for each row."""
    builder = ProjectionBuilder(docs.select("doc_id", "text"))
    blocks = F.split(text_or_empty(), BLOCK_END)
    block_words = builder.bind(
        F.transform(
            blocks, lambda text: F.split(F.translate(text, _FOLD_FROM, _FOLD_TO), " ")
        )
    )
    words = builder.bind(F.array_remove(F.flatten(block_words), ""))

    def extract_block_tokens(words_in_block: Column, block_index: Column) -> Column:
        tokens = F.array_distinct(
            F.filter(words_in_block, lambda word: word.isin(vocabulary))
        )
        return F.struct(block_index.alias("block"), tokens.alias("tokens"))

    empty_matches = F.array().cast("array<struct<start: int, label: string>>")
    name_matches = [
        F.coalesce(_places(words, name), empty_matches)
        for name in names
        if _tokenize(name.text)
    ]
    return builder.finish(
        row=F.monotonically_increasing_id(),
        n_words=F.size(words).cast("long"),
        places=F.concat(empty_matches, *name_matches),
        blocks=F.filter(
            F.transform(block_words, extract_block_tokens),
            lambda block: F.size(block.tokens) > 0,
        ),
    ).drop("text")


def _places(words: Column, name: LicenseText) -> Column:
    """Find phrase matches for a license name. Return null if any of its words is absent, which is the common case."""
    phrase = _tokenize(name.text)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda start: reduce(
            and_,
            (
                F.get(words, start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        ),
    )
    matches = F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), F.lit(name.label).alias("label")),
    )
    return F.when(
        reduce(and_, (F.array_contains(words, word) for word in reversed(phrase))),
        matches,
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate the labels and score for each row with matches. A block has at most one match per template."""
    candidates = F.col("rivals")

    def rank_key(match: Column) -> Column:
        return F.struct(
            match.containment.alias("containment"),
            F.size(match.shared).alias("n_shared"),
        )

    def is_not_subsumed(match: Column) -> Column:
        return ~F.exists(
            candidates,
            lambda x: (rank_key(x) > rank_key(match))
            & (F.size(F.array_except(match.shared, x.shared)) == 0),
        )

    return (
        matches.groupBy("row", "doc_id", "block")
        .agg(F.collect_list(F.struct("label", "containment", "shared")).alias("rivals"))
        .select("row", F.inline(F.filter(candidates, is_not_subsumed)))
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("notice_labels"),
            F.max("containment").alias("score"),
        )
    )
