"""An exact containment join between any number of token sets and a catalogue of templates.

A set contains a template of n tokens at threshold t if their overlap is at least ``min_overlap = ceil(t * n)``. With
tokens sorted by ascending document frequency, three filters prune candidate pairs without losing any matches:

- prefix: the first shared token is among the first ``n - min_overlap + 1`` tokens of the template;
- length: the set has at least ``min_overlap`` tokens;
- position: starting at the first shared token, both still have at least ``min_overlap`` tokens.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

import json
from collections.abc import Collection, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The prefix index is broadcast, so its size is capped.
MAX_INDEX_ENTRIES = 5_000_000


def containment_join(
    sets: DataFrame,
    keys: Sequence[str],
    templates: Sequence[Collection[str]],
    threshold: float,
) -> DataFrame:
    """Match each row of ``sets`` to the templates for which it contains at least a ``threshold`` fraction of tokens.

    Each row is identified by ``keys`` and has an array of distinct ``tokens``; tokens in no template may be omitted.
    ``sets`` is scanned twice. Returns the keys, ``template`` (its index), ``shared`` (the frequency ranks of the shared
    tokens) and ``containment``. An empty template matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0, up to 1")
    spark = sets.sparkSession
    sorted_tokens = _sort_by_document_frequency(
        sets, {token for template in templates for token in template}
    )
    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}
    index = _build_prefix_index(
        [sorted({token_ranks[token] for token in template}) for template in templates],
        threshold,
    )
    min_set_size = min((entry["need"] for entry in index), default=1)
    prefix_tokens = sorted({sorted_tokens[entry["rank"]] for entry in index})

    # Prune sets that cannot match any template before the only shuffle, which orders each remaining set's tokens.
    prefiltered = sets.filter(
        (F.size("tokens") >= min_set_size)
        & F.exists("tokens", lambda x: x.isin(prefix_tokens))
    )
    ranked_tokens = [{"token": x, "rank": rank} for x, rank in token_ranks.items()]
    ranks = _broadcast_literal_table(spark, ranked_tokens, "token string, rank int")
    sorted_sets = (
        prefiltered.select(*keys, F.explode("tokens").alias("token"))
        .join(ranks, "token")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )

    size, min_overlap = F.size("ranks"), F.col("need")
    prefix = F.slice("ranks", 1, F.greatest(size - min_set_size + 1, F.lit(0)))
    candidates = (
        sorted_sets.select("*", F.posexplode(prefix).alias("place", "rank"))
        .join(
            _broadcast_literal_table(
                spark,
                index,
                "rank int, template int, need int, template_ranks array<int>",
            ),
            "rank",
        )
        .filter((size >= min_overlap) & (size - F.col("place") >= min_overlap))
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the row for the first token.
    return (
        candidates.withColumn("shared", F.array_intersect("ranks", "template_ranks"))
        .filter(
            (F.size("shared") >= min_overlap) & (F.array_min("shared") == F.col("rank"))
        )
        .select(
            *keys,
            "template",
            "shared",
            (F.size("shared") / F.size("template_ranks")).alias("containment"),
        )
    )


def _sort_by_document_frequency(sets: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the vocabulary by the number of sets containing each token. Collects one row per token to the driver."""
    tokens = sets.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(sorted(vocabulary))
    )
    frequency = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_prefix_index(templates: Sequence[list[int]], threshold: float) -> list[dict]:
    index = []
    for i, ranks in enumerate(templates):
        min_overlap = ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index += [
            {"rank": rank, "template": i, "need": min_overlap, "template_ranks": ranks}
            for rank in prefix
        ]
    if sum(len(entry["template_ranks"]) for entry in index) > MAX_INDEX_ENTRIES:
        raise ValueError(
            "the templates are too many or too long to broadcast; join them a part at a time"
        )
    return index


def _broadcast_literal_table(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(0, 1, numPartitions=1).select(F.inline(rows)))
