"""Predefined corpus jobs. Each applies one operator with standard settings to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import corpus
from starmart.llm.encoders import TokenizerFile
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import plan_mixture
from starmart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from starmart.llm.packing import split_into_pieces, pack_pieces
from starmart.llm.quality import assess_quality
from starmart.llm.search import to_fixed_point, search_top_k
from starmart.llm.token_counts import FrequentTokenLengths, count_tokens
from starmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starmart.llm.warc import read_warc, write_warc
from starmart.sources.scratch import new_target_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the held-out set."""
    return fit_toxicity(
        corpus.documents(spark, data_dir),
        corpus.read_labels(spark, data_dir).filter(~corpus.is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Use the ``held_out`` rows to evaluate the classifier."""
    scored = score_toxicity(
        corpus.documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and ``kept`` flag."""
    assessed = assess_quality(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    )
    return assessed.withColumn("clean_chars", F.length("clean_text").cast("long")).drop(
        "text", "clean_text"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture in which no source dominates, with one row each time a document is sampled."""
    mixture = plan_mixture(corpus.documents(spark, data_dir))
    return mixture.draw(mixture.sizes).withColumn("exponent", F.lit(mixture.exponent))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, at a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        corpus.documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 4096-token context limit."""
    docs = corpus.documents(spark, data_dir)
    counts = count_tokens(
        docs,
        FrequentTokenLengths.of(
            docs, TokenizerFile.read(COUNTING_TOKENIZER, tokenizer_dir)
        ),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC with deduplicated payloads and read the records back. A corrupt record raises an error."""
    target = target or new_target_path(spark, "archives")
    write_warc(corpus.read_pages(spark, data_dir), target)
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "file", "offset", "problem")
    )
    records = read_warc(spark, target).filter(
        F.when(F.isnull("problem"), True).otherwise(corrupt_record_error)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences. Return each piece's position, with a checksum replacing its ids."""
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        corpus.documents(spark, data_dir), tokenizer, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions by name and those whose notice text it contains."""
    return scan_licenses(corpus.documents(spark, data_dir)).documents


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th vector, using fixed point for exact scores."""
    vectors = corpus.read_embeddings(spark, data_dir).withColumn(
        "embedding", to_fixed_point(F.col("embedding"), 1024)
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
