"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the previous stage's output and ``data_dir`` is the
data directory. Every stage except the last preserves the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import corpus
from starmart.llm.encoders import TokenizerFile
from starmart.llm.mixing import MixingTarget, plan_mixture
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality import clean_documents
from starmart.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, toxicity_model
from starmart.llm.toxicity import drop_toxic
from starmart.session import build_session
from starmart.sources.scratch import get_current_workspace, materialize, scratch_scope

# Sample each document at most once, since upsampling would undo deduplication. Sources are therefore rebalanced by
# downsampling: 10% of all tokens are dropped, and larger sources lose a larger share.
MIXING_TARGET = MixingTarget(max_epochs=1.0, budget_share=0.9)


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate and noisy lines, and drop documents that are short, repetitive, null or heavily filtered."""
    return clean_documents(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled data in ``data_dir``. Null texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on 5-word shingles). Null texts are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each source, including the null source, up to its token budget."""
    return plan_mixture(docs, MIXING_TARGET).draw(docs, adding=())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a 2048-token sequence."""
    return pack_documents(docs, TokenizerFile.read(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", clean),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet."""
    docs = corpus.documents(spark, data_dir)
    workspace = get_current_workspace(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, data_dir), workspace)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into pieces of packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
