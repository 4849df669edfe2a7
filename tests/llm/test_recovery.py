"""Verify that results are unchanged after shuffle file loss and stage retries."""

from corpus_pipeline import run
from starmart.llm.packing import SequenceCapacity
from tests.faults import losing_shuffle_files
from tests.llm.test_packing import get_validated_sequences
from tests.support import bag, to_records

PIECE_COLUMNS = ("doc_id", "piece", "start", "ids")


def test_pipeline_packs_same_pieces_after_shuffle_file_loss(
    spark, shuffling_spark, small_data
):
    with losing_shuffle_files(shuffling_spark):
        recovered_df = run(shuffling_spark, small_data)
    assert bag(recovered_df, *PIECE_COLUMNS) == bag(
        run(spark, small_data), *PIECE_COLUMNS
    )
    assert get_validated_sequences(to_records(recovered_df), SequenceCapacity())
