import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from starmart.llm import corpus
from starmart.llm.packing import SequenceCapacity
from starmart.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_df, split_words
from tests.llm.test_near_duplicates import deduplicate_brute_force
from tests.llm.test_packing import get_validated_sequences
from tests.support import to_records


def test_each_stage_transforms_previous_stage_output(spark, small_data):
    docs_df = source_df = corpus.documents(spark, small_data)
    stage_texts = [dict(docs_df.select("doc_id", "text").collect())]
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small_data))
        assert docs_df.dtypes == source_df.dtypes
        stage_texts.append(dict(docs_df.select("doc_id", "text").collect()))
        assert stage_texts[-1].keys() < stage_texts[-2].keys()
    _, _, filtered, deduped, mixed = stage_texts
    assert sorted(deduped) == [
        doc_id
        for doc_id, _, _, is_kept in deduplicate_brute_force(filtered, 5)
        if is_kept
    ]
    n_before, n_after = (
        sum(len(split_words(text)) for text in texts.values())
        for texts in (deduped, mixed)
    )
    assert n_after / n_before == pytest.approx(0.9, abs=0.05)

    pieces = to_records(run(spark, small_data))
    assert sorted(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == sorted(
        mixed
    )
    assert get_validated_sequences(pieces, SequenceCapacity())


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_data, name, stage):
    rows = [
        (n % 7 or None, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["kept", "score", "epoch", "node", "length", "a.b"], F.lit("mine")
        )
    )
    result_df = stage(spark, docs_df, small_data)
    if name == STAGES[-1][0]:
        assert result_df.count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) <= set(
            docs_df.collect()
        )
    assert stage(spark, docs_df.limit(0), small_data).count() == 0
