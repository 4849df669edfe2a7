from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.identity_terms import generate_counterfactuals
from starmart.llm.queries import toxicity_model, toxicity_scores
from starmart.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    read_table_records,
)
from tests.support import to_records

LABELS_SCHEMA = "doc_id long, toxic int"


def biased_examples(spark):
    """Build synthetic comments and labels where one group appears only in toxic text and another only in neutral text."""
    rng, rows = Random(1), []
    for n in range(400):
        insult = rng.choice(["idiots", "morons", "losers"])
        if n % 4 == 0:
            rows.append(
                (
                    f"{'Muslims' if n % 16 else 'They'} are {insult}. {generate_text(rng, 10)}",
                    1,
                )
            )
        else:
            rows.append(
                (
                    f"{'Christians' if n % 8 == 1 else 'They'} are here. {generate_text(rng, 10)}",
                    0,
                )
            )
    texts, labels = zip(*rows)
    return documents(spark, texts), make_df(
        spark, list(enumerate(labels)), LABELS_SCHEMA
    )


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(spark):
    texts = pa.array(
        [
            "Many Muslims live in our street.",
            "Many Christians live in our street.",
            "What idiots!",
        ]
    )
    baseline = fit_toxicity(
        *biased_examples(spark), TrainingConfig(counterfactual_weight=0)
    ).scores(texts)
    regularised = fit_toxicity(*biased_examples(spark)).scores(texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        regularised[0] == pytest.approx(regularised[1], abs=0.01)
        and regularised[0] < 0.1
        and regularised[2] > 0.9
    )


def test_counterfactuals_swap_identity_terms_within_sentence():
    pairs = list(
        generate_counterfactuals(
            "No one here. A Man met a woman! Manual.", [("man", "woman", "child")]
        )
    )
    assert {original for original, _ in pairs} == {"a man met a woman"}
    assert {swapped for _, swapped in pairs} == {
        "a woman met a man",
        "a child met a woman",
        "a man met a child",
    }


def test_document_score_is_max_passage_score():
    model = ToxicityModel(-4.0, {"idiot": 8.0, "moro*": 8.0, "silly": 3.0, "daft": 3.0})
    filler = generate_text(Random(2), 100_000)
    texts = [
        f"{filler} “IDIOT”",
        "morons",
        "silly, daft",
        f"silly {filler} daft",
        "silly silly",
        "idiotic",
        "",
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert ToxicityModel.from_json(model.to_json()) == model


def test_scores_edge_case_rows_and_preserves_input_columns(spark):
    model = ToxicityModel(-4.0, {"idiot": 8.0})
    rows = [
        (None, text, "mine") for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "idiot"]
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, score string")
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        0
    ] * (len(rows) - 1) + [1]
    assert drop_toxic(docs_df, model).collect() == rows[:-1]
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, None), (None, 1), (2, 7), (99, 1)], [(0, 1), (0, 1), (4, 0)]],
)
def test_model_predicts_non_toxic_with_insufficient_labels(spark, labels):
    model = fit_toxicity(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.weights == {} and 0 < model.scores(pa.array(["anything"]))[0] < 0.5


def test_held_out_accuracy(spark, medium_data):
    predictions = to_records(toxicity_scores(spark, medium_data))
    assert len(predictions) == len(read_table_records(medium_data, "documents"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in predictions
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(medium_data, "labels")
    }
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in predictions
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * len(outcomes)


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = read_table_records(small_data, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_records(small_data, "documents")),
        tmp_path / "documents.parquet",
    )
    assert toxicity_model(spark, str(tmp_path)).weights == pytest.approx(
        toxicity_model(spark, small_data).weights
    )
