import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from starmart.llm.quality import assess_quality, clean_documents, first_failed_line_rule
from starmart.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    read_table_records,
    split_words,
)
from tests.support import get_physical_plan, to_records

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def metrics_by_id(rows):
    return {row["doc_id"]: tuple(row[name] for name in METRIC_COLUMNS) for row in rows}


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "a,",
        "{a",
        "é",
        "#",
        "|<",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)
    ]
    # The long text has enough trigrams to cause collisions in the short hash.
    texts += [
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        "x\n\n \n \nx\nx ",
        generate_text(rng, 150_000, 300),
    ]
    actual = to_records(
        assess_quality(documents(spark, texts)).drop("text", "clean_text")
    )
    assert metrics_by_id(actual) == dict(enumerate(map(plain_measures, texts)))


def test_line_rules_flag_expected_lines(spark):
    expected = {
        "A plain sentence.": None,
        "She asked: “Is it over?”": None,
        "The figures are in the appendix of the report. [12]": None,
        "これは文です。": None,
        "Prices rose by 5% to $20 & more!": None,
        "": None,
        " \t": None,
        "A heading without an end": "punctuation",
        "Mr. Smith and a very long line that trails off without ever coming to": "punctuation",
        "BUY!! NOW!! CHEAP!! TODAY!!": "punctuation",
        "Free### money$$$ for*** you.": "punctuation",
        "Home | News | Sport | Weather.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "Read more...": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "The court found that "
        + "the wording was unclear and that " * 6
        + "the privacy policy was void.": None,
    }
    assert (
        dict(
            documents(spark, list(expected))
            .select("text", first_failed_line_rule(F.col("text")))
            .collect()
        )
        == expected
    )


def test_rejects_documents_by_removed_content_length_and_repetition(spark):
    body = generate_text(Random(2), 100)
    half_repeated = (
        " ".join([f"w{n}" for n in range(15)] * 2 + [f"v{n}" for n in range(30)]) + "."
    )
    unpunctuated = generate_text(Random(3), 100).replace(".", "")
    texts = [
        body,
        f"Home | News | Sport\n{body}\nWe use cookies.",
        body + "\n" + unpunctuated,
    ]
    texts += [
        generate_text(Random(4), 50),
        generate_text(Random(4), 49),
        half_repeated,
        half_repeated.replace("v0 ", ""),
    ]
    actual = sorted(
        to_records(assess_quality(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    assert [row["kept"] for row in actual] == [
        True,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert [row["clean_text"] for row in actual[:3]] == [body] * 3
    removed_counts = (
        actual[1]["n_navigation_lines"],
        actual[1]["n_boilerplate_lines"],
        actual[2]["n_punctuation_lines"],
    )
    assert removed_counts == (1, 1, 5)


def test_cleaning_preserves_conflicting_columns_and_duplicate_rows(spark):
    body = generate_text(Random(5), 60)
    row = (None, f"{body}\nMenu", 0, "mine", "also mine", None)
    schema = (
        "doc_id long, text string, n_chars int, kept string, row string, step_0 string"
    )
    docs_df = make_df(spark, [row, row, (1, None, None, "", "", "")], schema)
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert (
        cleaned_df.collect() == [(None, body, len(body), "mine", "also mine", None)] * 2
    )
    assert assess_quality(docs_df).select("kept", "step_0").collect() == [
        (True, None),
        (True, None),
        (False, ""),
    ]
    assert clean_documents(docs_df.limit(0)).count() == 0


def test_quality_verdicts_query_matches_labels_without_shuffle(spark, small_data):
    verdicts_df = quality_verdicts(spark, small_data)
    actual = to_records(verdicts_df)
    docs = read_table_records(small_data, "documents")
    assert metrics_by_id(actual) == {
        row["doc_id"]: plain_measures(row["text"]) for row in docs
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(small_data, "labels")
    }
    labeled_rows = [
        row for row in actual if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert all(row["kept"] == labels[row["doc_id"]] for row in labeled_rows)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(verdicts_df))
