import re
from random import Random

import pytest

from starmart.llm.containment import containment_join
from starmart.llm.licenses import scan_licenses, build_templates
from starmart.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    lowercase_ascii,
    generate_text,
    read_table_records,
)
from tests.support import bag, to_records

LICENSE_NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
NAME_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def plain_names(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (i, label)
        for i in range(len(words))
        for label, x in LICENSE_NAMES.items()
        if words[i : i + len(x)] == x
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
    )


def names_by_id(rows):
    return {row["doc_id"]: tuple(row[name] for name in NAME_COLUMNS) for row in rows}


def test_detects_license_names_in_consecutive_words(spark):
    rng = Random(1)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "general public",
        "é",
        "mİt",
        "1",
    ]
    separators = [" ", " ", "-", ".\n", "\n\n", "_", "", "\x00", "\u00a0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 30))
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 100_000) + " MIT license"]
    actual = to_records(scan_licenses(documents(spark, texts)).documents)
    assert names_by_id(actual) == dict(enumerate(map(plain_names, texts)))
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual
    )


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = Random(percent)
    vocab = [f"t{n}" for n in range(25)]

    def sample_tokens(size_limit):
        return set(
            rng.choices(
                vocab, [1 / rank for rank in range(1, 26)], k=rng.randrange(size_limit)
            )
        )

    token_sets = [sample_tokens(40) for _ in range(300)]
    templates = [sample_tokens(20) for _ in range(30)] + [{"unseen"}, set()]
    df = make_df(
        spark,
        [(n, [*tokens, "other"]) for n, tokens in enumerate(token_sets)],
        "id int, tokens array<string>",
    )
    expected = {
        (n, template_id, round(len(tokens & template) / len(template), 9)): 1
        for n, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if template and 100 * len(tokens & template) >= percent * len(template)
    }
    assert (
        bag(
            containment_join(df, ["id"], templates, percent / 100),
            "id",
            "template",
            "containment",
        )
        == expected
    )


def test_labels_notices_with_best_matching_license(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC-SA.\nAll rights reserved.": "all-rights-reserved,cc-by-nc-sa",
        "Redistribution and use in source and binary forms, with or\nwithout changes, are permitted provided that\n"
        "the following conditions are met:": "bsd",
        "All of them came.\nThey knew their rights.\nA table was reserved.": "",
        "See the MIT license.": "mit",
        None: "",
    }
    rows = [(7, text, "mine") for text in expected for _ in range(2)]
    scan = scan_licenses(
        make_df(spark, rows, "doc_id long, text string, labels string")
    )
    actual = to_records(scan.documents)
    assert sorted(row["labels"] for row in actual) == sorted([*expected.values()] * 2)
    scores = {row["labels"]: row["score"] for row in actual}
    assert scores["cc-by"] == 1 and 0.85 <= scores["bsd"] < 1 and scores[""] == 0
    assert bag(scan.matches.filter("block = 1"), "label") == {
        ("all-rights-reserved",): 2
    }


def test_detects_full_license_from_single_paragraph(spark):
    rng = Random(2)
    paragraphs = [generate_text(rng, 20) for _ in range(3)]
    templates = build_templates("made-up", "\n\n".join(["Terms", *paragraphs]))
    texts = [
        f"{generate_text(rng, 60)}\n{paragraphs[1].partition(' ')[2]}",
        "Terms",
        generate_text(rng, 60),
    ]
    scan = scan_licenses(documents(spark, texts), templates)
    assert [template.text for template in templates] == paragraphs
    assert bag(scan.matches) == {(0, 3, 1, "made-up", 0.95): 1}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).documents.count() == 0


def test_license_labels_query_matches_reference(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(small_data, "documents")
    }
    actual = to_records(license_labels(spark, small_data))
    assert names_by_id(actual) == {
        doc_id: plain_names(text) for doc_id, text in texts.items()
    }
    assert all(
        ("cc-by-nc" in row["labels"]) == ("CC BY-NC" in texts[row["doc_id"]])
        for row in actual
    )
