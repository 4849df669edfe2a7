from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from starmart.llm.encoders import CachedEncoder, TokenizerFile
from starmart.llm.key_index import KeyIndex, encode_keys
from starmart.llm.queries import COUNTING_TOKENIZER, token_counts
from starmart.llm.token_counts import FrequentTokenLengths, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    read_table_records,
)
from tests.support import bag, get_physical_plan

TOKENIZERS = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")


def encode_with_library(tokenizer_file, texts):
    texts = [text or "" for text in texts]
    if tokenizer_file.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_file.content
        ).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def encode_with_cache(encoder, texts):
    ids, offsets = encoder.encode_texts(pa.array([text or "" for text in texts]))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(name):
    rng = Random(1)
    fragments = [
        *"    \n\n\r\t\v\x00\x1c\x85\xa0\u2003\u200b\u3000▁\u0301.;'sS1éΣİ語😀"
    ]
    fragments += ["the", "'ll", "<s>", "<|endoftext|>", " " * 17]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)
    ]
    tokenizer_file = TokenizerFile.read(name)
    encoder = CachedEncoder(tokenizer_file, capacity=500)
    assert encoder.encoder.separators == [" ", "\n"]
    actual = [
        ids
        for start in range(0, len(texts), 50)
        for ids in encode_with_cache(encoder, texts[start : start + 50])
    ]
    assert (
        actual
        == encode_with_cache(encoder, texts)
        == encode_with_library(tokenizer_file, texts)
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}, [("a", " "), ("a ", "b")]
    )
    encoder = CachedEncoder(
        TokenizerFile(".json", tokenizers.Tokenizer(model).to_str().encode())
    )
    assert encode_with_cache(encoder, ["a b b"]) == [[4, 1, 2]]


def test_key_index_distinguishes_all_keys():
    values = [
        b"",
        b"\0",
        b"\0\0",
        *(b"x" * n for n in range(1, 60)),
        *(b"%d" % n for n in range(2000)),
    ]
    keys = encode_keys(pa.array(values))
    index = KeyIndex(1024)
    index.add(keys[:1000])
    index.add(keys[1000:1024])
    assert index.find(keys).tolist() == [*range(1024), *[-1] * (len(values) - 1024)]


def test_token_counts_are_exact_across_cache_tiers(spark):
    tokenizer_file = TokenizerFile.read(COUNTING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(2), 450_000),
        *["the end of the line"] * 20,
    ]
    docs_df = make_df(
        spark,
        [(None, text, "mine") for text in texts],
        "doc_id long, text string, n_tokens string",
    )
    expected = sorted(
        (len((text or "").encode()), len(ids))
        for text, ids in zip(texts, encode_with_library(tokenizer_file, texts))
    )
    small_lookup = FrequentTokenLengths.of(docs_df.repartition(9), tokenizer_file, 100)
    empty_lookup = FrequentTokenLengths.of(documents(spark, []), tokenizer_file)
    assert (small_lookup.index.size, empty_lookup.index.size) == (100, 0)
    for lookup in (small_lookup, empty_lookup):
        assert (
            sorted(
                count_tokens(docs_df, lookup).select("n_bytes", "n_tokens").collect()
            )
            == expected
        )
    assert "Exchange" not in get_physical_plan(count_tokens(docs_df, small_lookup))
    assert count_tokens(documents(spark, []), small_lookup).count() == 0


def test_token_counts_query_matches_reference(spark, small_data):
    docs = read_table_records(small_data, "documents")
    counts = map(
        len,
        encode_with_library(
            TokenizerFile.read(COUNTING_TOKENIZER), [row["text"] for row in docs]
        ),
    )
    expected = {
        (row["doc_id"], len(row["text"].encode()), n, n > 4096): 1
        for row, n in zip(docs, counts)
    }
    assert bag(token_counts(spark, small_data)) == expected
