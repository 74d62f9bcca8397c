"""Tests for packing document content into sequences."""

from collections import Counter

import pytest

from hourbook.llm.sequences import assemble_batches, pack_texts
from hourbook.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    reassemble_documents,
    split_words,
)

SETTINGS = {"max_length": 20, "buckets": 3, "token_budget": 50}
TOKENIZERS = ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXTS = [None, "", " \n", " é\u00a0😀\v", "\t" + "a  b\n" * 20]
TEXTS += [" ".join(generate_words(n, n)) for n in range(45)]
ROWS = [*enumerate(TEXTS), *[(4, TEXTS[4])] * 3, (None, "no id")]


def test_sequences_reassemble_into_original_documents(spark):
    packed = pack_texts(make_documents_df(spark, ROWS), **SETTINGS)
    sequences = packed.collect()
    assert reassemble_documents(sequences) == Counter(ROWS)
    assert all(len(split_words(row.content)) == row.n_tokens <= 20 for row in sequences)
    batches = {row.batch_id: row.contents for row in assemble_batches(packed).collect()}
    non_empty = [row for row in sequences if row.n_tokens]
    assert all(batches[row.batch_id][row.slot] == row.content for row in non_empty)
    assert sum(map(len, batches.values())) == len(non_empty)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_tokenized_sequences_match_full_text_token_ids(spark, name):
    tokenizer = TokenizerFile.read(name)
    encode_ids = tokenizer.id_encoder()
    encode_spans = tokenizer.encoder()
    sequences = pack_texts(
        make_documents_df(spark, ROWS), tokenizer, **SETTINGS
    ).collect()
    assert reassemble_documents(sequences) == Counter(
        (n, tuple(encode_ids(text or ""))) for n, text in ROWS
    )
    assert all(len(row.content) == row.n_tokens <= 20 for row in sequences)
    assert all(
        len(encode_ids(text)) == len(encode_spans(text)[0]) for text in TEXTS[1:]
    )


def test_preserves_content_for_long_texts_and_duplicate_ids(spark):
    long_text = "word " * 150_000
    docs = make_documents_df(spark, [(1, "one two"), (1, "three four"), (2, long_text)])
    sequences = pack_texts(docs, max_length=65_536).collect()
    assert sorted(row.content for row in sequences if row.doc_id == 1) == [
        "one two",
        "three four",
    ]
    assert reassemble_documents(row for row in sequences if row.doc_id == 2) == {
        (2, long_text): 1
    }
    assert pack_texts(docs.limit(0)).isEmpty()
