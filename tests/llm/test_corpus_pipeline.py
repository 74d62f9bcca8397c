"""End-to-end tests for the five-stage corpus pipeline. The toxic document is synthetic."""

from collections import Counter

import corpus_pipeline
from hourbook.llm.tokenizer_files import TokenizerFile
from hourbook.sources.storage import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    generate_words,
    reassemble_documents,
    with_colliding_columns,
    split_words,
)
from tests.support import make_df, collect_sorted, stored
from tests.test_task_failures import fail_first_task_attempt

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TOKENIZER = "byte_bpe_50k.tiktoken"
BOILERPLATE_FOOTER = "This notice stands at the end of every document."


def write_tables(spark, folder, texts):
    rows = [
        (n, text, "en", f"s{n % 2}" if n else None, len(text or ""))
        for n, text in texts
    ]
    with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    bodies = {n: " ".join(generate_words(n, 150)) for n in range(10)}
    bodies[10] = " ".join(replace_random_words(generate_words(3, 150), 1, 1))
    texts = [(n, f"{body}\n{BOILERPLATE_FOOTER}") for n, body in bodies.items()]
    toxic_text = f"You are a stupid idiot. I will hurt you.\n{BOILERPLATE_FOOTER}"
    long_text = " ".join(generate_words("long", 9000))
    edge_cases = [
        texts[1],
        (11, toxic_text),
        (12, None),
        (13, ""),
        (None, long_text),
        (-1, f"{BOILERPLATE_FOOTER}\n "),
    ]
    write_tables(spark, tmp_path, texts + edge_cases)

    input_df = docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = docs_df.collect()
        if name != "packing":
            assert_extra_columns_preserved(docs_df, input_df, stage_outputs[name])
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert id_counts["toxicity"] == Counter([*range(-1, 11), 1, 12, 13, None])
    assert id_counts["line_dedup"] == Counter([*range(11), 1, 12, 13, None])
    assert [
        row.doc_id
        for row in stage_outputs["line_dedup"]
        if BOILERPLATE_FOOTER in (row.text or "")
    ] == [10]
    assert all(
        row.n_chars == len(row.text or "") for row in stage_outputs["line_dedup"]
    )
    assert id_counts["near_dedup"] == Counter([*range(10), 12, 13, None])
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) == 2
    )
    n_words = sum(len(split_words(row.text)) for row in stage_outputs["mixing"])
    assert sum(row.n_tokens for row in stage_outputs["packing"]) == n_words
    assert reassemble_documents(stage_outputs["packing"]) == Counter(
        row[:2] for row in stage_outputs["mixing"]
    )

    # A full run releases the materialized mixed corpus before its result is read.
    batches = corpus_pipeline.run(spark, str(tmp_path), TOKENIZER).collect()
    encode = TokenizerFile.read(TOKENIZER).id_encoder()
    expected = Counter(
        (row.doc_id, tuple(encode(row.text or ""))) for row in stage_outputs["mixing"]
    )
    assert reassemble_documents(batches) == expected


def test_batches_are_deterministic_across_task_retries_and_repartitioning(spark, small):
    docs_df = stored(spark, small, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(
            spark, fail_first_task_attempt(materialize(docs_df.repartition(3))), small
        )
    assert collect_sorted(docs_df) == collect_sorted(corpus_pipeline.run(spark, small))


def test_empty_input_produces_no_batches(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
