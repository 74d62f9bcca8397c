"""Tests for line labelling and base quality rules against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.chain_crf import ChainCrf, chain_loss
from hourbook.llm.line_features import compute_text_metrics
from hourbook.llm.quality_rules import (
    UNTRAINED_MODEL,
    drop_low_quality,
    fit_line_labeller,
    evaluate_documents,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    split_words,
)
from tests.support import make_df, get_physical_plan, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"
BOILERPLATE_LINES = [
    "Home | News | Shop | Cart",
    "LOG IN >> JOIN NOW",
    "*** $5 off *** #deal",
]


def generate_sentence(seed: object, n_words: int = 20) -> str:
    rng = random.Random(str(seed))
    words = ("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))
    return " ".join(words).capitalize() + "."


def counted_plainly(text: str) -> list[int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def path_score(model: ChainCrf, features: np.ndarray, labels: tuple) -> float:
    transition_score = sum(
        model.transitions[prev][curr] for prev, curr in pairwise(labels)
    )
    return transition_score + float(features @ model.weights @ labels)


@settings(max_examples=300)
@given(st.lists(st.text("aaaAé😀#    \n\n\r\x0b", max_size=60), min_size=1, max_size=4))
def test_text_metrics_match_reference_counts(texts):
    totals = compute_text_metrics(pa.array(texts + texts)).totals
    assert np.column_stack(list(totals.values())).tolist() == list(
        map(counted_plainly, texts * 2)
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = [1, 7, 2, 5]
    parameters = rng.normal(size=7)
    chains = [rng.normal(size=(size, 3)) for size in sizes]
    model = ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))
    best_labels, labels, expected_loss = [], [], 0.0
    for chain in chains:
        paths = product([0, 1], repeat=len(chain))
        scores = {path: path_score(model, chain, path) for path in paths}
        true_path = tuple(rng.integers(2, size=len(chain)).tolist())
        best_labels += max(scores, key=scores.get)
        labels += true_path
        expected_loss += (
            math.log(sum(map(math.exp, scores.values()))) - scores[true_path]
        )
    data = (
        np.concatenate(chains),
        np.array(labels),
        np.concatenate(list(map(np.arange, sizes))),
    )
    assert model.decode(data[0], np.repeat(range(4), sizes)).tolist() == best_labels

    loss, gradient = chain_loss(parameters, *data)
    numerical_gradient = [
        (chain_loss(parameters + step, *data)[0] - loss) / 1e-6
        for step in np.eye(7) * 1e-6
    ]
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_line_label_depends_on_adjacent_lines(spark):
    article = [generate_sentence(1), "Further reading", "", generate_sentence(2)]
    menu = [BOILERPLATE_LINES[0], "Further reading", "", *BOILERPLATE_LINES[1:]]
    texts = [
        article,
        menu,
        [*BOILERPLATE_LINES, generate_sentence(3, 80), BOILERPLATE_LINES[0]],
    ]
    report = evaluate_documents(
        make_documents_df(spark, list(enumerate(map("\n".join, texts))))
    )
    assert collect_sorted(report, "doc_id", "kept", "boilerplate_lines") == [
        (0, True, ()),
        (1, False, (0, 1, 3, 4)),
        (2, True, (0, 1, 2, 4)),
    ]


def test_learns_new_boilerplate_pattern_from_document_labels(spark):
    def generate_text(seed, is_good):
        lines = (generate_sentence((seed, n)) for n in range(6))
        return "\n".join(line if is_good else line.title() for line in lines)

    ground_truth = [(n, n % 3 > 0) for n in range(90)]
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, is_good)) for n, is_good in ground_truth] + [(99, None)],
    )
    labels = [(n, int(is_good)) for n, is_good in ground_truth[:60]] + [
        (None, 0),
        (1, None),
        (99, 1),
    ]
    model = fit_line_labeller(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted(evaluate_documents(docs, model), "doc_id", "kept") == [
        *ground_truth,
        (99, False),
    ]
    assert evaluate_documents(docs).filter("kept").count() == len(ground_truth)
    assert (
        fit_line_labeller(
            docs.repartition(3), make_df(spark, LABELS_SCHEMA, labels[::-1])
        )
        == model
    )
    assert (
        fit_line_labeller(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
        == UNTRAINED_MODEL
    )


def test_edge_case_rows_are_evaluated_and_thresholds_are_exact(spark):
    def generate_text_with_repeat(n_words):
        return f"a b c d e {generate_sentence(4, n_words - 10)} a b c d e"

    long_text = "\n".join(generate_sentence(n) for n in range(20_000))
    passing_rows = [
        (1, generate_sentence(1, 10)),
        (1, generate_sentence(1, 10)),
        (None, long_text),
        (2, generate_text_with_repeat(50)),
    ]
    failing_rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, generate_sentence(1, 9)),
        (7, generate_text_with_repeat(49)),
    ]
    docs = make_documents_df(
        spark,
        [
            *passing_rows,
            *failing_rows,
            (8, f"{long_text}\n{long_text[: len(long_text) // 7]}"),
        ],
    )
    filtered_df = drop_low_quality(docs)
    filtered_rows = filtered_df.collect()
    assert Counter(row[:2] for row in filtered_rows) == Counter(passing_rows)
    assert_extra_columns_preserved(filtered_df, docs, filtered_rows)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    null_text_report = evaluate_documents(make_documents_df(spark, [(3, None)]))
    assert collect_sorted(null_text_report) == [
        (3, 0, 0, 0, 0, 0, True, False, 0.0, ())
    ]
