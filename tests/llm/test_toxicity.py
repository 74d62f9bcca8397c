"""Tests for the clause grammar and toxicity scoring. All abusive text is synthetic test data."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from hourbook.llm.toxicity_grammar import (
    CONSTRUCTION_WEIGHTS,
    SYMBOLS,
    WORDS_BY_SYMBOL,
    ClauseMatcher,
    grammar,
    build_transducers,
    build_symbol_lookup,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_words,
)
from tests.support import make_df, get_physical_plan, collect_sorted

GRAMMAR_PARTS = build_transducers()
COMPOSED_GRAMMAR = grammar()
MATCHER = ClauseMatcher({"blorg*": 0.5, "zonk": 0.8})
LABELS_SCHEMA = "doc_id bigint, toxic int"


def run_transducer(transducer, tagged_symbols):
    state = 0
    for symbol, constructions in tagged_symbols:
        state, output_symbol, new_constructions = transducer.arcs[state][symbol]
        yield output_symbol, constructions + new_constructions


def reference_line_weight(line: str, model: ToxicityModel) -> float:
    """Sum a line's match weights, scanning word by word and applying transducers in sequence."""
    symbol_by_term = dict.fromkeys(model.terms, "insult") | build_symbol_lookup()
    words, terms = re.findall(r"[\w']+|[.,!\"]", line.lower()), []
    while words:
        size = max(
            n for n in (1, 2, 3) if n == 1 or " ".join(words[:n]) in symbol_by_term
        )
        term, words = " ".join(words[:size]), words[size:]
        stems = [
            stem
            for stem in symbol_by_term
            if stem.endswith("*") and term.startswith(stem[:-1])
        ]
        terms.append(
            term if term in symbol_by_term or not stems else max(stems, key=len)
        )
    tagged_symbols = [(symbol_by_term.get(term, "word"), ()) for term in terms]
    for transducer in GRAMMAR_PARTS:
        tagged_symbols = list(run_transducer(transducer, tagged_symbols))
    total, verb = 0.0, None
    for term, (output_symbol, constructions) in zip(terms, tagged_symbols):
        verb = term if output_symbol == "menace" else verb
        if output_symbol in ("insult", "threat"):
            term_weight = model.terms.get(
                verb if symbol_by_term[term] == "target" else term, 1.0
            )
            total += term_weight * math.prod(
                model.constructions[name] for name in constructions
            )
    return total


def reference_score(text: str, model: ToxicityModel) -> float:
    weight = sum(reference_line_weight(line, model) for line in text.split("\n"))
    features = 1, math.log1p(weight), math.log1p(1000 * weight / (len(text) + 200))
    return 1 / (1 + math.exp(-sum(x * y for x, y in zip(features, model.coefficients))))


def fit_model(spark, toxic: list[str], clean: list[str]) -> ToxicityModel:
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs = make_documents_df(spark, list(enumerate(toxic + clean)))
    return fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))


def score_texts(spark, texts: list[str], model: ToxicityModel) -> list[float]:
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted(scored_df, "doc_id", "score")]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(SYMBOLS), max_size=25))
def test_composed_grammar_matches_sequential_transducers(symbols):
    expected = inputs = [(symbol, ()) for symbol in symbols]
    for transducer in GRAMMAR_PARTS:
        expected = list(run_transducer(transducer, expected))
    assert list(run_transducer(COMPOSED_GRAMMAR, inputs)) == expected


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT!", 2),
        ("You’re a total idiot", 2.5),
        ("I am an idiot", 0.5),
        ("You are not an idiot", 0.1),
        ("No, you idiot", 2),
        ("You left. Idiot", 1),
        ("The critic called it stupid", 0.1),
        ("I said you are stupid", 2),
        ('Kim wrote: "Go away. You are scum." You are scum.', 2.2),
        ("I will kill you", 3),
        ("I'm going to hurt your cat", 3),
        ("I will kill the process", 0),
        ("Smoking can hurt you", 0),
        ("I will never hurt you", 0.15),
        ("Drop dead", 3),
        ("She will shoot her first film", 0.3),
        ("If I see you I'll stab you", 3),
        ("No doubt you are an idiot", 2),
        ("A skilled scumbler from Scunthorpe", 0),
        ("not\nidiot", 1),
        ("blorgish zonk zonked", 0.5 + 0.8 * 1.25),
    ],
)
def test_clause_weight_depends_on_construction(text, weight):
    assert sum(clause[3] for clause in MATCHER.clauses(text)) == pytest.approx(weight)


def test_clauses_include_span_and_kind():
    text = "İ😀 fine.\nAll well. You idiot! We will stab them"
    matches = [(text[start:end], kind) for start, end, kind, _ in MATCHER.clauses(text)]
    assert matches == [("You idiot!", "insult"), ("We will stab them", "threat")]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark):
    long_text = "calm words. " * 300_000 + "You are a stupid idiot. I will hurt you."
    clean = [
        (1, None),
        (2, ""),
        (3, "You are not an idiot."),
        (4, "Fine."),
        (4, "Fine."),
    ]
    docs = make_documents_df(
        spark, [*clean, (None, "You are an idiot."), (5, long_text)]
    )
    scored_df = score_toxicity(docs)
    scores = dict(collect_sorted(scored_df, "doc_id", "score"))
    assert 0 < scores[1] == scores[2] == scores[4] < scores[3] < 0.5 < scores[None] < 1
    filtered_df = drop_toxic(docs, ToxicityModel())
    filtered_rows = filtered_df.collect()
    assert Counter(row[:2] for row in filtered_rows) == Counter(clean)
    assert_extra_columns_preserved(filtered_df, docs, filtered_rows)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_fit_learns_new_insults_but_not_neutral_words_from_duplicates(spark):
    rng = random.Random(7)

    def make_text(*extra_words):
        return " ".join([*(f"{rng.randrange(300)}ok" for _ in range(30)), *extra_words])

    def make_insults():
        return [f"blorg{rng.choice('abcdefgh')}{rng.randrange(9)}" for _ in range(4)]

    neutral_words = [f"{letter}ystander" for letter in "abcdefghijkl"]
    toxic = [make_text(*make_insults()) for _ in range(40)] + [
        make_text(*make_insults(), *neutral_words)
    ] * 30
    texts = toxic + [make_text() for _ in range(400)] + [None]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
        (0, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert list(model.terms) == ["blorg*"]

    unseen = [
        make_text("Blorgz", "blorgy", "blorgx"),
        make_text(),
        make_text(*neutral_words),
        "",
    ]
    scores = collect_sorted(
        score_toxicity(make_documents_df(spark, list(enumerate(unseen))), model)
    )
    assert [row[1] >= 0.5 for row in scores] == [True, False, False, False]


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    word_groups = [words.split(", ") for words in WORDS_BY_SYMBOL.values()]
    word_groups += [["the", "Cat", "blorgs", "BLORGIEST", "zonk"]] * 3 + [[*'.,!"\n']]
    texts = [
        " ".join(rng.choice(rng.choice(word_groups)) for _ in range(n % 40))
        for n in range(400)
    ]
    terms = {
        "blorg*": 0.5,
        "blorgi*": 0.2,
        "zonk": 0.8,
        "trash": 0.1,
        "shoot": 0.3,
        "go die": 2.0,
    }
    model = ToxicityModel(
        terms, {name: rng.uniform(0.1, 2) for name in CONSTRUCTION_WEIGHTS}
    )
    assert score_texts(spark, texts, model) == pytest.approx(
        [reference_score(t, model) for t in texts]
    )


def test_fit_reweights_builtin_terms_and_constructions(spark):
    def make_texts(clauses: list[str]) -> list[str]:
        return [
            f"{' '.join(generate_words(f'{n}{c}', 12))}. {c}"
            for c in clauses
            for n in range(25)
        ]

    harmless = [
        "Take out the trash.",
        "What a stupid mistake.",
        "I will shoot your portrait.",
    ]
    abusive = ["You are stupid.", "Kim said you are an idiot.", "I will hurt you."]
    friendly = [
        "Kim said you are an ace.",
        "Kim, you are an ace.",
        "Are we in an inn, Kim?",
    ]
    toxic = make_texts(abusive)
    clean = make_texts(harmless + friendly)
    model = fit_model(spark, toxic, clean)
    unseen = [*harmless, *abusive, "You moron."]
    baseline_model = fit_model(spark, toxic, make_texts(friendly))
    assert min(score_texts(spark, unseen, baseline_model)) >= 0.5
    assert [score >= 0.5 for score in score_texts(spark, unseen, model)] == [
        False
    ] * 3 + [True] * 4
    assert set(model.terms) <= set(build_symbol_lookup()) and model.terms["trash"] < 1
    assert model.constructions["reported"] > CONSTRUCTION_WEIGHTS["reported"]
    assert model.constructions["negated"] == CONSTRUCTION_WEIGHTS["negated"]

    def reference_loss(terms: dict[str, float]) -> float:
        candidate_model = replace(model, terms=terms)
        likelihoods = [reference_score(text, candidate_model) for text in toxic]
        likelihoods += [1 - reference_score(text, candidate_model) for text in clean]
        return sum(math.log(w) ** 2 for w in terms.values()) - sum(
            map(math.log, likelihoods)
        )

    perturbed_terms = [
        {**model.terms, t: w * factor}
        for t, w in model.terms.items()
        for factor in (0.9, 1.1)
    ]
    assert reference_loss(model.terms) < min(map(reference_loss, perturbed_terms))


def test_fit_learns_weak_insult_among_strong_ones_and_counts_near_duplicates_once(
    spark,
):
    strong_insults = [f"{letter}rzl" for letter in "abcdefgh"]
    toxic = [
        generate_words(n, 30) + strong_insults + ["meek"] * (n % 3 == 0)
        for n in range(60)
    ]
    toxic += [
        replace_random_words(generate_words("copied", 200), n, 2) + strong_insults
        for n in range(100)
    ]
    clean = [generate_words(-n, 200) for n in range(1, 300)]
    model = fit_model(
        spark, *([" ".join(words) for words in texts] for texts in (toxic, clean))
    )
    assert set(model.terms) == {*strong_insults, "meek"}


def test_fit_without_labels_returns_default_model(spark):
    empty_df = make_documents_df(spark, [])
    assert fit_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, [])) == ToxicityModel()
    assert score_toxicity(empty_df).isEmpty()
