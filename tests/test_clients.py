"""Tests for client jobs. All survey answers are synthetic test data."""

from collections import Counter

from hourbook import jobs
from hourbook.plans.clients.accounts import LOCATIONS
from hourbook.plans.clients.answer_writing import TONES
from tests.support import read_json_lines, tables


def test_each_survey_becomes_one_document_with_ordered_answers(
    spark, awkward, tmp_path
):
    jobs.feedback_documents(spark, awkward, tmp_path)
    surveys = {
        row[:2]: row
        for row in jobs.feedback_documents(spark, awkward, tmp_path).collect()
    }
    documents = read_json_lines(tmp_path / "feedback_documents")
    assert len(documents) == len(surveys)
    for document in documents:
        survey = surveys[document["project_id"], document["response_id"]]
        responses = document["responses"]
        question_types = [
            (response["question_id"], response["response_type"])
            for response in responses
        ]
        assert question_types == [
            ("Q1", "scale"),
            ("Q2", "scale"),
            ("Q3", "text"),
            ("Q4", "text"),
        ]
        assert responses[0]["response_value"] == (
            survey.outcome_score and str(survey.outcome_score)
        )
        assert responses[2]["response_value"] == survey.liked_best


def test_client_directory_distributes_all_clients_by_regional_share(spark):
    projects = [(n, n % 358, 1, "ölfeld audit" if n % 2 else None) for n in range(700)]
    clients = jobs.client_directory(spark, tables(spark, project=projects)).collect()
    assert sorted(client.client_id for client in clients) == list(range(358))
    assert Counter(client.unit_code for client in clients) == {
        1: 214 + 3,
        2: 35,
        3: 71,
        4: 35,
    }
    assert all((c.state, c.city) in LOCATIONS[c.unit_code] for c in clients)
    assert {client.client_name.split()[0] for client in clients} == {"Ölfeld", "Client"}


def make_survey_source(spark):
    answers_by_project = {
        1: ["5", "4", "All of it was superb.", "Nothing at all."],
        2: ["1", "n/a", "None of it was usable.", "Start over."],
    }
    answers = [
        (4 * project_id + n, project_id, "10001", f"Q{n}", value, "2024-01-01")
        for project_id, values in answers_by_project.items()
        for n, value in enumerate(values, start=1)
    ]
    projects = [
        {"project_id": n, "project_status": "Completed" if n else None}
        for n in range(4)
    ]
    return tables(spark, project=projects, survey_answer=answers)


def test_builtin_model_generates_text_from_answers_with_same_score(spark):
    source = make_survey_source(spark)
    positive, negative, unanswered = generated = sorted(
        jobs.feedback_text_generation(spark, source).collect()
    )
    assert (positive.outcome_score, positive.communication_score) == (5, 4)
    assert positive.liked_best == f"{TONES[positive.tone]} All of it was superb."
    assert negative.to_improve.startswith(f"{TONES[negative.tone]} Start over. ")
    assert (
        unanswered.outcome_score in range(1, 6)
        and unanswered.liked_best
        and unanswered.to_improve
    )
    assert sorted(jobs.feedback_text_generation(spark, source).collect()) == generated


def test_generated_answer_uses_both_scores_and_does_not_truncate_sentences(spark):
    def generate_feedback(answers_by_project):
        answers = [
            (4 * project_id + n, project_id, "10001", f"Q{n}", value, "2024-01-01")
            for project_id, values in answers_by_project.items()
            for n, value in enumerate(values, start=1)
        ]
        projects = [{"project_id": 1, "project_status": "Completed"}]
        source = tables(spark, project=projects, survey_answer=answers)
        row = jobs.feedback_text_generation(spark, source).first()
        return [text.removeprefix(f"{TONES[row.tone]} ") for text in row[-2:]]

    long_sentence = " ".join(f"word{n}" for n in range(300)) + "."
    liked_best, to_improve = generate_feedback(
        {1: "51", 2: ["5", "3", long_sentence], 3: ["2", "1", "Nobody called."]}
    )
    assert liked_best == f"{long_sentence} Nobody called."
    assert (
        "outcome was excellent" in to_improve and "communication was poor" in to_improve
    )


def test_text_generation_accepts_custom_model(spark):
    def load_echo_model():
        return lambda batch: [f'"\\{prompt}"' for prompt in batch.prompt]

    generated_df = jobs.feedback_text_generation(
        spark, make_survey_source(spark), load_model=load_echo_model
    )
    positive = min(generated_df.collect())
    assert positive.to_improve.startswith("You speak for a company")
    assert "outcome 5 of 5 and the communication 4 of 5" in positive.liked_best
    assert f"Tone: {positive.tone}." in positive.liked_best
