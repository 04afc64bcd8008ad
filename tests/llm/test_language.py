import pytest

from hubscape.llm.language import LanguageModel, identify_language, train_language_model
from hubscape.sources.outputs import Output
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    clashing_columns_preserved,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import records

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"

# Synthetic languages: two with different Latin letter frequencies, and one written in two scripts.
LANGUAGE_ALPHABETS = [
    ("north", "aaeeiikkllmnst"),
    ("south", "aaeeoourrdmnst"),
    ("east", "абвгдежз"),
    ("east", "αβγδεζηθ"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            random_text(n, 20 + n % 60, LANGUAGE_ALPHABETS[n % 4][1]),
            LANGUAGE_ALPHABETS[n % 4][0],
        )
        for n in range(240)
    ]
    rows += [
        (None, None, "void"),
        (1, "123 !?", "void"),
        (2, "no label", None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA), "draw"),
        max_examples=40,
    )


def test_identifies_language_of_unseen_text_in_either_script(spark, model):
    rows = [
        (n, random_text(n, 60, LANGUAGE_ALPHABETS[n % 4][1]).upper(), "misleading")
        for n in range(1000, 1200)
    ]
    actual = records(identify_language(make_df(spark, rows, LABELLED_SCHEMA), model))
    assert all(
        row["language"] == LANGUAGE_ALPHABETS[row["doc_id"] % 4][0]
        and 0.4 < row["score"] <= 1
        for row in actual
    )
    assert (
        set(model.languages) == {"north", "south", "east"}
        and model.languages.count("east") > 1
    )


def test_unknown_language_is_rejected(spark, model):
    (row,) = records(
        identify_language(
            make_df(spark, [(1, random_text(0, 80, "aqwxyzbpfg"))]), model
        )
    )
    assert row["language"] == "und" and row["nearest_language"] in model.languages


def test_saved_model_gives_same_predictions(spark, model, tmp_path):
    model.save(Output(spark, str(tmp_path)))
    loaded = LanguageModel.load(Output(spark, str(tmp_path)))
    docs_df = make_df(
        spark,
        [
            (n, random_text(n, 1 + n, LANGUAGE_ALPHABETS[n % 4][1] + "qxz"))
            for n in range(40)
        ],
    )
    assert records(identify_language(docs_df, loaded)) == records(
        identify_language(docs_df, model)
    )
    assert loaded.least_scores == model.least_scores


def test_handles_edge_case_rows(spark, model):
    mostly_south = f"{random_text(0, 300, LANGUAGE_ALPHABETS[0][1])} {random_text(0, 200_000, LANGUAGE_ALPHABETS[1][1])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ́ 😀"),
        (None, mostly_south),
        (5, "αβ"),
        (5, "αβ"),
    ]
    actual = records(
        identify_language(with_clashing_columns(make_df(spark, rows), "score"), model)
    )
    expected = [
        (0, "south"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (5, "east"),
        (5, "east"),
    ]
    assert (
        sorted((row["doc_id"] or 0, row["nearest_language"]) for row in actual)
        == expected
    )
    assert all(
        (row["score"] == 0) == (row["nearest_language"] == "und") for row in actual
    ) and clashing_columns_preserved(actual)


def test_model_without_training_data_predicts_undetermined(spark, tmp_path):
    untrained = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert [
        row["language"]
        for row in records(identify_language(make_df(spark, [(1, "text")]), untrained))
    ] == ["und"]
    assert records(identify_language(make_df(spark, []), untrained)) == []
    untrained.save(Output(spark, str(tmp_path)))
    assert LanguageModel.load(Output(spark, str(tmp_path))).classify(b"text") == (
        "und",
        0,
        True,
    )
