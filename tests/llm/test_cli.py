"""Tests for the corpus CLI."""

import json

import pytest

from hazemill.llm.cli import OPERATORS, WRITERS, main
from hazemill.llm.queries import main_text
from hazemill.llm.saved_models import load_toxicity
from hazemill.llm.tables import read_corpus
from hazemill.llm.toxicity import fit_toxicity, score_toxicity
from tests.support import assert_same_rows, get_data_dir


@pytest.fixture
def corpus(spark):
    return f"--documents={get_data_dir('sf0.001')}/documents.parquet"


@pytest.mark.parametrize("command", OPERATORS | WRITERS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert (
        "--output" if command in OPERATORS else "--target"
    ) in capsys.readouterr().out


def test_passes_options_to_operator_and_writes_output(spark, corpus, tmp_path, capsys):
    main(["pack", corpus, "--capacity=300", f"--output={tmp_path}/pieces.parquet"])
    pieces = spark.read.parquet(f"{tmp_path}/pieces.parquet")
    assert pieces.selectExpr("max(offset + length)").first()[0] == 300
    assert json.loads(capsys.readouterr().out) == {"rows_written": pieces.count()}


def test_invalid_argument_exits_with_error_message(corpus, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["write-shards", corpus, "--shards=0", f"--target={tmp_path}"])
    assert "shards must be a whole number" in capsys.readouterr().err


def test_saved_toxicity_model_scores_another_corpus(
    spark, sample_dir, corpus, tmp_path
):
    table_names = ("documents", "labels")
    input_args = [f"--{name}={sample_dir}/{name}.parquet" for name in table_names]
    main(["fit-toxicity", *input_args, f"--target={tmp_path}/model"])
    main(
        [
            "toxicity",
            corpus,
            f"--model={tmp_path}/model",
            f"--output={tmp_path}/scores.parquet",
        ]
    )
    model = fit_toxicity(
        *[read_corpus(spark, sample_dir, name) for name in table_names]
    )
    assert model.terms and load_toxicity(spark, f"{tmp_path}/model") == model
    expected = score_toxicity(
        read_corpus(spark, get_data_dir("sf0.001"), "documents"), model
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores.parquet"), expected)


def test_saved_main_text_model_matches_newly_fitted_model(spark, tmp_path):
    pages_arg = f"--pages={get_data_dir('sf0.001')}/pages.parquet"
    main(["fit-main-text", pages_arg, f"--target={tmp_path}/model"])
    main(
        [
            "main-text",
            pages_arg,
            f"--model={tmp_path}/model",
            f"--output={tmp_path}/texts.parquet",
        ]
    )
    expected = main_text(spark, get_data_dir("sf0.001"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/texts.parquet"), expected)


def test_rejects_directory_without_model(corpus, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "toxicity",
                corpus,
                f"--model={tmp_path}",
                f"--output={tmp_path}/scores.parquet",
            ]
        )
    assert "fit the model first" in capsys.readouterr().err
