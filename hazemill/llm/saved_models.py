"""Save and load fitted models as JSON files so they can be reused on later crawls."""

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from hazemill.llm.html_blocks import NUM_FEATURES
from hazemill.llm.lstm import BiLstm
from hazemill.llm.toxicity import ToxicityModel
from hazemill.sources.files import Folder

_TOXICITY_FILE = "toxicity.json"
_LABELLER_FILE = "block_labeller.json"


def save_toxicity(spark: SparkSession, model: ToxicityModel, model_dir: str) -> None:
    """Save the model's terms and weights as JSON that a moderator can review and edit."""
    Folder(spark, model_dir).write_json(_TOXICITY_FILE, asdict(model))


def load_toxicity(spark: SparkSession, model_dir: str) -> ToxicityModel:
    saved = _read(spark, model_dir, _TOXICITY_FILE)
    if saved["weights"].keys() != ToxicityModel().weights.keys():
        raise ValueError(
            f"the model in {model_dir} weighs other patterns than the grammar has"
        )
    return ToxicityModel(tuple(saved["terms"]), saved["weights"])


def save_labeller(spark: SparkSession, labeller: BiLstm, model_dir: str) -> None:
    weights = {name: values.tolist() for name, values in labeller.weights.items()}
    Folder(spark, model_dir).write_json(_LABELLER_FILE, weights)


def load_labeller(spark: SparkSession, model_dir: str) -> BiLstm:
    saved = _read(spark, model_dir, _LABELLER_FILE)
    if len(saved["dense"]) != NUM_FEATURES:
        raise ValueError(
            f"the labeller in {model_dir} reads other features than blocks have"
        )
    return BiLstm.from_weights(
        {name: np.array(saved[name], np.float32) for name in saved}
    )


def _read(spark: SparkSession, model_dir: str, filename: str) -> Any:
    saved = Folder(spark, model_dir).read_json(filename)
    if saved is None:
        raise ValueError(
            f"{model_dir} holds no complete {filename}; fit the model first"
        )
    return saved
