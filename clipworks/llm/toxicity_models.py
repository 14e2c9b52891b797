"""Save and load fitted toxicity models, so later corpora are scored consistently and the model can be inspected."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clipworks import storage
from clipworks.arrow import create_small_dataframe
from clipworks.llm.label_model import NO_PARENT, LabelModel
from clipworks.llm.toxicity import FeatureExtractor, ToxicityModel, LabelingFunction
from clipworks.sinks.versions import OutputFolder, Version

_MODEL_FILE = "model.json"
_LF_REPORT_SCHEMA = "voter string, accuracy double, clean_rate double, toxic_rate double, echoes string, correlation double"


def build_lf_report(spark: SparkSession, model: LabelModel) -> DataFrame:
    """Report each labeling function's firing rate on clean and toxic texts, and its ``accuracy``, P(toxic | fired).

    If an LF depends on another, ``echoes`` names that parent and ``correlation`` is their correlation given the label.
    """
    rows = []
    for lf_idx, ((lf_name, accuracy), parent_idx) in enumerate(
        zip(model.accuracies.items(), model.parents)
    ):
        clean_rate, toxic_rate = model.rates[:, lf_idx]
        rows.append(
            {
                "voter": lf_name,
                "accuracy": accuracy,
                "clean_rate": clean_rate,
                "toxic_rate": toxic_rate,
            }
        )
        if parent_idx != NO_PARENT:
            rows[-1] |= {
                "echoes": model.voters[parent_idx],
                "correlation": model.correlations[lf_idx, parent_idx],
            }
    return create_small_dataframe(spark, rows, _LF_REPORT_SCHEMA)


def save_model(
    spark: SparkSession, model: ToxicityModel, output_dir: str | None = None
) -> Version:
    """Publish the model as plain JSON, along with the output of ``build_lf_report`` as the ``voters`` table."""
    with OutputFolder(spark, output_dir).new_version() as version:
        storage.write_bytes(
            version.path(_MODEL_FILE),
            json.dumps(asdict(model), default=np.ndarray.tolist).encode(),
        )
        version.save("voters", build_lf_report(spark, model.label_model))
        version.report.update(
            toxic_share=model.label_model.prior, n_features=len(model.coefficients)
        )
    return version


def load_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the latest model published in ``folder``. It reproduces the saved model's scores exactly."""
    version = OutputFolder(spark, folder).latest()
    if version is None or "voters" not in version.schemas:
        raise FileNotFoundError(f"No job has published a toxicity model in {folder}.")
    saved = json.loads(storage.read_bytes(version.path(_MODEL_FILE)))
    lf_names, prior = (saved["label_model"].pop(key) for key in ("voters", "prior"))
    label_model = LabelModel(
        tuple(lf_names),
        prior,
        **{key: np.array(x) for key, x in saved["label_model"].items()},
    )
    lfs = tuple(
        LabelingFunction(**lf | {"terms": tuple(lf["terms"])})
        for lf in saved["reader"]["voters"]
    )
    return ToxicityModel(
        label_model,
        FeatureExtractor(lfs),
        np.array(saved["coefficients"]),
        saved["intercept"],
    )
