"""Load query inputs from an upstream job's published output or from the collection's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clipworks import storage
from clipworks.kernels.layers import Weights
from clipworks.kernels.networks import BACKBONE_LAYERS, N_FEATURES
from clipworks.operators.clips import as_clip_table
from clipworks.operators.embedding import OnnxBackbone, StoredBackbone
from clipworks.operators.index import build_clip_entries
from clipworks.operators.joins import join_lookup
from clipworks.operators.labels import Labels
from clipworks.plans.classifiers import published_labels
from clipworks.sinks.versions import OutputFolder, filter_ok
from clipworks.sources.tables import TableCollection
from clipworks.sources.weights import load_weights


def _read_published_table(
    tables: TableCollection, output_dir: str, table_name: str
) -> DataFrame:
    return OutputFolder(tables.spark, output_dir).table(table_name)


def load_clip_table(tables: TableCollection, clips_dir: str | None = None) -> DataFrame:
    """Load all clips published in ``clips_dir``, defaulting to the collection's stored clips."""
    return (
        as_clip_table(_read_published_table(tables, clips_dir, "clips"))
        if clips_dir
        else tables["stored_clips"]
    )


def load_feature_table(
    tables: TableCollection, features_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Return frame features and their dimension from an embedding job's output, defaulting to the collection's."""
    if not features_dir:
        return tables["frame_features"], N_FEATURES
    features_df = _read_published_table(tables, features_dir, "features")
    if "path" in features_df.columns:
        video_id_lookup_df = build_clip_entries(tables["clip_index"]).selectExpr(
            "tensor_path AS path", "video_id"
        )
        features_df = join_lookup(filter_ok(features_df), video_id_lookup_df, "path")
    return (
        features_df,
        OutputFolder(tables.spark, features_dir).latest().report["n_features"],
    )


def load_training_labels(
    tables: TableCollection, folder: str | None = None
) -> Labels | DataFrame:
    """Load the labels published with the clips or features in ``folder``, falling back to the collection's clip index."""
    version = folder and OutputFolder(tables.spark, folder).latest()
    return (version and published_labels(version)) or tables["clip_index"]


def load_dataset(tables: TableCollection, dataset_dir: str) -> tuple[Labels, DataFrame]:
    """Load the labels and clips of a dataset published by ``index_to_dataset`` or ``finalize_splits``."""
    version = OutputFolder(tables.spark, dataset_dir).latest()
    if not (labels := version and published_labels(version)):
        raise FileNotFoundError(
            f"No job has published final manifests in {dataset_dir}."
        )
    return labels, load_clip_table(
        tables, dataset_dir if "clips" in version.schemas else None
    )


def load_saved_weights(
    tables: TableCollection, layers: Iterable[str], model_dir: str | None = None
) -> Weights:
    """Load weights for ``layers`` from a training job's output, defaulting to the collection's model weights."""
    return load_weights(
        (
            _read_published_table(tables, model_dir, "weights")
            if model_dir
            else tables["model_weights"]
        ),
        layers,
    )


def load_class_mapping(tables: TableCollection, model_dir: str) -> DataFrame:
    """Load the mapping between a trained model's output indices and classes."""
    return _read_published_table(tables, model_dir, "class_mapping")


def load_frozen_backbone(
    tables: TableCollection, location: str | None = None
) -> StoredBackbone | OnnxBackbone:
    """Load the backbone from an ONNX file or a Parquet weights table, defaulting to the collection's weights."""
    spark = tables.spark
    if location and location.endswith(".onnx"):
        return OnnxBackbone(storage.qualify_path(spark, location))
    weights_df = (
        spark.read.parquet(location) if location else tables["backbone_weights"]
    )
    return StoredBackbone(spark, load_weights(weights_df, BACKBONE_LAYERS))
