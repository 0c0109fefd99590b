"""Save and load trained classifiers, so that new corpora can be scored without labels or retraining.

A model is stored as a Parquet table with one row per parameter array, serialised in NumPy's ``.npy`` format.
Pickle is disabled, so loading a model cannot execute code.
"""

import io
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from cohortlens.llm.quality import QualityModel
from cohortlens.llm.toxicity import ToxicityModel
from cohortlens.runtime import create_local_dataframe
from cohortlens.sources.files import require_path

_MODEL_SCHEMA = "parameter string, content binary"


def save_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write ``model`` to a new directory at ``path``."""
    rows = []
    for field in fields(model):
        buffer = io.BytesIO()
        np.save(buffer, getattr(model, field.name), allow_pickle=False)
        rows.append((field.name, buffer.getvalue()))
    create_local_dataframe(spark, _MODEL_SCHEMA, rows).write.parquet(path)


def load_model[Model: (QualityModel, ToxicityModel)](
    spark: SparkSession, model_cls: type[Model], path: str
) -> Model:
    """Load a ``model_cls`` instance written by ``save_model``. Its scores are identical to the original's."""
    params_df = spark.read.schema(_MODEL_SCHEMA).parquet(
        require_path(spark, path, "saved model")
    )
    field_names = sorted(field.name for field in fields(model_cls))
    rows = params_df.take(len(field_names) + 1)
    if sorted(row.parameter or "" for row in rows) != field_names:
        raise ValueError(f"{path} holds no {model_cls.__name__}")
    arrays = {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }
    return model_cls(
        **{
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
    )
