"""Loaders for saved forecasters: models trained by this package and pretrained ONNX models."""

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from timepoint.forecasting import pooled
from timepoint.forecasting.forecaster import BatchForecaster, Forecaster, PredictFn
from timepoint.sources.folders import Folder


def load_onnx_forecaster(spark: SparkSession, path: str) -> BatchForecaster:
    """Load an ONNX model as a forecaster. Requires ``onnxruntime`` on the executors.

    The model must take a single float32 input of contexts with shape (series, time), left-padded with
    NaN. Its first output must hold the 0.1, 0.5 and 0.9 quantiles with shape (series, step, level).
    Each executor fetches the file once.
    """
    spark.sparkContext.addFile(path)
    file_name = path.rpartition("/")[2]

    def load_predict_fn() -> PredictFn:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(file_name), options, onnxruntime.get_available_providers()
        )
        (model_input,) = session.get_inputs()
        context_length = model_input.shape[1]

        def predict(
            contexts: np.ndarray, horizon: int
        ) -> tuple[np.ndarray, np.ndarray]:
            if isinstance(context_length, int):
                contexts = np.pad(
                    contexts, ((0, 0), (context_length, 0)), constant_values=np.nan
                )[:, -context_length:]
            quantiles = session.run(
                None, {model_input.name: contexts.astype(np.float32)}
            )[0][:, :horizon]
            return quantiles, quantiles.mean(axis=2)

        return predict

    return BatchForecaster(load_predict_fn)


def load_forecaster(
    spark: SparkSession, model: Forecaster | str | None
) -> Forecaster | None:
    """Load the saved forecaster if ``model`` is a path; otherwise return ``model`` unchanged."""
    if not isinstance(model, str):
        return model
    if model.endswith(".onnx"):
        return load_onnx_forecaster(spark, model)
    if Folder(spark, model).holds(pooled.MODEL_FILE):
        return pooled.PooledForecaster.load(spark, model)
    raise FileNotFoundError(f"No saved forecaster in {model}")
