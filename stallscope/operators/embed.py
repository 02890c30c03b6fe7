"""Clip embeddings from a frozen network the user supplies, applied in Arrow batches.

``embed_clips`` wraps the network with MLlib's ``predict_batch_udf``: each Python
worker builds the network once, then receives batches of flattened model inputs as
NumPy arrays and returns one vector per clip.  Nothing leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PredictFn = Callable[[np.ndarray], np.ndarray]


def block_motion_network(shape: Sequence[int], blocks: int = 7, dim: int = 32, seed: int = 7) -> Callable[[], PredictFn]:
    """A small frozen network for ``[T, H, W, C]`` inputs, as a ``make_predict_fn``.

    Per clip: average each frame over a ``blocks x blocks`` grid, take the temporal mean
    and the mean absolute frame-to-frame change of every block (moving vessels change,
    stalled ones do not), then a fixed seeded projection to ``dim`` values with tanh.
    """
    t, h, w, c = (int(x) for x in shape)

    def make() -> PredictFn:
        rng = np.random.default_rng(seed)
        proj = rng.standard_normal((2 * blocks * blocks * c, dim)).astype(np.float32) / np.sqrt(blocks * blocks * c)
        bh, bw = h // blocks, w // blocks

        def predict(x: np.ndarray) -> np.ndarray:
            v = x.reshape(-1, t, h, w, c)[:, :, : bh * blocks, : bw * blocks, :]
            grid = v.reshape(v.shape[0], t, blocks, bh, blocks, bw, c).mean(axis=(3, 5))
            mean = grid.mean(axis=1)
            motion = np.abs(np.diff(grid, axis=1)).mean(axis=1) if t > 1 else np.zeros_like(mean)
            feats = np.concatenate([mean.reshape(len(v), -1), motion.reshape(len(v), -1)], axis=1)
            return np.tanh(feats @ proj).astype(np.float32)

        return predict

    return make


def embed_clips(
    inputs: DataFrame,
    make_predict_fn: Callable[[], PredictFn],
    shape: Sequence[int],
    values: str = "values",
    batch_size: int = 8,
) -> DataFrame:
    """``inputs`` plus ``embedding`` (array of floats) from the frozen network.

    ``values`` holds each clip's flattened model input of ``shape``; the network is
    built once per worker and applied to batches of ``batch_size`` clips.
    """
    from ..session import prepare_python_stages

    prepare_python_stages(inputs.sparkSession)
    size = int(np.prod(shape))
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[size]],
    )
    return inputs.withColumn("embedding", udf(F.col(values)))
