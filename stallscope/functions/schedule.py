"""Learning-rate schedule and frame sample times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stepped_rate(lr_init, lr_decay, decay_every, epoch) -> Column:
    """``lr_init * lr_decay ^ floor(epoch / decay_every)`` for a run started at epoch 0."""
    steps = F.floor(_col(epoch) / _col(decay_every))
    return _col(lr_init) * F.pow(_col(lr_decay), steps)


def sample_time(i, k, n, fps) -> Column:
    """Time of sample ``i`` of ``k`` evenly spaced from 0 to ``n / fps`` seconds, both ends in.

    A single sample sits at 0; a zero frame rate gives NULL.
    """
    i, k, n, fps = (_col(x) for x in (i, k, n, fps))
    end = n / fps
    return (
        F.when(fps.isNull() | (fps == 0), F.lit(None).cast("double"))
        .when(k == 1, F.lit(0.0))
        .otherwise(i * end / (k - 1))
    )
