"""Spark jobs that turn a labelled capillary-video catalogue into training data,
models and label files.

The package is organised by the kind of work:

* ``sources``   - declared table schemas, the video container, the clip store and sinks.
* ``functions`` - column expressions (keys, targets, losses, schedules).
* ``operators`` - DataFrame -> DataFrame steps (cohorts, ordinals, folds, frames, models).
* ``plans``     - end-to-end jobs that read the catalogue tables and compose operators.
* ``streaming`` - Structured Streaming jobs over the landing folder and training logs.
"""

__version__ = "0.1.0"
