"""infogrove: entropy-based analysis and binary decision trees on Spark DataFrames.

The package is organised by role:

* ``infogrove.sources``   -- table readers, feed-line parsing, model export and import
* ``infogrove.functions`` -- column expressions shared by the operators (entropy, routing, parsing)
* ``infogrove.operators`` -- DataFrame-in, DataFrame-out building blocks
* ``infogrove.plans``     -- multi-step jobs: the level-wise tree learner and end-to-end pipelines
* ``infogrove.streaming`` -- Structured Streaming versions of the scoring and summary jobs
"""

__version__ = "0.1.0"
