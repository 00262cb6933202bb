"""furlong: learning from ranked race results on Apache Spark.

The library turns previous-race ranks and time gaps into soft training labels,
splits entries by date and by race, fits and tunes boosted trees with MLlib,
scores tables from saved node-table models, and returns evaluation and
explanation results (ROC and AUC, confusion and calibration tables, feature
importance, SHAP values) as DataFrames.

Sub-packages:

* ``functions``  column expressions shared by the operators
* ``sources``    table readers, CP932 delivery-file parsing, model packages, CSV reports
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      named jobs over a folder of tables, and end-to-end workflows
* ``streaming``  Structured Streaming versions of ingestion and scoring
"""

__version__ = "0.1.0"
