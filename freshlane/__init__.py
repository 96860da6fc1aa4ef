"""freshlane: a PySpark pipeline for fresh-produce price and wastage reports.

Reports arrive as CSV files and as topic messages, land raw in a bronze
layer, are cleaned and scored into a silver layer and rolled up by Monday
week into a gold layer with risk levels, a rule-based forecast and
recoverable-loss estimates.  Data-quality checks, dashboard queries and
monitoring KPIs read the same layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so batch and streaming jobs share them and Catalyst plans
the work.
"""

__version__ = "0.1.0"
