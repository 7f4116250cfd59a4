"""barsmith: daily market bars on Spark.

Turns quote-feed JSON answers into typed open/high/low/close/volume bars,
merges overlapping loads into current bars, computes returns, moving
averages and above/below labels, runs data-quality checks, keeps a type-2
history of bars and forecasts every symbol with prediction intervals.
Every operator is a function from DataFrames to DataFrames, so a job is one
Catalyst plan that scales with the number of symbols and loads.
"""

__version__ = "0.1.0"
