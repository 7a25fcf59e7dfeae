"""Statistical and ML models of evaluation history. Spark aggregates the data; only bounded summaries are collected."""
