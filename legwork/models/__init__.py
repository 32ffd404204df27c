"""Statistical and ML models. Spark reduces the data to bounded aggregates for fitting, then scores every row."""
