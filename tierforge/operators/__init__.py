"""DataFrame operators and ML estimators built from Spark primitives."""
