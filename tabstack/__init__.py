"""tabstack: feature engineering, grouped cross-validation and stacked regression on Spark.

The package turns raw salary observations, scoring requests and a wide cost-of-living
dimension into model features, grouped folds, out-of-fold encodings, cross-fitted tree
ensembles and a ridge blend. Every step is a DataFrame job; only model-sized state
(medians, scaler moments, loadings, centroids, ridge weights) ever reaches the driver.

Layout:
    sources/    declared schemas, table readers, CSV I/O and table sinks
    functions/  column expressions: number parsing, portable hashing, noise, crossing keys
    operators/  DataFrame-to-DataFrame building blocks (cleaning, joins, medians, folds,
                encoders, embeddings, ridge, boosting, metrics, training curves)
    plans/      the named jobs, each a function of (spark, data_dir) returning a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
