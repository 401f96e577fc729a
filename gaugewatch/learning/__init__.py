"""Models trained with Spark ML: fault classifiers, load profiles, forecasts and imputation."""
