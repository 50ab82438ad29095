"""Model fitting. Spark aggregates the rows; only aggregates whose size is fixed by the model reach the driver."""
