"""Statistical models. Rows are aggregated in Spark; only coefficients are collected to the driver."""
