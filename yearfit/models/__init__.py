"""Model fitting. Spark aggregates the rows into summary statistics, from which the coefficients are solved."""
