"""Column expressions built from Spark built-in functions: names, keys, masks, tokenisers, maps."""
