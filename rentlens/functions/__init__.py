"""Column-level helpers: parsing rules, statistics and text normalisation."""
