"""One job per named query; each takes (spark, folder) and returns a DataFrame."""
