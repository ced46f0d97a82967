"""Table builders, aggregates, indicators, views and the forecast.

Every function here takes DataFrames and returns a DataFrame; reading and
writing happen in ``vitrine.sources`` and ``vitrine.jobs``.
"""
