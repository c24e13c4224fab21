"""DataFrame -> DataFrame steps of the arbitrage pipelines."""
