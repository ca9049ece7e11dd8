"""quotalens: sales-performance diagnostics as Spark DataFrame jobs.

From raw opportunity rows (won and lost deals) and quarterly revenue targets, the
library cleans and audits the data, reconciles revenue with reported figures,
builds regional and quarterly scorecards, benchmarks a focus region against its
peers by rep, category, customer type and deal size, and sizes the revenue that
peer win rates would recover. Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and nothing passes through the driver.
"""

from quotalens.config import DiagnosticConfig, DEFAULT_CONFIG

__all__ = ["DiagnosticConfig", "DEFAULT_CONFIG"]
