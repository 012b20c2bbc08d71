"""Spark ML models of payment behavior and unit prices.

The three predictive models are backtested around a cutoff date. They train on earlier month-end
snapshots whose outcomes were known by the cutoff, predict using data available as of the cutoff,
and are evaluated against later outcomes. Each module provides the same steps: build examples, fit,
predict and evaluate.
"""
