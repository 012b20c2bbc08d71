"""PySpark pipelines for receivables and collections on property sold in installments."""

__version__ = "0.1.0"
