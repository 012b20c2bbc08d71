"""Run any of the streaming jobs on inbox folders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.inputs import JobInputs
from duebook.sinks.folder import OutputFolder
from duebook.streaming.debt import ContractDebt, PaidOffAlerts
from duebook.streaming.feeds import read_inbox_stream, list_skipped_inbox_files
from duebook.streaming.files import SharedReceivables, WorkbookLedger
from duebook.streaming.item_ledger import ItemLedger
from duebook.streaming.job import StreamJob
from duebook.streaming.payments import (
    DailyCash,
    PaymentSessions,
    ReceiptMatches,
    DeduplicatedPayments,
)

UNREAD_FILES = "archivos_sin_leer.parquet"

_LISTING_INTERVAL_SECONDS = 600
_STREAMS_REQUIRING_CONTRACTS = {
    "contract_debt": ContractDebt,
    "paid_off_alerts": PaidOffAlerts,
}
STREAMS = {
    **_STREAMS_REQUIRING_CONTRACTS,
    "unique_payments": DeduplicatedPayments,
    "daily_cash": DailyCash,
    "receipt_matches": ReceiptMatches,
    "payment_spells": PaymentSessions,
    "item_ledger": ItemLedger,
    "workbook_ledger": WorkbookLedger,
    "shared_receivables": SharedReceivables,
}


def _build_stream_job(
    stream: str, out: OutputFolder, sales_dir: str | None
) -> StreamJob:
    if stream not in STREAMS:
        raise ValueError(
            f"Unknown stream {stream!r}. Choose from: {', '.join(STREAMS)}"
        )
    if stream not in _STREAMS_REQUIRING_CONTRACTS:
        return STREAMS[stream](out)
    if not sales_dir:
        raise ValueError(
            f"{stream} needs sales_dir, the data folder that has the contracts."
        )
    return STREAMS[stream](out, JobInputs(out.spark, sales_dir).contracts)


def follow_inbox(
    spark: SparkSession,
    stream: str,
    inbox: str,
    out_dir: str,
    *,
    sales_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the available inbox files with a streaming job and return its output.

    The inbox has one subdirectory per input feed: ``pagos`` and ``pagos_cliente`` with Parquet
    files, ``libros_pagos`` with workbooks and ``archivos_cuotas`` with CSV files. If ``every`` is
    set to a trigger interval, such as ``"1 minute"``, the job runs until it is stopped.

    Empty and hidden files, which Spark skips, are listed in ``UNREAD_FILES`` in the job's output
    folder.
    """
    job = _build_stream_job(stream, OutputFolder(spark, out_dir), sales_dir)
    feeds = (
        read_inbox_stream(spark, inbox, table, files_per_batch) for table in job.feeds
    )
    query = job.start(*feeds, every=every)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_LISTING_INTERVAL_SECONDS)
        skipped_files = (
            list_skipped_inbox_files(spark, inbox, table) for table in job.feeds
        )
        OutputFolder(spark, job.folder).write(
            UNREAD_FILES, reduce(DataFrame.union, skipped_files)
        )
    return job.read()
