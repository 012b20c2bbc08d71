"""Streaming jobs for payments: deduplication, daily totals, receipt matching and sessionization."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    unix_date,
    when,
)

from duebook.concurrency import run_concurrently
from duebook.functions.dates import days_between, to_utc_date
from duebook.functions.money import total
from duebook.functions.text import is_blank
from duebook.operators.payment_controls import PAYMENT_DEDUP_KEY, PAYMENT_MATCH_KEY
from duebook.operators.payments import (
    CONTRACT_KEY,
    PARSED_PAYMENT_SCHEMA,
    parse_payments,
)
from duebook.operators.reconciliation import RECEIPT_TOLERANCE_DAYS
from duebook.operators.skew import detect_hot_keys, salted_join, ensure_min_partitions
from duebook.schemas import MONEY_TYPE
from duebook.settings import resolve_run_date
from duebook.sinks.folder import OutputFolder
from duebook.sinks.loads import UpsertTable, AppendTable
from duebook.storage import materialize
from duebook.streaming.job import StreamJob

LATE_AFTER_DAYS = 30
SESSION_GAP_DAYS = 45

# A batch with more distinct dates than this is a backfill, filtered by ranges instead of an IN list.
_MAX_LISTED_DAYS = 366
_MAX_DAY_RANGES = 16

# Above this many distinct dates (100 years), skip the date filter and scan all stored rows.
_MAX_BATCH_DAYS = 36_525

_DAY_KEY = ("fecha_pago", "metodo_pago", "moneda")
_DAILY_METRICS = {
    "n_pagos": "bigint",
    "monto": MONEY_TYPE,
    "n_tardios": "bigint",
    "monto_tardio": MONEY_TYPE,
}
_COMPARISON_COLUMNS = ("codigo_proforma", "monto_pagado", "fecha_pago")
_MATCH_KEY = ("monto_pagado", "semana", "codigo_proforma")
_ARRIVAL_COLUMNS = {
    "carga": "string",
    "es_recibo": "boolean",
    "codigo_proforma": "string",
    "monto_pagado": MONEY_TYPE,
    "fecha_pago": "date",
    "fila_id": "bigint",
    "cliente": "string",
}
_MATCH_COLUMNS = {
    "fila_id": "bigint",
    "codigo_proforma": "string",
    "monto_pagado": MONEY_TYPE,
    "fecha_pago": "date",
    "cliente": "string",
    "fecha_recibo": "date",
    "dias": "bigint",
}
_SESSION_COLUMNS = {
    "codigo_proforma": "string",
    "rachas": f"array<struct<inicio: date, fin: date, n_pagos: bigint, monto: {MONEY_TYPE}>>",
}


def _typed(*names: str) -> dict[str, str]:
    return {name: PARSED_PAYMENT_SCHEMA[name] for name in names}


def _build_date_window_filter(batch_df: DataFrame, tolerance_days: int = 0) -> Column:
    """Build a predicate that keeps every row dated within ``tolerance_days`` of a row in the batch.

    The predicate is pushed down to the file scan, which skips the rest of the history.
    Null dates match only null dates.
    """
    date_rows = (
        batch_df.select(unix_date("fecha_pago")).distinct().take(_MAX_BATCH_DAYS + 1)
    )
    days = {day for (day,) in date_rows}
    if len(days) > _MAX_BATCH_DAYS:
        return lit(True)
    window_days = sorted(
        {
            day + offset
            for day in days - {None}
            for offset in range(-tolerance_days, tolerance_days + 1)
        }
    )
    if len(days) > _MAX_LISTED_DAYS:
        date_filter = _build_date_range_filter(window_days)
    else:
        in_list = ", ".join(f"date_from_unix_date({day})" for day in window_days)
        date_filter = expr(f"fecha_pago IN ({in_list})") if window_days else lit(False)
    return date_filter | isnull("fecha_pago") if None in days else date_filter


def _build_date_range_filter(days: list[int]) -> Column:
    """Build a range predicate over sorted days, skipping the widest gaps (e.g. from a mistyped year)."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[1] - gap[0], reverse=True)[
        : _MAX_DAY_RANGES - 1
    ]
    bounds = sorted([days[0], days[-1], *(day for gap in widest_gaps for day in gap)])
    ranges = (
        f"fecha_pago BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges))


class DeduplicatedPayments(StreamJob):
    """Maintain a deduplicated payment ledger, regardless of how late duplicates arrive.

    Rows missing a contract, bank reference or amount cannot be deduplicated and are always kept.
    Payments never expire, so each batch is compared with the ledger rows for its dates instead of
    with streaming state. Each task deduplicates its own rows before the shuffle, so a heavily
    duplicated payment does not skew a single task.
    """

    name = "pagos_unicos"

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.ledger = AppendTable(
            self.spark, f"{self.folder}/pagos", _typed(*PAYMENT_DEDUP_KEY)
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return parse_payments(source_df).select(*PAYMENT_DEDUP_KEY)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if self.ledger.has(load_id):
            return
        batch_df.persist()
        try:
            self.ledger.append(self._unseen(batch_df), load_id)
        finally:
            batch_df.unpersist()

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        has_match_key = expr(
            " AND ".join(f"{column} IS NOT NULL" for column in PAYMENT_MATCH_KEY)
        )
        existing_df = self.ledger.read().filter(_build_date_window_filter(batch_df))
        # The window sorts by date first, so later batches can skip most pages of a ledger file.
        dedup_window = Window.partitionBy("fecha_pago", *PAYMENT_MATCH_KEY).orderBy(
            desc("conocido")
        )
        new_payments_df = (
            batch_df.withColumn("conocido", lit(False))
            .unionByName(existing_df.withColumn("conocido", lit(True)))
            .filter(has_match_key)
            .withColumn("orden", row_number().over(dedup_window))
            .filter("orden = 1 AND NOT conocido")
            .drop("orden", "conocido")
        )
        return new_payments_df.unionByName(batch_df.filter(~has_match_key))

    def read(self) -> DataFrame:
        return self.ledger.read()


class DailyCash(StreamJob):
    """Aggregate payments by day, method and currency, with separate totals for late arrivals.

    A row is late if it was loaded more than ``LATE_AFTER_DAYS`` after its date. This is evaluated
    per row, so one mistyped future date cannot make other rows late. Late rows are also copied
    to ``late``, and rows without an amount or a date go to ``quarantine``.
    """

    name = "caja_diaria"

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        schema = {**_typed(*_DAY_KEY), **_DAILY_METRICS}
        self.totals = UpsertTable(
            self.spark, f"{self.folder}/totales", schema, _DAY_KEY
        )
        self.late = AppendTable(
            self.spark, f"{self.folder}/tardios", PARSED_PAYMENT_SCHEMA
        )
        self.quarantine = AppendTable(
            self.spark, f"{self.folder}/cuarentena", PARSED_PAYMENT_SCHEMA
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        delay_days = days_between("fecha_pago", to_utc_date("cargado_en"))
        return parse_payments(source_df).withColumn(
            "tardio", delay_days > LATE_AFTER_DAYS
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.dropna(subset=["monto_pagado", "fecha_pago"])
        invalid_df = batch_df.filter("monto_pagado IS NULL OR fecha_pago IS NULL")
        metrics_df = valid_df.selectExpr(
            *_DAY_KEY,
            "if(tardio, 0, 1) AS n_pagos",
            "if(tardio, 0, monto_pagado) AS monto",
            "if(tardio, 1, 0) AS n_tardios",
            "if(tardio, monto_pagado, 0) AS monto_tardio",
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.merge(_sum_by_day(metrics_df), load_id, _sum_by_day),
            lambda: self.late.append(valid_df.filter("tardio"), load_id),
            lambda: self.quarantine.append(invalid_df, load_id),
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def _sum_by_day(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _DAILY_METRICS)
    )


class ReceiptMatches(StreamJob):
    """Match payments to cash desk receipts.

    A match has the same contract and amount, and dates at most ``RECEIPT_TOLERANCE_DAYS`` apart.
    Either side can arrive arbitrarily late, so rows never expire. Both sides are therefore stored
    in the ``arrivals`` table instead of streaming state, and each batch is joined with the stored
    rows in its date window.
    """

    name = "recibos_conciliados"
    feeds = ("pagos", "pagos_cliente")

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.arrivals = AppendTable(
            self.spark, f"{self.folder}/llegadas", _ARRIVAL_COLUMNS
        )
        self.matches = AppendTable(self.spark, f"{self.folder}/pares", _MATCH_COLUMNS)

    def transform(
        self, payment_source_df: DataFrame, receipt_source_df: DataFrame
    ) -> DataFrame:
        payments_df = parse_payments(payment_source_df).selectExpr(
            "false AS es_recibo", *_COMPARISON_COLUMNS, "fila_id"
        )
        receipts_df = receipt_source_df.selectExpr(
            "true AS es_recibo",
            "unidad AS codigo_proforma",
            "monto AS monto_pagado",
            "fecha_pago",
            "cliente",
        )
        return payments_df.unionByName(receipts_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        valid_df = batch_df.dropna(subset=_COMPARISON_COLUMNS)
        self.arrivals.append(valid_df.withColumn("carga", lit(load_id)), load_id)
        if self.matches.has(load_id):
            return
        is_new = col("carga") == load_id
        new_df = self.arrivals.written_by(load_id).filter(is_new)
        candidates_df = self.arrivals.read().filter(
            _build_date_window_filter(new_df, RECEIPT_TOLERANCE_DAYS)
        )
        self.matches.append(
            _match_payments_to_receipts(new_df, candidates_df).union(
                _match_payments_to_receipts(candidates_df.filter(~is_new), new_df)
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def _match_payments_to_receipts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the payment rows in ``left_df`` to the receipt rows in ``right_df``.

    The join key includes a week bucket, so only rows with nearby dates are compared.
    """
    tolerance_days = RECEIPT_TOLERANCE_DAYS

    def week_bucket_sql(offset_days: int) -> str:
        return (
            f"floor((unix_date(fecha_pago) + {offset_days}) / {2 * tolerance_days + 1})"
        )

    payments_df = left_df.filter("NOT es_recibo").selectExpr(
        "fila_id", *_COMPARISON_COLUMNS, f"{week_bucket_sql(0)} AS semana"
    )
    receipts_df = right_df.filter("es_recibo").selectExpr(
        "cliente",
        "codigo_proforma",
        "monto_pagado",
        "fecha_pago AS fecha_recibo",
        f"explode(sequence({week_bucket_sql(-tolerance_days)}, {week_bucket_sql(tolerance_days)})) AS semana",
    )
    return (
        salted_join(
            ensure_min_partitions(payments_df),
            receipts_df,
            detect_hot_keys(payments_df, *_MATCH_KEY),
            "inner",
        )
        .withColumn("dias", days_between("fecha_pago", "fecha_recibo"))
        .filter(F.abs("dias") <= tolerance_days)
    )


class PaymentSessions(StreamJob):
    """Group each contract's payments into sessions with no gap longer than ``SESSION_GAP_DAYS``.

    A contract's sessions (at most eight per year of history) are stored in one row. Each batch
    upserts that row, so a late payment that merges two sessions leaves no stale records.
    Payments dated after the run date are stored in that row as single-day sessions and are
    counted once the run date reaches them.
    """

    name = "rachas_de_pago"

    def __init__(self, out: OutputFolder, run_date: date | None = None):
        super().__init__(out)
        self.run_date = run_date
        self.spells = UpsertTable(
            self.spark, f"{self.folder}/rachas", _SESSION_COLUMNS, CONTRACT_KEY
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = parse_payments(source_df).filter(~is_blank("codigo_proforma"))
        return payments_df.select("codigo_proforma", "fecha_pago", "monto_pagado")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        run_date = resolve_run_date(self.run_date)
        daily_df = (
            batch_df.filter("monto_pagado > 0 AND fecha_pago IS NOT NULL")
            .groupBy(*CONTRACT_KEY, col("fecha_pago").alias("inicio"))
            .agg(count("*").alias("n_pagos"), total("monto_pagado").alias("monto"))
            .withColumn("fin", col("inicio"))
        )
        new_sessions_df = _merge_sessions(daily_df, run_date)
        self.spells.merge(
            new_sessions_df,
            load_id,
            lambda df: _merge_sessions(_explode_sessions(df), run_date),
        )

    def read(self) -> DataFrame:
        run_date = resolve_run_date(self.run_date)
        started_df = _explode_sessions(self.spells.read()).filter(
            col("inicio") <= run_date
        )
        is_active = days_between("fin", lit(run_date)) <= SESSION_GAP_DAYS
        return _explode_sessions(_merge_sessions(started_df, run_date)).withColumn(
            "vigente", is_active
        )


def _explode_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.selectExpr("codigo_proforma", "inline(rachas)")


def _merge_sessions(intervals_df: DataFrame, run_date: date) -> DataFrame:
    """Merge date intervals that overlap or are within the session gap; return one row per contract.

    Intervals dated after ``run_date`` merge only with others on the same date.
    """
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("inicio")
    prev_max_end = F.max("fin").over(
        contract_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap_days = when(col("inicio") <= run_date, SESSION_GAP_DAYS).otherwise(0)
    return (
        intervals_df.withColumn(
            "tras_pausa", days_between(prev_max_end, "inicio") > max_gap_days
        )
        .withColumn("numero", count_if("tras_pausa").over(contract_window))
        .groupBy(*CONTRACT_KEY, "numero")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("n_pagos").alias("n_pagos"),
            total("monto").alias("monto"),
        )
        .groupBy(*CONTRACT_KEY)
        .agg(expr("collect_list(struct(inicio, fin, n_pagos, monto)) AS rachas"))
    )
