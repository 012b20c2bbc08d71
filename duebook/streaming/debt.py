"""Streaming jobs that update debt as payments arrive, instead of recomputing it daily."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.categories import collection_priority
from duebook.functions.money import outstanding_balance, total
from duebook.operators.payments import (
    CONTRACT_KEY,
    PAID_TOTALS_SCHEMA,
    filter_contract_level_payments,
    aggregate_payments_by_contract,
    parse_payments,
)
from duebook.operators.skew import (
    detect_hot_keys,
    salted_join,
    with_preceding_aggregates,
)
from duebook.schemas import MONEY_TYPE
from duebook.sinks.folder import OutputFolder
from duebook.sinks.loads import UpsertTable, AppendTable
from duebook.storage import materialize, new_temp_path
from duebook.streaming.job import StreamJob

_DEBT_COLUMNS = {
    "codigo_proforma": "string",
    "precio": MONEY_TYPE,
    **PAID_TOTALS_SCHEMA,
    "deuda": MONEY_TYPE,
    "prioridad": "string",
}
_ALERT_COLUMNS = {
    "fila_id": "bigint",
    "codigo_proforma": "string",
    "evento": "string",
    "cargado_en": "timestamp",
    "acumulado": MONEY_TYPE,
    "precio": MONEY_TYPE,
}
_TOTAL_COLUMNS = {"codigo_proforma": "string", "monto_pagado": MONEY_TYPE}


def _build_price_table(contracts: DataFrame) -> UpsertTable:
    """Store prices keyed by contract, so that each batch reads only the partitions it needs."""
    spark = contracts.sparkSession
    columns = {"codigo_proforma": "string", "precio": MONEY_TYPE}
    prices = UpsertTable(spark, new_temp_path(spark), columns, CONTRACT_KEY)
    prices.upsert(contracts, "opening")
    return prices


class ContractDebt(StreamJob):
    """Maintain the debt and collection priority of a fixed set of contracts.

    Spark keeps one state row of totals per contract. Each batch upserts only the affected contracts.
    """

    name = "deuda_contratos"
    output_mode = "update"
    has_spark_state = True

    def __init__(self, output_folder: OutputFolder, contracts: DataFrame):
        super().__init__(output_folder)
        self.prices = _build_price_table(contracts)
        self.debts = UpsertTable(
            self.spark, f"{self.folder}/deuda", _DEBT_COLUMNS, CONTRACT_KEY
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, initializing every contract as unpaid on the first run."""
        unpaid_df = self.prices.read().selectExpr(
            "*", "0 AS total_pagado", "0 AS n_pagos", "NULL AS fecha_ultimo_pago"
        )
        self._store(unpaid_df, "opening")
        return super().start(*streams, every=every)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_payments_by_contract(parse_payments(stream_df))

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._store(
            batch_df.join(self.prices.read(keys_of=batch_df), "codigo_proforma"),
            load_id,
        )

    def read(self) -> DataFrame:
        return self.debts.read()

    def _store(self, paid_totals: DataFrame, load_id: str) -> None:
        debt = outstanding_balance("precio", "total_pagado")
        self.debts.upsert(
            paid_totals.withColumns(
                {"deuda": debt, "prioridad": collection_priority(debt)}
            ),
            load_id,
        )


class PaidOffAlerts(StreamJob):
    """Emit an alert when a payment settles a contract or a reversal reopens it.

    Files must arrive in load-time order. Each batch adds a skew-aware running sum to the stored
    totals, so even a contract with most of the batch's rows is distributed across many tasks.
    """

    name = "alertas_saldo"

    def __init__(self, output_folder: OutputFolder, contracts: DataFrame):
        super().__init__(output_folder)
        self.prices = _build_price_table(contracts.filter("precio > 0"))
        self.alerts = AppendTable(self.spark, f"{self.folder}/alertas", _ALERT_COLUMNS)
        self.totals = UpsertTable(
            self.spark, f"{self.folder}/totales", _TOTAL_COLUMNS, CONTRACT_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = ("fila_id", "codigo_proforma", "cargado_en", "monto_pagado")
        return (
            filter_contract_level_payments(parse_payments(stream_df))
            .select(*columns)
            .dropna()
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        batch_df = materialize(batch_df)
        # Write alerts first: a replay only produces the same alerts while the totals are unchanged.
        self.alerts.append(self._crossings(batch_df), load_id)
        self.totals.merge(_sum_by_contract(batch_df), load_id, _sum_by_contract)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _crossings(self, batch_df: DataFrame) -> DataFrame:
        hot_keys = detect_hot_keys(batch_df, *CONTRACT_KEY)
        running_totals = with_preceding_aggregates(
            batch_df,
            hot_keys,
            ["cargado_en", "fila_id"],
            sums={"en_el_lote": "monto_pagado"},
        )
        previous_totals = self.totals.read(keys_of=batch_df).withColumnRenamed(
            "monto_pagado", "anterior"
        )
        contract_state = self.prices.read(keys_of=batch_df).join(
            previous_totals, "codigo_proforma", "left"
        )
        return (
            salted_join(running_totals, contract_state, hot_keys, "inner")
            .withColumn("antes", expr("coalesce(anterior, 0) + en_el_lote"))
            .withColumn("acumulado", expr("antes + monto_pagado"))
            .filter("(antes >= precio) != (acumulado >= precio)")
            .withColumn(
                "evento", expr("if(acumulado >= precio, 'saldado', 'reabierto')")
            )
        )


def _sum_by_contract(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*CONTRACT_KEY).agg(
        total("monto_pagado").alias("monto_pagado")
    )
