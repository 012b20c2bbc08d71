"""Build sales by joining contract process steps to the client, unit and project tables.

A deed (*minuta*) records the unit and buyer; the apartment price comes from the reservation
(*separación*); parking and storage codes share one delimited text field. Every lookup is a
left join, so missing warehouse rows produce nulls and duplicate join keys produce duplicate sales.
Nothing is deduplicated here: ``portfolio.contract_book`` reports the effect of duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    col,
    expr,
    ifnull,
    isnotnull,
    lower,
)

from duebook.functions.categories import (
    ACTIVE_STATE,
    APARTMENT_TYPES,
    PARKING,
    RESERVATION_STEPS,
    SALE_STEP,
    STORAGE,
    classify_extra_unit,
    classify_purchase,
)
from duebook.functions.text import code_at_position
from duebook.schemas import MONEY_TYPE

FIRST_DEED_DATE = date(2022, 1, 1)

# Only the first two extra unit codes on a deed are priced.
EXTRA_SLOTS = (1, 2)

EXTRAS_COLUMNS = (
    "codigo_estacionamiento_proforma",
    "precio_estacionamiento_proforma",
    "codigo_deposito_proforma",
    "precio_deposito_proforma",
    "tipo_compra",
)
ITEM_PRICE_COLUMNS = (
    "precio_venta_depa_soles",
    "precio_estacionamiento_proforma",
    "precio_deposito_proforma",
)


def is_apartment_step() -> Column:
    """Return whether a process row's main unit is an apartment."""
    return col("tipo_unidad_principal").isin(*APARTMENT_TYPES)


def is_reservation() -> Column:
    """Return whether a process row is a reservation."""
    return lower("nombre").isin(*RESERVATION_STEPS)


def is_signed_sale() -> Column:
    """Return whether a process row is a sale with a signed deed."""
    return (lower("nombre") == SALE_STEP) & isnotnull("fecha_fin")


def is_active() -> Column:
    """Return whether a process row is active (neither cancelled nor withdrawn)."""
    return col("estado") == ACTIVE_STATE


def get_reservations(processes: DataFrame) -> DataFrame:
    """Return apartment reservations in any state, with the agreed price."""
    return processes.filter(is_reservation() & is_apartment_step()).selectExpr(
        "codigo_proforma",
        "precio_venta AS precio_venta_depa_soles",
        "fecha_inicio AS fecha_separacion",
    )


def get_deeds(processes: DataFrame) -> DataFrame:
    """Return signed apartment sales in any state."""
    return processes.filter(is_signed_sale() & is_apartment_step()).selectExpr(
        "id AS proceso_id",
        "codigo_proforma",
        "codigo_unidad",
        "documento_cliente",
        "codigo_proyecto",
        "usuario_separacion AS asesor",
        "codigo_unidades_asignadas AS unidades_adicionales",
        "fecha_fin AS fecha_minuta",
        "'Minuta' AS estado_minuta",
        "estado",
    )


def get_active_deeds(processes: DataFrame, since: date = FIRST_DEED_DATE) -> DataFrame:
    """Return the deeds in scope for collections: active and signed on or after ``since``."""
    return get_deeds(processes).filter(is_active() & (col("fecha_minuta") >= since))


def with_extra_units(sales: DataFrame, units: DataFrame) -> DataFrame:
    """Add the category, name and price of each slot's unit as ``clase_1``, ``nombre_1``, ..."""
    unit_lookup = units.select(
        "codigo", classify_extra_unit("tipo_unidad"), "nombre", "precio_venta"
    )
    # Most slots are null. Replace null join keys with a per-deed value to avoid partition skew.
    null_salt = col("proceso_id").cast("string")
    for slot in EXTRA_SLOTS:
        code = code_at_position("unidades_adicionales", slot)
        slot_units = unit_lookup.toDF(
            "_codigo", f"clase_{slot}", f"nombre_{slot}", f"precio_{slot}"
        )
        join_condition = code.isNotNull() & (ifnull(code, null_salt) == col("_codigo"))
        sales = sales.join(slot_units, join_condition, "left").drop("_codigo")
    return sales


def first_extra_unit_exprs(category: str) -> dict[str, Column]:
    """Build expressions for the name and price of a sale's parking space or storage room.

    Each takes the first non-null value among the slots of that category, so the two can come from
    different units. The report's "code" column holds the unit name, which is what payers quote.
    """

    def first_non_null(field: str) -> Column:
        candidates = (
            f"if(clase_{slot} = '{category}', {field}_{slot}, NULL)"
            for slot in EXTRA_SLOTS
        )
        return expr(f"coalesce({', '.join(candidates)})")

    return {
        f"codigo_{category}_proforma": first_non_null("nombre"),
        f"precio_{category}_proforma": first_non_null("precio"),
    }


def with_extras(sales: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``EXTRAS_COLUMNS``: the parking space, the storage room and the purchase type."""
    categories = array(*(f"clase_{slot}" for slot in EXTRA_SLOTS))
    purchase_type = classify_purchase(
        array_contains(categories, PARKING), array_contains(categories, STORAGE)
    )
    return with_extra_units(sales, units).withColumns(
        {
            **first_extra_unit_exprs(PARKING),
            **first_extra_unit_exprs(STORAGE),
            "tipo_compra": purchase_type,
        }
    )


def select_buyer_details(clients: DataFrame) -> DataFrame:
    """Select each client record's acquisition channel and full name (null if either part is)."""
    return clients.selectExpr(
        "documento AS documento_cliente",
        "concat(nombres, ' ', apellidos) AS cliente",
        "medio_captacion",
    )


def with_client(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the buyer's name and acquisition channel."""
    return sales.join(select_buyer_details(clients), "documento_cliente", "left")


def with_main_unit(sales: DataFrame, units: DataFrame) -> DataFrame:
    """Add the apartment's unit number, bedroom count and denormalized project name."""
    apartments = units.selectExpr(
        "codigo AS codigo_unidad",
        "nombre AS unidad",
        "total_habitaciones AS dorms",
        "nombre_proyecto",
    )
    return sales.join(apartments, "codigo_unidad", "left")


def with_project(sales: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``proyecto``: the project name, falling back to the one stored on the main unit."""
    project_names = projects.selectExpr(
        "codigo AS codigo_proyecto", "nombre AS nombre_oficial"
    )
    return sales.join(project_names, "codigo_proyecto", "left").withColumn(
        "proyecto", ifnull("nombre_oficial", "nombre_proyecto")
    )


def with_reservation(sales: DataFrame, processes: DataFrame) -> DataFrame:
    """Add the apartment price and reservation date. Multiple reservations duplicate the sale."""
    return sales.join(get_reservations(processes), "codigo_proforma", "left")


def assemble_sales(
    processes: DataFrame,
    clients: DataFrame,
    units: DataFrame,
    projects: DataFrame,
    since: date = FIRST_DEED_DATE,
    project: str | None = None,
) -> DataFrame:
    """Build active signed apartment sales with extras and total price, optionally for one project.

    There are no broadcast hints: clients and units grow with sales, so Spark decides by size.
    Each join shuffles both sides, so AQE can split the skewed partition of a high-volume buyer.
    """
    sales = with_main_unit(get_active_deeds(processes, since), units)
    sales = with_project(sales, projects)
    if project is not None:
        sales = sales.filter(col("proyecto") == project)
    sales = with_reservation(with_client(with_extras(sales, units), clients), processes)
    total_price = " + ".join(f"coalesce({price}, 0)" for price in ITEM_PRICE_COLUMNS)
    return sales.selectExpr(
        "codigo_proforma",
        "codigo_unidad",
        "documento_cliente",
        "proyecto",
        "asesor",
        "cliente",
        "medio_captacion",
        "unidad",
        "dorms",
        "unidades_adicionales",
        "precio_venta_depa_soles",
        "fecha_separacion",
        "fecha_minuta",
        "estado_minuta",
        *EXTRAS_COLUMNS,
        f"CAST({total_price} AS {MONEY_TYPE}) AS precio_total_venta",
    )


def sort_by_deed_date(sales: DataFrame, *, across_partitions: bool = True) -> DataFrame:
    """Sort output by deed date, then contract code, skipping either column if it is absent.

    A global sort requires a shuffle; sorting within partitions does not.
    """
    sort_columns = [
        name for name in ("fecha_minuta", "codigo_proforma") if name in sales.columns
    ]
    sort = sales.orderBy if across_partitions else sales.sortWithinPartitions
    return sort(*map(asc_nulls_last, sort_columns)) if sort_columns else sales
