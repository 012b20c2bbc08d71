"""Intermediate steps for building priced sales from process records."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.categories import PARKING, STORAGE, classify_extra_unit
from duebook.functions.text import code_at_position
from duebook.operators import sales
from duebook.plans.inputs import JobInputs

_DEED_ID_COLUMNS = ("proceso_id", "codigo_proforma")


def filter_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process records that are apartment reservations, with their price and date."""
    return sales.get_reservations(JobInputs(spark, data_dir)["procesos"])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the deed columns used by a sale, renamed to match the report schema."""
    return sales.get_deeds(JobInputs(spark, data_dir)["procesos"])


def filter_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process records that are signed apartment sales, regardless of status."""
    return project_columns(spark, data_dir).select(
        *_DEED_ID_COLUMNS, "estado", "fecha_minuta"
    )


def filter_active_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active deeds that fall within the collection period."""
    return sales.get_active_deeds(JobInputs(spark, data_dir)["procesos"]).select(
        *_DEED_ID_COLUMNS, "fecha_minuta"
    )


def split_extra_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deed's list of extra units and the two codes parsed from it."""
    code_columns = {
        f"codigo_{n}": code_at_position("unidades_adicionales", n)
        for n in sales.EXTRA_SLOTS
    }
    deeds = project_columns(spark, data_dir).select(
        *_DEED_ID_COLUMNS, "unidades_adicionales"
    )
    return deeds.withColumns(code_columns)


def classify_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unit's type as parking, storage or neither."""
    units = JobInputs(spark, data_dir)["unidades"]
    return units.select(
        "id", "codigo", "tipo_unidad", classify_extra_unit("tipo_unidad").alias("clase")
    )


def join_extra_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the category, name and price for each of a deed's two extra unit codes."""
    deeds = project_columns(spark, data_dir).select(
        *_DEED_ID_COLUMNS, "unidades_adicionales"
    )
    return sales.with_extra_units(deeds, JobInputs(spark, data_dir)["unidades"])


def pick_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deed's two extra units and the name and price of the first parking unit."""
    return join_extra_units(spark, data_dir).withColumns(
        sales.first_extra_unit_exprs(PARKING)
    )


def pick_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deed's two extra units and the name and price of the first storage unit."""
    return join_extra_units(spark, data_dir).withColumns(
        sales.first_extra_unit_exprs(STORAGE)
    )


def purchase_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each deed's extra units and the derived purchase type."""
    units = JobInputs(spark, data_dir)["unidades"]
    enriched_df = sales.with_extras(project_columns(spark, data_dir), units)
    return enriched_df.select(*_DEED_ID_COLUMNS, "clase_1", "clase_2", "tipo_compra")


def client_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name used in the reports for each client record."""
    return sales.select_buyer_details(JobInputs(spark, data_dir)["clientes"]).drop(
        "medio_captacion"
    )


def join_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deed to its buyer's client records. Multiple matches duplicate the sale."""
    deeds = project_columns(spark, data_dir).select(
        "documento_cliente", *_DEED_ID_COLUMNS
    )
    return sales.with_client(deeds, JobInputs(spark, data_dir)["clientes"])


def join_main_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deed to its apartment's unit records. Multiple matches duplicate the sale."""
    deeds = project_columns(spark, data_dir).select(
        "codigo_unidad", "codigo_proyecto", *_DEED_ID_COLUMNS
    )
    return sales.with_main_unit(deeds, JobInputs(spark, data_dir)["unidades"])


def _with_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.with_project(
        join_main_unit(spark, data_dir), JobInputs(spark, data_dir)["proyectos"]
    )


def join_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deed's project code and the matching name from the project table."""
    return _with_project(spark, data_dir).select(
        *_DEED_ID_COLUMNS, "codigo_proyecto", "nombre_oficial"
    )


def project_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official project name, the unit's denormalized copy and the reported name."""
    name_columns = ("nombre_oficial", "nombre_proyecto", "proyecto")
    return _with_project(spark, data_dir).select(*_DEED_ID_COLUMNS, *name_columns)


def join_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deed to its contract's reservations. Multiple matches duplicate the sale."""
    deeds = project_columns(spark, data_dir).select("codigo_proforma", "proceso_id")
    return sales.with_reservation(deeds, JobInputs(spark, data_dir)["procesos"])


def total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's three item prices and their total."""
    price_columns = (*sales.ITEM_PRICE_COLUMNS, "precio_total_venta")
    return JobInputs(spark, data_dir).sales.select("codigo_proforma", *price_columns)


def sort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the sales by ascending deed date, as in the extract."""
    return sales.sort_by_deed_date(JobInputs(spark, data_dir).sales)
