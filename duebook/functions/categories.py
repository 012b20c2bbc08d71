"""Business categories: unit types, installment states, priorities and arrears buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from duebook.functions import ColumnOrName, as_column
from duebook.functions.text import strip

# Unit types, process steps and states, and installment states, as stored in the warehouse.
APARTMENT_TYPES = ("departamento flat", "departamento duplex")
PARKING_TYPES = (
    "estacionamiento simple",
    "estacionamiento doble",
    "estacionamiento con depósito",
    "estacionamiento con deposito",
)
STORAGE_TYPES = ("depósito", "deposito")
RESERVATION_STEPS = ("separación", "separacion")
SALE_STEP = "venta"
ACTIVE_STATE = "Activo"
TERMINATED_STATES = ("Anulado", "Desistido")
OPEN_STATES = ("pendiente", "por_cobrar")
CANCELLED_STATE = "anulado"

# The three item types that a sale can include and a payment can be tagged with.
APARTMENT = "departamento"
PARKING = "estacionamiento"
STORAGE = "deposito"

# Inclusive upper bounds on the debt for low and medium collection priority.
LOW_PRIORITY_LIMIT = 5_000
MEDIUM_PRIORITY_LIMIT = 20_000
PRIORITY_LIMITS = (LOW_PRIORITY_LIMIT, MEDIUM_PRIORITY_LIMIT)

# Maximum days overdue (inclusive) for each arrears bucket, plus the open-ended final bucket.
ARREARS_BUCKETS = {"vigente": 0, "1-30": 30, "31-60": 60, "61-90": 90}
MAX_ARREARS_BUCKET = "91+"


def classify_extra_unit(unit_type: ColumnOrName) -> Column:
    """Classify a unit as parking or storage, or return null for any other type.

    A parking space that includes storage is classified as parking.
    """
    lower_type = lower(unit_type)
    return when(lower_type.isin(*PARKING_TYPES), PARKING).when(
        lower_type.isin(*STORAGE_TYPES), STORAGE
    )


def classify_purchase(has_parking: Column, has_storage: Column) -> Column:
    """Label an apartment purchase by the extra units it includes. Null flags count as false."""
    return (
        when(has_parking & has_storage, "depa + estacionamiento + deposito")
        .when(has_parking, "depa + estacionamiento")
        .when(has_storage, "depa + deposito")
        .otherwise("departamento solo")
    )


def collection_priority(
    debt: ColumnOrName,
    low_limit: int = LOW_PRIORITY_LIMIT,
    medium_limit: int = MEDIUM_PRIORITY_LIMIT,
) -> Column:
    """Return the collection priority for a debt. Upper limits are inclusive."""
    debt = as_column(debt)
    return (
        when(debt <= 0, "sin_deuda")
        .when(debt <= low_limit, "baja")
        .when(debt <= medium_limit, "media")
        .when(debt > medium_limit, "alta")
    )


def arrears_bucket(days_late: Column) -> Column:
    """Return the arrears bucket for the number of days overdue, or null for null input."""
    bucket = when(days_late > max(ARREARS_BUCKETS.values()), MAX_ARREARS_BUCKET)
    for name, max_days in ARREARS_BUCKETS.items():
        bucket = bucket.when(days_late <= max_days, name)
    return bucket


def is_open(state: ColumnOrName) -> Column:
    """Check whether an installment is awaiting collection. The state must match exactly."""
    return as_column(state).isin(*OPEN_STATES)


def is_cancelled(state: ColumnOrName) -> Column:
    """Check whether an installment was cancelled. Never returns null."""
    return as_column(state).eqNullSafe(CANCELLED_STATE)


def warehouse_item_code(unit_kind: ColumnOrName) -> Column:
    """Return the item code for warehouse receivables: ``EST`` for parking, otherwise ``DEP``."""
    return when(as_column(unit_kind) == PARKING, "EST").otherwise("DEP")


def export_item_code(unit_kind: ColumnOrName) -> Column:
    """Return the item code for exported receivables.

    ``EST`` is parking. Unlike in the warehouse, ``DEP`` is storage and ``DEPTO`` is everything else.
    """
    kind = lower(strip(unit_kind))
    return (
        when(kind == PARKING, "EST")
        .when(kind.isin(*STORAGE_TYPES), "DEP")
        .otherwise("DEPTO")
    )
