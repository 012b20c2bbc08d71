"""Jobs whose outputs may be shared externally. All of them require a salt."""

from pyspark.sql import DataFrame, SparkSession

from duebook import storage
from duebook.concurrency import run_concurrently
from duebook.operators import privacy
from duebook.plans.inputs import JobInputs
from duebook.schemas import MONEY_TYPE, to_ddl
from duebook.settings import NEXT_SALT_ENV_VAR, resolve_salt
from duebook.sinks.folder import IncompleteOutputError, OutputFolder
from duebook.sources.csv_files import read_csv

RECEIVABLES_CSV = "cuentas_por_cobrar_anon.csv"
RECEIVABLES_TABLE = "cuentas_por_cobrar_anon.parquet"
KPI_SUMMARY = "resumen_kpis.json"
DEBT_REPORT = "cobranzas_report_anon.csv"
ROTATION_MAPPING = "rotacion_seudonimos.parquet"

_KPI_SCHEMA = {
    "rows": "bigint",
    "clientes_unicos": "bigint",
    "total_por_cobrar": MONEY_TYPE,
    "fecha_max_vcto": "date",
}


def _publish_receivables(out: OutputFolder, receivables: DataFrame) -> DataFrame:
    storage.overwrite_with_standby(receivables, out.path(RECEIVABLES_TABLE))
    published_df = out.read(RECEIVABLES_TABLE, receivables.schema)
    out.write_all(
        {
            RECEIVABLES_CSV: published_df,
            KPI_SUMMARY: privacy.compute_receivable_kpis(published_df),
        }
    )
    return published_df


def read_published_receivables(out: OutputFolder) -> DataFrame | None:
    """Read the latest complete receivables table, or return ``None`` if no write ever started."""
    path = out.path(RECEIVABLES_TABLE)
    if complete_path := storage.find_complete_version(out.spark, path):
        return out.spark.read.schema(to_ddl(privacy.RECEIVABLE_SCHEMA)).parquet(
            complete_path
        )
    if storage.exists(out.spark, path):
        raise IncompleteOutputError(
            f"{path} is incomplete. Run the export again first."
        )
    return None


def export_receivables(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    *,
    salt: str | None = None,
) -> DataFrame:
    """Write pseudonymized receivables, KPIs and an audit record from an installment CSV export.

    The receivables are written as both CSV and Parquet. Records with too many fields are dropped
    and counted in the audit record; they are not written out because they contain PII.
    """
    salt = resolve_salt(salt)
    out = OutputFolder(spark, out_dir)
    with out.audit.stage("export_receivables") as metrics:
        metrics.update(input_csv=str(csv_path), output_dir=out.location)
        export = read_csv(spark, str(csv_path))
        receivables = privacy.anonymize_receivables(export.rows, salt)
        published_df, metrics["rejected_records"] = run_concurrently(
            spark, lambda: _publish_receivables(out, receivables), export.rejected.count
        )
    return published_df


def read_kpis(out: OutputFolder) -> DataFrame:
    """Read the single-row KPI summary written by ``export_receivables``."""
    return out.read(KPI_SUMMARY, to_ddl(_KPI_SCHEMA))


def anonymized_debt_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salt: str | None = None,
) -> DataFrame:
    """Write a pseudonymized contract report that can be joined to the shared receivables."""
    salt = resolve_salt(salt)
    anonymized_df = privacy.anonymize_debt(JobInputs(spark, data_dir).report, salt)
    return OutputFolder(spark, out_dir).publish(DEBT_REPORT, anonymized_df)


def pseudonym_identity_audit(
    spark: SparkSession, data_dir: str, *, salt: str | None = None
) -> DataFrame:
    """Return contracts whose receivables have multiple client pseudonyms or no client identity."""
    return privacy.find_inconsistent_identities(
        JobInputs(spark, data_dir)["cuotas_export"], resolve_salt(salt)
    )


def pseudonym_rotation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping_dir: str | None = None,
    salt: str | None = None,
    next_salt: str | None = None,
) -> DataFrame:
    """Rotate the receivables published in ``out_dir`` to the next salt and return the mapping.

    The mapping links old pseudonyms to new ones, so it is stored in a separate folder. If nothing
    has been published yet, the export in ``data_dir`` is rotated instead. If the job is
    interrupted at any point, rerunning it completes the rotation.
    """
    salt = resolve_salt(salt)
    next_salt = resolve_salt(next_salt, NEXT_SALT_ENV_VAR)
    shared_out = OutputFolder(spark, out_dir)
    private_out = OutputFolder(spark, mapping_dir)
    if f"{private_out.location}/".startswith(f"{shared_out.location}/"):
        raise ValueError("The mapping must not be stored inside the shared folder.")
    export_df = JobInputs(spark, data_dir)["cuotas_export"]
    published_df = read_published_receivables(shared_out)
    mapping_df = private_out.publish(
        ROTATION_MAPPING, privacy.build_rotation_mapping(export_df, salt, next_salt)
    )
    if published_df is None:
        published_df = privacy.anonymize_receivables(export_df, salt)
    rotated_df = storage.materialize(
        privacy.rotate_pseudonyms(published_df, mapping_df)
    )
    if not rotated_df.filter("cliente_anon IS NULL OR unidad_anon IS NULL").isEmpty():
        raise ValueError(
            "Some published pseudonyms are not of this export and salt; none changed."
        )
    _publish_receivables(shared_out, rotated_df)
    return mapping_df
