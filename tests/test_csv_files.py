import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from duebook.schemas import INSTALLMENT_EXPORT_SCHEMA, REQUIRED_EXPORT_COLUMNS
from duebook.sources.csv_files import parse_installment_files, read_csv
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    configured,
    make_raw_df,
    reference_parse_amount,
    reference_parse_date,
    collect_rows,
)

HEADER = "codigo_proforma,estado,tipo,monto_programado,fecha_vcto"


def parse_csv_contents(spark, *contents):
    files = [{"archivo": "f", "contenido": content} for content in contents]
    return parse_installment_files(make_raw_df(spark, "archivos_cuotas", files))


def reference_parse_csv(files):
    expected = []
    for file_id, content in files:
        buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
        header, *records = filter(None, csv.reader(buffer))
        for record_number, record in enumerate(records, 1):
            if set(REQUIRED_EXPORT_COLUMNS) <= set(header) and len(record) <= len(
                header
            ):
                fields = dict(zip(header, record))
                row = {
                    name: fields.get(name) or None for name in INSTALLMENT_EXPORT_SCHEMA
                }
                row["monto_programado"] = reference_parse_amount(
                    row["monto_programado"]
                )
                row["fecha_vcto"] = reference_parse_date(row["fecha_vcto"])
                expected.append(
                    {"archivo_id": file_id, "registro": record_number, **row}
                )
    return make_arrow_table(
        {"archivo_id": "bigint", "registro": "int", **INSTALLMENT_EXPORT_SCHEMA},
        expected,
    )


def test_parser_matches_python_csv_reader_on_random_files(spark):
    rng = random.Random(4)
    values = ["", " ", "a", '"', '""', 'a"b', ",", "x\ny", "x\r\n\r\ny", "\\", "ñ😀"]
    values += ["1.005", "01/02/2025"]
    contents = []
    for _ in range(40):
        header = rng.sample([*INSTALLMENT_EXPORT_SCHEMA, "otra"], rng.choice([8, 9]))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows(
            [header, *(rng.choices(values, k=rng.randrange(11)) for _ in range(12))]
        )
        text = buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
        contents.append(rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + text)
    assert_same_rows(
        parse_csv_contents(spark, *contents).installments,
        reference_parse_csv(enumerate(contents, 1)),
    )


def test_parses_long_fields_and_unbalanced_quotes_without_truncation(spark):
    long_text = 'line,"\n' * 50_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    parsed = parse_csv_contents(
        spark, f'{HEADER}\n{quoted}\n5" pipe\nlone\rreturn\n"never closed,\n'
    )
    assert collect_rows(parsed.installments, "registro", "codigo_proforma") == [
        (1, long_text),
        (2, '5" pipe'),
        (3, "lone\rreturn"),
        (4, "never closed,\n"),
    ]


def test_rejected_records_include_position_and_reason(spark):
    files = (
        f"{HEADER}\na,b,c,d,e,extra\n\nC1",
        "estado,TIPO,fecha_vcto\nx",
        "",
        HEADER,
    )
    parsed = parse_csv_contents(spark, *files)
    assert collect_rows(parsed.installments, "archivo_id", "registro", "estado") == [
        (1, 2, None)
    ]
    assert collect_rows(parsed.rejected, "archivo_id", "registro", "motivo") == [
        (1, 1, "campos_de_mas"),
        (2, None, "faltan_columnas: codigo_proforma,monto_programado,tipo"),
        (
            3,
            None,
            "faltan_columnas: codigo_proforma,estado,fecha_vcto,monto_programado,tipo",
        ),
    ]


def test_read_csv_reads_columns_as_strings(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        'documento,nombre\r\n007," a,""b""\nc"\r\n', "utf-8-sig", newline=""
    )
    df = read_csv(spark, str(csv_path)).rows
    assert collect_rows(df, "documento", "nombre") == [("007", ' a,"b"\nc')]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, line_end):
    rng = random.Random(5)
    values = [None, "ñ", '"', ",", "x\ny", '",\n"', "\r\n\r\n", "a,b,c\n" * 3, "plain"]
    rows = [(str(n), *rng.choices(values, k=2)) for n in range(600)]
    rows.insert(300, ("long", "over, several\nranges" * 200, None))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    buffer.write(f'a,b,c{line_end}stray,5" pipe,{line_end}{line_end}')
    writer.writerows(rows)
    (tmp_path / "export.csv").write_bytes(buffer.getvalue().encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 701}):
        parsed = read_csv(spark, str(tmp_path / "export.csv"))
    expected = [*rows, ("stray", '5" pipe', None)]
    assert_same_rows(
        parsed.rows, make_arrow_table(dict.fromkeys("abc", "string"), expected)
    )
    assert parsed.rows.select(spark_partition_id()).distinct().count() > 10
    assert parsed.rejected.isEmpty()


@pytest.mark.parametrize("batch_lines", [1, 7])
def test_parses_records_spanning_arrow_batches_in_multi_file_partitions(
    spark, tmp_path, batch_lines
):
    rows = [(str(n), "x" + '\n",' * (n % 11)) for n in range(120)]
    for file_index in range(4):
        with open(tmp_path / f"{file_index}.csv", "w", newline="") as file:
            csv.writer(file).writerows([("a", "b"), *rows[file_index::4]])
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
        "spark.sql.execution.arrow.maxBytesPerBatch": 200 * batch_lines,
        "spark.sql.files.minPartitionNum": 1,
    }
    with configured(spark, small_batch_conf):
        assert collect_rows(read_csv(spark, str(tmp_path)).rows) == sorted(rows)


@pytest.mark.parametrize(
    ("second", "reason"),
    [("b,a\n1,2\n", "different headers"), ('a,b\n1,"2\n3,4', "never closed")],
)
def test_read_csv_raises_on_header_mismatch_or_unclosed_quote(
    spark, tmp_path, second, reason
):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text(second)
    with pytest.raises(ValueError, match=reason):
        read_csv(spark, str(tmp_path))
