"""The five raw procurement inputs.

Every column is a nullable string read by position: the loading job never infers a
schema, so a changed source file cannot silently change a type. Inputs may be
Parquet (one file or folder per table) or UTF-8 CSV with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of each raw table, as the source files deliver them.
RAW_COLUMNS = {
    "proveedores": ["id_proveedor", "cuit", "nombre", "provincia", "rubro"],
    "facturas": ["id_factura", "id_proveedor", "monto_usd", "area_interna", "fecha", "articulos"],
    "ipc": ["periodo_ipc", "fecha_ipc", "ipc", "ipc_fecha_max", "fecha_ipc_max", "coeficiente"],
    "tc": ["tipo_cambio", "periodo"],
    "savings_proy": ["rubros", "factibilidad", "kpi_min", "kpi_max", "variacion"],
}

RAW_TABLES = tuple(RAW_COLUMNS)

RAW_SCHEMAS = {
    name: T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    for name, cols in RAW_COLUMNS.items()
}

RAW_DESCRIPTIONS = {
    "proveedores": "Raw supplier master, all columns as delivered text",
    "facturas": "Raw invoices, all columns as delivered text",
    "ipc": "Raw monthly consumer price index, newest first",
    "tc": "Raw monthly ARS per USD exchange rate, newest first",
    "savings_proy": "Raw savings assumptions per purchasing category",
}


COLUMN_DESCRIPTIONS = {
    "proveedores": {
        "id_proveedor": "Supplier id, such as PROV-0001; may be padded, blank or repeated",
        "cuit": "Tax id, normally 2, 8 and 1 digits joined by dashes",
        "nombre": "Legal name",
        "provincia": "Province of registration, in any spelling",
        "rubro": "Purchasing category, in any spelling",
    },
    "facturas": {
        "id_factura": "Invoice id, such as FAC-00001; a repeated id is another copy or a correction",
        "id_proveedor": "Supplier that bills; may be unknown to proveedores",
        "monto_usd": "Amount in US dollars, with decimal comma and thousands dots",
        "area_interna": "Department that buys",
        "fecha": "Invoice date, day first",
        "articulos": "Item code, or several joined by |",
    },
    "ipc": {
        "periodo_ipc": "Month, as year and month in six digits",
        "fecha_ipc": "Time stamp of the index value",
        "ipc": "Consumer price index, with decimal comma",
        "ipc_fecha_max": "Index of the base month, the same in every row",
        "fecha_ipc_max": "Last day of the base month, day first",
        "coeficiente": "Deflation coefficient as delivered, unreadable; staging computes it anew",
    },
    "tc": {
        "tipo_cambio": "Argentine pesos for a US dollar, with decimal comma and thousands dots",
        "periodo": "Month, as year and month in six digits",
    },
    "savings_proy": {
        "rubros": "Purchasing category",
        "factibilidad": "Chance from 0 to 1 that savings can be had, with decimal comma",
        "kpi_min": "Lowest expected savings rate, in percent",
        "kpi_max": "Highest expected savings rate, in percent",
        "variacion": "Stated difference between both rates, in percent",
    },
}


def described(df: DataFrame, table: str) -> DataFrame:
    """The raw table with a description on every column, which a catalog table keeps."""
    for column, text in COLUMN_DESCRIPTIONS[table].items():
        df = df.withMetadata(column, {"comment": text})
    return df


def _table_path(root: str, table: str, fmt: str) -> str:
    ext = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return root.rstrip("/") + "/" + table + ext


def read_raw_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                   multi_line: bool = True) -> DataFrame:
    """Read one raw table with its fixed all-string schema.

    Parquet columns are matched by position and renamed to the fixed names. A file
    with more or fewer columns, or with a column that is not text, is rejected: a
    number written by another tool has lost the locale format that staging parses.
    CSV is read with a header, quoted fields and ``FAILFAST`` so short rows raise.
    ``multi_line`` allows line breaks inside quotes at the cost of reading each file
    in one task; turn it off for large files without such fields. A missing input raises.
    """
    schema = RAW_SCHEMAS[table]
    names = RAW_COLUMNS[table]
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path)
        )
    df = spark.read.parquet(path)
    if [kind for _, kind in df.dtypes] != ["string"] * len(names):
        raise ValueError(f"raw table {table} at {path} has columns {df.dtypes}, expected {len(names)} strings")
    return df.toDF(*names)


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                    multi_line: bool = True) -> dict[str, DataFrame]:
    """Read the five raw tables from ``root/<table>.<ext>``; a missing one raises."""
    return {table: read_raw_table(spark, _table_path(root, table, fmt), table, fmt, multi_line)
            for table in RAW_TABLES}
