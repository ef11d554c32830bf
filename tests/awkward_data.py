"""Synthetic edge-case rows and files that the tests add to the source tables."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = b"\xef\xbb\xbf"

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nOnE",
    "\N{EM SPACE}n/a\n",
    "-",
    "--",
    "N",
    "Ñandú",
    "\tx\N{IDEOGRAPHIC SPACE}",
    "straße",
]
_DATES = "2022-09-11 11/9/2022 2024-2-29T1:2:3.40 2023-02-29 0001-01-01 9999/12/31 2026-12-31T23:59:59".split()
_AMOUNTS = [
    "-0",
    "0",
    "1e10",
    "10000000001",
    "-5,5",
    "1e999",
    "$ 1.234.567,8 CLP",
    ",5",
    "1,234,567",
    "1.2.3",
    "7.",
]
_RUTS = [
    "1-9",
    "K",
    "7K6-5",
    "99999999999999999999-9",
    "9223372036854775807-1",
    "0000076063553-7",
    "12",
]
_HOT_KEYS = {
    "ordenes_compra": {
        "ID": "hot",
        "RutSucursal": "76.063.553-7",
        "codigoProductoONU": "61000001",
    },
    "licitaciones": {"CodigoExterno": "hot", "RutUnidad": "76670811-0"},
    "oferentes": {"id_licitacion": "hot", "razon_social": "Proveedor genérico"},
    "sii_empresas": {"rut": "76063553"},
}

# Mock API response bodies. Only the first is valid.
_RESPONSE_BODIES = [
    *(
        f'{{"paginas": {n_pages}, "registros": []}}'
        for n_pages in ("1", "0", "-1", "1.5", '"1"', "true", "null")
    ),
    *(
        f'{{"paginas": 1, "registros": {records}}}'
        for records in ("null", "{}", '"[]"', "[")
    ),
    *(
        "[]",
        "",
        "<html>",
        "{'paginas': 1, 'registros': []}",
        '{"Paginas": 1, "registros": []}',
        None,
    ),
]


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def make_edge_case_files() -> dict[str, bytes]:
    bad_checksum_zip = make_zip(
        {"a.csv": b"ID;x\n1;intact\n"}, zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")
    edge_case_header = b"a.b;`c`;;a.b;source_path;a.b#3;${d}"
    wide_header = ";".join(
        [
            "codigoexterno",
            "Valor_Total_Ofertado",
            "REGIONUNIDAD",
            *(f"c{n}" for n in range(102)),
        ]
    )
    return {
        "top.csv": b"a;b\n1;2\n",
        "x/otros datos/_con guión bajo [1] 100%.csv": edge_case_header
        + b'\n1;2;3;4;5;6;7\n"";"\r\n"\n',
        "x/ordenes_compra/case.csv": b"id;ID;totallineaneto;TOTALLINEANETO;regionunidadcompra\nNA;7;1;2;vc\n8;;3;4;\n",
        "x/ordenes_compra/blank.csv": BOM
        + b'\r\n\n"ID";totalLineaNeto\r\n\r\n9;1,5;;extra\n \n""\n10;2"5\\',
        "x/ordenes_compra/bytes.csv": b"ID;Nombre\n1;\xed\xa0\x80 \xf0\x9f\x98 \xef\xbf\xbd\x00\n2;\xc3",
        "x/ordenes_compra/only_breaks.csv": BOM + b"\n\r\n",
        "x/ordenes_compra/only_breaks.zip": make_zip({"a.csv": b"ID\n5\n"}),
        "x/ordenes_compra/checksum.zip": bad_checksum_zip,
        "x/ordenes_compra/empty_member.zip": make_zip(
            {"a.csv": b"", "b.csv": b"ID\n1\n"}
        ),
        "x/ordenes_compra/upper_member.zip": make_zip({"A.CSV": b"ID;x\n1;2\n"}),
        "x/ordenes_compra/UPPER.ZIP": make_zip({"a.csv": b"ID;x\n1;2\n"}),
        "x/ordenes_compra/twin.zip": make_zip({"a.csv": b"ID;x\n1;\n1;\n1\n;1\n"}),
        "x/ordenes_compra/twin.csv": b'ID;X\r\n"1";""\r\n1;;\r\n',
        "x/ordenes_compra/twin.zip.csv": b"ID\n77\n",
        "x/ordenes_compra/late_accent.csv": b"ID;x\n1;"
        + b"y" * 99_992
        + "ñ".encode()
        + b"\n2;\x80\x81\xa4\n",
        "x/licitaciones/alike.csv": "İd;id;ıd;ß;SS;_read_0;_metadata;periodo\n1;2;3;4;5;6;7;8\n".encode(),
        "x/licitaciones/renamed.csv": wide_header.encode() + b"\nT-1;5;vc\n",
        "x/oferentes/packed.csv": b'RUT_RAW,monto_contrato,extra\n1-9,"2,5",x,y\n12\n""\n',
        "x/sii/empty.txt": b"",
        "x/sii/header_only.txt": b"RUT|DV\n",
        "x/sii/mixed.txt": b' RUT ;Raz\xf3n  Social,x;rut\n123;"a;\nb";NA\n1;2;3;4\n456; NA\nnull;N/A;Null\n',
        "x/otros datos/notes.txt": b"\n",
    }


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables, adding corrupted rows and a hot key that accounts for about a third of each main table."""
    rng = random.Random(7)
    packed_records = [
        't,1-9,"a ""b"", c",,"",x"y',
        "\N{ZERO WIDTH NO-BREAK SPACE}t,2-7",
        " ",
        ",",
        '"a\r\nb",3-5',
        "",
        None,
    ]
    indexed_files = enumerate(make_edge_case_files().items())
    extra_rows = {
        "oferentes_perdedores": [{"registro": record} for record in packed_records],
        "archivos_raw": [
            {
                "ruta": path,
                "modificado": datetime(2022, 9, 11) + timedelta(microseconds=n),
                "contenido": content,
            }
            for n, (path, content) in indexed_files
        ],
        "esquema_maestro": [{"dataset": "sin archivos", "columna": "a", "posicion": 0}],
        "mapeo_regiones": [],
        "respuestas_api": [
            {
                "canal": -1,
                "dataset": "licitaciones",
                "periodo": date(2024, 1, 1),
                "ronda": n,
                "pagina": 1,
                "intento": 1,
            }
            | {"estado_http": 200, "cuerpo": body}
            for n, body in enumerate(_RESPONSE_BODIES)
        ],
    }
    for table, hot_values in _HOT_KEYS.items():
        rows = read_rows(source, table)
        corrupted_rows = [
            _corrupt_row(row, rng) for row in rng.sample(rows, len(rows) // 10)
        ]
        hot_key_rows = [row | hot_values for row in rng.sample(rows, len(rows) // 2)]
        if "periodo" in rows[0]:
            hot_key_rows = [
                row | {"periodo": date(2026, 5 - (rng.random() < 0.1), 1)}
                for row in hot_key_rows
            ]
        extra_rows[table] = [*corrupted_rows, *corrupted_rows[:50], *hot_key_rows]
    for table, rows in extra_rows.items():
        source_table = pq.read_table(source / f"{table}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(rows, source_table.schema)]
            ),
            target / f"{table}.parquet",
        )


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    def get_edge_case_values(column: str) -> list:
        name = column.lower()
        if name.startswith("fecha"):
            return _DATES
        if name.startswith("rut"):
            return _RUTS
        is_numeric = any(
            word in name
            for word in (
                "monto",
                "neto",
                "cantidad",
                "valor",
                "tramo",
                "numero",
                "anno",
            )
        )
        return _AMOUNTS if is_numeric else _EDGE_CASE_TEXTS

    columns = rng.sample([column for column in row if column != "periodo"], 4)
    return row | {
        column: rng.choice(get_edge_case_values(column)) for column in columns
    }
