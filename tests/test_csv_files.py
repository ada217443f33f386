import csv
import io
from pathlib import Path

from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_tuples
from vitalpanel.longevity.exports import HEADER
from vitalpanel.plans.life_loading import LOADED_TABLE, QUARANTINE_TABLE, load_exports
from vitalpanel.sources import csv_files
from vitalpanel.sources.inputs import LIFE_CSV_LINES
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.warehouse import Warehouse

# Synthetic malformed lines, mapped to their expected quarantine reason.
MALFORMED_LINES = {
    '1,"open,2020,x,y,1,2,3': "broken quotes",
    '2,"A"B,2020,x,y,1,2,3': "broken quotes",
    "3,A,2020,x,y,1,2": "wrong number of fields",
    "4,A,2020,x,y,1,2,3,checked": "wrong number of fields",
    ",A,2020,x,y,1,2,3": "missing row_id",
    "six,A,2020,x,y,1,2,3": "unreadable row_id",
    "7,A,2020.0,x,y,1,2,3": "unreadable year",
    "8,A,2020,x,y,1,1e3,3": "unreadable bmi",
    "9,A,2020,x,y,1,2,2147483648": "unreadable gdp",
}


def test_every_line_is_skipped_accepted_or_quarantined(spark, tmp_path, output_dir):
    valid_line = ' 10 ,"Land, ""Old""",2020,"", 71.3 ,,-2.5,3'
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_bytes(
        "\r\n".join(
            [HEADER, valid_line, *MALFORMED_LINES, "", HEADER, valid_line]
        ).encode()
    )
    warehouse = Warehouse(spark, output_dir)
    load_exports(warehouse, str(exports_dir))

    loaded_df = spark.table(f"{warehouse.database}.{LOADED_TABLE}")
    assert (
        collect_tuples(loaded_df)
        == [(10, 'Land, "Old"', 2020, None, " 71.3 ", None, -2.5, 3)] * 2
    )
    quarantined_rows = spark.table(f"{warehouse.database}.{QUARANTINE_TABLE}").collect()
    assert {row.line: row.fault for row in quarantined_rows} == MALFORMED_LINES
    assert all(row.source_file.endswith("a.csv") for row in quarantined_rows)

    (exports_dir / "b.csv").write_text(valid_line)
    load_exports(warehouse, str(exports_dir))
    assert spark.table(f"{warehouse.database}.{LOADED_TABLE}").count() == 3


TEXT = st.text(st.sampled_from(list("ab ,\"\\'#\t;é群\x00\uffff")), max_size=8)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@example([("a\uffffb", "\uffff", csv.QUOTE_MINIMAL)])
@given(st.lists(st.tuples(TEXT, TEXT, QUOTING), min_size=50))
def test_standard_csv_writer_output_round_trips(spark, records):
    lines = []
    for number, (first, last, quoting) in enumerate(records):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [first, number, last]
        )
        lines.append(("file", buffer.getvalue()))
    columns = {"first": "string", "number": "int", "last": "string"}
    lines_df = create_literal_df(spark, lines, "source_file string, line string")
    parsed_df = csv_files.get_valid_records(
        csv_files.parse_lines(lines_df, columns, "header", key="number")
    )
    assert collect_tuples(parsed_df) == [
        (a or None, i, b or None) for i, (a, b, _) in enumerate(records)
    ]


def test_written_files_preserve_line_order(spark, output_dir):
    lines = [(i, f"{i % 2}.csv", f"line {i}" if i % 5 else "") for i in range(40)]
    csv_files.write_lines_as_files(
        create_literal_df(spark, lines[::-1], LIFE_CSV_LINES.schema), output_dir
    )
    for name in ("0.csv", "1.csv"):
        part_files = sorted(Path(output_dir, f"file_name={name}").glob("part-*"))
        written_lines = "".join(
            part_file.read_text() for part_file in part_files
        ).splitlines()
        assert written_lines == [
            line for _, file_name, line in lines if file_name == name
        ]


def test_export_preserves_special_characters_and_nulls(spark, output_dir):
    names = [
        " a ",
        'b,"c"',
        "d\ne",
        "f\r\ng",
        "h\r",
        "#i",
        "\\",
        "null",
        "name",
        "群島",
        '"',
        None,
    ]
    rows = [(name, None if i % 2 else 0.1 + i) for i, name in enumerate(names)]
    df = create_literal_df(spark, rows, "name string, value double")
    csv_files.write_export(df, output_dir)
    assert_same_rows(
        collect_tuples(csv_files.read_export(spark, output_dir, df.schema)), rows
    )
    assert next(Path(output_dir).glob("*.csv")).read_text().startswith("name,value\n")
