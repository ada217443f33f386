from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
)
from vitalpanel.llm.line_dedup import drop_repeated_lines

RESULT_COLUMNS = ("text", "n_lines", "n_dropped")


def test_keeps_shared_line_only_in_first_document(spark):
    texts = [
        "All rights reserved\nfirst\nAll rights reserved",
        " ALL RIGHTS reserved\t\r\nsecond\nall rights reserved\n",
        "all rights reserved",
        "all  rights reserved\nonly in this one\nonly in this one",
        None,
        "",
    ]
    assert collect_sorted_by_id(
        drop_repeated_lines(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        (texts[0], 3, 0),
        ("second\n", 4, 2),
        ("", 1, 1),
        (texts[3], 3, 0),
        (None, 1, 0),
        ("", 1, 0),
    ]


def test_keys_use_code_point_length_and_ascii_only_normalization(spark):
    lines = [
        "ééééééééé",
        "éééééééééé",
        "École Normale",
        "\N{NO-BREAK SPACE}padded line",
    ]
    variants = [
        "ééééééééé  ",
        "éééééééééé",
        "école normale",
        "ÉCOLE NORMALE",
        "padded line",
    ]
    result = drop_repeated_lines(
        make_documents(spark, ["\n".join(lines), "\n".join(variants)])
    )
    assert collect_sorted_by_id(result, "text")[1] == (
        "ééééééééé  \nécole normale\npadded line",
    )


def test_threshold_counts_distinct_documents_not_rows_or_lines(spark):
    rows = [(1, "two\nthree"), (2, "two\ntwo\nthree"), (2, "three\ntwo"), (3, "three")]
    rows.append((None, "two"))
    result = drop_repeated_lines(
        make_documents_with_ids(spark, rows), min_documents=3, min_length=1
    )
    assert collect_sorted_by_id(result, "text") == [
        ("two\nthree",),
        ("two",),
        ("two\ntwo",),
        ("",),
        ("two",),
    ]


def test_preserves_line_order_in_large_document(spark):
    lines = [f"line number {n}" for n in range(100_000)]
    result = drop_repeated_lines(
        make_documents(spark, ["\n".join(lines[::2]), "\n".join(lines)])
    )
    assert collect_sorted_by_id(result, *RESULT_COLUMNS)[1] == (
        "\n".join(lines[1::2]),
        100_000,
        50_000,
    )
