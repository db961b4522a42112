"""Routing by file-name pattern, overlaps and spec validation."""

from datetime import datetime

from lakeload.operators.reports import landing_volume
from lakeload.operators.routing import discard_unmatched, pattern_overlaps, route_files
from lakeload.sources.control import table_specs, validate_specs

ENTITY = "table_id int, file_pattern string, preproc string, database_nm string, table_nm string, scd_type string, header_row string, delim_cd string, file_encd string"
ATTRIBUTE = "table_id int, col_nm string, data_type string, nullable boolean, primary_key_ind boolean, scd_col_ind boolean, ordinal_pos int"


def _entity(spark):
    return spark.createDataFrame(
        [
            (1, r"^customer_\d{8}\.csv$", "na", "lake", "customer", "2", "Y", ",", "utf8"),
            (2, r"^orders_.*\.zip$", "unzip", "lake", "orders", "1", "true", "|", "UTF-8"),
            (4, r"^box_[[:digit:]]+\.csv$", "na", "lake", "box", "1", "1", ";", "latin1"),
            (6, "customer", "na", "lake", "customer_misc", "1", "no", ",", "windows-1252"),
            (7, "^trailer_", "json2csv", "lake", "trailer", "3", "true", ",", "UTF-8"),
        ],
        ENTITY,
    )


def _files(spark, names):
    return spark.createDataFrame(
        [(f"file:/lake/land/{n}", datetime(2026, 3, 1), 10) for n in names], "path string, modification_time timestamp, length bigint"
    )


def test_route_lowest_id_unanchored_case_sensitive(spark):
    names = ["customer_20240101.csv", "old_customer.txt", "orders_1.zip", "Customer_20240101.csv", "readme", "box_1.csv"]
    out = {r.file_name: (r.table_id, r.n_matches, r.preproc) for r in route_files(_files(spark, names), _entity(spark)).collect()}
    assert out["customer_20240101.csv"] == (1, 2, "na")
    assert out["old_customer.txt"] == (6, 1, "na")
    assert out["orders_1.zip"] == (2, 1, "unzip")
    assert out["Customer_20240101.csv"] == (None, 0, None)
    assert out["readme"] == (None, 0, None)
    assert out["box_1.csv"] == (None, 0, None)


def test_overlaps_and_discards(spark):
    files = _files(spark, ["customer_20240101.csv", "customer_20240102.csv", "readme"])
    pairs = [(r.table_id_a, r.table_id_b, r.files) for r in pattern_overlaps(files, _entity(spark)).collect()]
    assert pairs == [(1, 6, 2)]
    gone = discard_unmatched(files, _entity(spark)).collect()
    assert [(r.file_name, r.name, r.subfolder) for r in gone] == [("readme", "readme", "2026/03/01")]


def test_specs_and_validation(spark):
    attr = spark.createDataFrame(
        [
            (1, "c_name", "varchar", True, False, False, 2),
            (1, "c_custkey", "LONG", False, True, False, 1),
            (1, "c_seg", "string ", True, False, True, 3),
            (1, "c_seg", "string ", True, False, True, 3),
            (2, "o_key", "long", False, True, False, 1),
            (2, "o_x", "double", True, False, False, 1),
            (6, "c_custkey", "long", False, False, False, 1),
        ],
        ATTRIBUTE,
    )
    specs = {r.table_id: r for r in table_specs(_entity(spark), attr).collect()}
    c = specs[1]
    assert [(x.name, x.type) for x in c.columns] == [("c_custkey", "long"), ("c_name", "string"), ("c_seg", "string")]
    assert c.key_cols == ["c_custkey"] and c.tracked_cols == ["c_seg"]
    assert (c.header, c.encoding, c.scd_type) == (True, "UTF-8", 2)
    assert specs[4].encoding == "ISO-8859-1" and specs[4].header is True
    assert specs[6].header is False and specs[6].encoding == "windows-1252"
    problems = sorted((r.table_id, r.problem) for r in validate_specs(_entity(spark), attr).collect())
    assert problems == [
        (2, "duplicate_position"),
        (4, "no_columns"),
        (4, "no_key"),
        (4, "posix_class"),
        (6, "no_key"),
        (7, "bad_scd_type"),
        (7, "no_columns"),
        (7, "no_key"),
        (7, "unknown_preproc"),
    ]


def test_driver_specs_follow_the_dataframe_rules(spark, data_dir):
    from lakeload.sources.control import load_specs

    sf = f"{data_dir}/sf0.01"
    ent = spark.read.parquet(f"{sf}/entity_spec.parquet")
    att = spark.read.parquet(f"{sf}/column_spec.parquet")
    local = load_specs(ent, att)
    for r in table_specs(ent, att).collect():
        s = local[r.table_id]
        assert s.columns == tuple((c.name, c.type) for c in r.columns)
        assert (list(s.key_cols), list(s.tracked_cols)) == (r.key_cols, r.tracked_cols)
        assert (s.scd_type, s.header, s.delimiter, s.encoding, s.preproc) == (r.scd_type, r.header, r.delimiter, r.encoding, r.preproc)
    problems = sorted((r.table_id, r.problem) for r in validate_specs(ent, att).collect())
    assert problems == sorted((t, p) for t, s in local.items() for p in s.problems)


def test_posix_class_beside_other_characters_matches_nothing(spark):
    files = spark.createDataFrame([("/l/digit_1", None, 1), ("/l/a7", None, 1)], "path string, modification_time timestamp, length long")
    entity = spark.createDataFrame([(1, "[[:digit:]_]", "t", "na"), (2, "a[0-9]", None, "na")], "table_id int, file_pattern string, table_nm string, preproc string")
    assert {r.path: r.table_id for r in route_files(files, entity).collect()} == {"/l/digit_1": None, "/l/a7": 2}
    # A routed file stays routed when its table has no name.
    assert {(r.table_nm, r.files) for r in landing_volume(files, entity).collect()} == {("unrouted", 1), (None, 1)}
