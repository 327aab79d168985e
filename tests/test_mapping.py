from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.plans.mapping import RuleResult, build_target, migrate_by_mapping, target_schema
from tablewright.plans.rules import MappingError, Rule, check_rule, find_errors, read_rules, rule_errors, source_tables, split_rule
from tablewright.sources.catalog import alias_map
from tablewright.sources.files import read_csv_text

RULE_SCHEMA = "target_table string, target_column string, target_type string, merge_rule string"
ALIASES = [("SRC", "ORDERS", "prod", "db", "orders"), ("SRC", "PEOPLE", "prod", "db", "people"),
           ("SRC", "PLACES", "prod", "db", "places"), ("SRC", "PEOPLE", "prod", "other", "people_old"),
           ("src", "PLACES", "prod", "db", "wrong"), ("SRC", "PLACES", "dev", "dev", "places_dev")]


@pytest.fixture
def world(spark):
    # Made-up orders, people and places, with null keys and a repeated code.
    tables = {
        "orders": spark.createDataFrame(
            [(1, 10, 1, 2, "a", None), (2, 11, 2, 1, "b", 7), (3, None, 1, 1, None, None), (4, 99, None, None, "c", None)],
            "order_id long, person_id long, home long, work long, status string, ext_id long"),
        "people": spark.createDataFrame([(10, "Ann", None), (11, "Bo", "x"), (12, "Cy", "y")],
                                        "person_id long, name string, nick string"),
        "places": spark.createDataFrame([(1, "p"), (2, "q")], "place_id long, place string"),
    }
    codes = spark.createDataFrame([("STATUS", "a", "Active", 1), ("STATUS", "a", "Again", 2), ("STATUS", "b", None, 3)],
                                  "code_tbl_name string, code_val string, code_desc string, seq_num int")
    aliases = spark.createDataFrame(ALIASES, "alias_db string, alias_tbl string, env_cd string, phys_db string, phys_tbl string")
    return tables, codes, aliases


def _mapping(spark, rules):
    return spark.createDataFrame([("T", c, t, r) for c, t, r in rules], RULE_SCHEMA)


def _run(spark, world, rules, **options):
    tables, codes, aliases = world
    return migrate_by_mapping(spark, _mapping(spark, rules), "T", aliases, lambda db, t: tables[t], codes, **options)


def test_rules_build_columns_joins_and_lookups(spark, world):
    rules = [
        (None, None, "LEFTJOIN SRC.ORDERS.PERSON_ID SRC.PEOPLE.PERSON_ID"),
        ("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID"),
        ("WHO", "string", "FROM SRC.PEOPLE.NAME SRC.PEOPLE.NICK"),
        ("HOME", "string", "LOOKUP SRC.ORDERS.HOME SRC.PLACES PLACE_ID PLACE"),
        ("WORK", "string", "LOOKUP SRC.ORDERS.WORK SRC.PLACES PLACE_ID PLACE"),
        ("STATUS_TXT", "string", "lookupref  SRC.ORDERS.STATUS status"),
        ("KEY", "string", "CUSTOM CONCATENATE_COLUMNS SRC.ORDERS.STATUS SRC.ORDERS.ORDER_ID"),
        ("LABEL", "string", "CUSTOM TEXT SRC.PEOPLE.NICK v1.0"),
        ("AT", "timestamp", "CUSTOM TIMESTAMP"),
        ("SK", "bigint", "CUSTOM GENERATE_SEQ 100 SRC.ORDERS.EXT_ID"),
    ]
    now = datetime(2027, 1, 2)
    out = _run(spark, world, rules, now=now)
    assert out.columns == ["order_id", "who", "home", "work", "status_txt", "key", "label", "at", "sk"]
    rows = {r.order_id: r for r in out.collect()}
    assert len(rows) == 4
    assert rows[1].who == "Ann" and rows[2].who == "x" and rows[3].who is None
    assert (rows[1].home, rows[1].work) == ("p", "q") and (rows[2].home, rows[2].work) == ("q", "p")
    assert rows[4].home is None
    assert [rows[i].status_txt for i in (1, 2, 3, 4)] == ["Active", None, "UNK", "UNK"]
    assert [rows[i].key for i in (1, 2, 3)] == ["a1", "b2", None]
    assert rows[1].label == "V1.0" and rows[2].label == "x"
    assert all(r.at == now for r in rows.values())
    assert rows[2].sk == 7 and sorted(rows[i].sk for i in (1, 3, 4)) == [101, 102, 103]


def test_listed_precedence(spark, world):
    rules = [(None, None, "LEFTJOIN SRC.ORDERS.PERSON_ID SRC.PEOPLE.PERSON_ID"),
             ("WHO", "string", "FROM SRC.PEOPLE.NAME SRC.PEOPLE.NICK")]
    got = sorted(r.who or "" for r in _run(spark, world, rules, precedence="listed").collect())
    assert got == ["", "", "Ann", "Bo"]


def test_full_join_rule_and_date_filter(spark, world):
    rules = [(None, None, "JOIN SRC.ORDERS.PERSON_ID SRC.PEOPLE.PERSON_ID"),
             ("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID"), ("PERSON", "bigint", "FROM SRC.PEOPLE.PERSON_ID")]
    rows = _run(spark, world, rules).collect()
    assert len(rows) == 5 and sum(1 for r in rows if r.order_id is None) == 1


def test_bad_rules_are_all_listed(spark, world):
    rules = [("A", "string", "COPY SRC.ORDERS.STATUS"), ("B", "string", "LOOKUP SRC.ORDERS.HOME"),
             ("C", "string", "CUSTOM TITLECASE SRC.ORDERS.STATUS"), ("D", "string", "FROM SRC.NOPE.X"),
             ("E", "string", "LOOKUPREF SRC.ORDERS.STATUS NOPE"), ("F", "string", "   "),
             ("G", "string", "FROM SRC.ORDERS.STATUS")]
    with pytest.raises(MappingError) as err:
        _run(spark, world, rules)
    assert len(err.value.errors) == 6
    assert [reason for _, reason in err.value.errors] == [
        "unknown command", "arguments", "unknown function", "unknown table", "unknown code table", "empty"]
    rows, errors = _run(spark, world, rules, on_error="skip")
    assert rows.columns == ["g"] and len(errors) == 6


def test_alias_must_match_exactly(spark, world):
    known = {("SRC", "ORDERS")}
    rule = Rule("T", "X", "string", "from src.orders.status", split_rule("from src.orders.status"))
    assert check_rule(rule, known, set()) is None
    assert check_rule(Rule("T", "X", None, "", ()), known, set()) == "empty"


def test_user_function_and_user_rule(spark, world):
    rules = [("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID"),
             ("SHOUT", "string", "CUSTOM SHOUT SRC.ORDERS.STATUS !"),
             ("PERSON", "string", "PERSONNAME SRC.ORDERS.PERSON_ID SRC.PEOPLE.PERSON_ID SRC.PEOPLE.NAME")]

    def person_name(args, column):
        return RuleResult(F.upper(column(args[2])), [(args[0], args[1], "left")])

    out = _run(spark, world, rules, functions={"shout": lambda c, mark: F.concat(F.upper(c), F.lit(mark))},
               commands={"PERSONNAME": person_name})
    rows = {r.order_id: r for r in out.collect()}
    assert rows[1].shout == "A!" and rows[3].shout is None
    assert rows[1].person == "ANN" and rows[4].person is None
    with pytest.raises(MappingError):
        _run(spark, world, rules[:2])


def test_streaming_refuses_cross_batch_rules(spark, world):
    rules = [(None, None, "JOIN SRC.ORDERS.PERSON_ID SRC.PEOPLE.PERSON_ID"), ("ID", "bigint", "CUSTOM GENERATE_SEQ 0")]
    with pytest.raises(MappingError):
        _run(spark, world, rules, streaming=True)


def test_source_tables_first_alias_wins(spark, world):
    _, _, aliases = world
    mapping = _mapping(spark, [("X", "string", "FROM SRC.PEOPLE.NAME SRC.ORDERS.STATUS"),
                               ("Y", "string", "LOOKUP SRC.ORDERS.HOME SRC.PLACES PLACE_ID PLACE"),
                               ("Z", "string", "FROM SRC.NOPE.X")])
    got = {(r.alias_tbl, r.phys_db, r.phys_tbl) for r in source_tables(mapping, aliases, "prod").collect()}
    assert got == {("PEOPLE", "db", "people"), ("ORDERS", "db", "orders"), ("PLACES", "db", "places"),
                   ("NOPE", None, None)}


def test_repeated_rule_kept_once_and_schema(spark):
    mapping = _mapping(spark, [("A", "bigint", "FROM SRC.ORDERS.ORDER_ID"), ("A", "bigint", "FROM SRC.ORDERS.ORDER_ID"),
                               (None, None, "LEFTJOIN SRC.ORDERS.X SRC.PEOPLE.X")])
    rules = read_rules(mapping, "T")
    assert len(rules) == 2 and [f.name for f in target_schema(rules).fields] == ["a"]
    assert find_errors(rules, {("SRC", "ORDERS"), ("SRC", "PEOPLE")}, set()) == []


def test_build_target_without_conforming(spark, world):
    tables, _, _ = world
    rules = read_rules(_mapping(spark, [("ID", "string", "FROM SRC.ORDERS.ORDER_ID")]), "T")
    out = build_target(spark, rules, lambda db, t: tables[t.lower()], conform=False)
    assert dict(out.dtypes)["id"] == "bigint"


def test_sequence_order_and_unique_key(spark, world):
    tables, codes, aliases = world
    tables = dict(tables, orders=tables["orders"].union(
        spark.createDataFrame([(1, 12, 2, 2, "z", None)], tables["orders"].schema)))
    rules = [("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID"), ("STATUS", "string", "FROM SRC.ORDERS.STATUS"),
             ("SK", "bigint", "CUSTOM GENERATE_SEQ 10")]
    out = migrate_by_mapping(spark, _mapping(spark, rules), "T", aliases, lambda db, t: tables[t], codes,
                             sequence_order=["SRC.ORDERS.ORDER_ID"], unique_key="src.orders.order_id",
                             unique_order=["SRC.ORDERS.PERSON_ID"])
    rows = sorted((r.order_id, r.status, r.sk) for r in out.collect())
    assert rows == [(1, "z", 11), (2, "b", 12), (3, None, 13), (4, "c", 14)]


def test_unique_rows_are_found_without_unused_columns(spark, world, tmp_path, capsys):
    tables, codes, aliases = world
    tables["orders"].write.parquet(str(tmp_path / "orders"))
    stored = spark.read.parquet(str(tmp_path / "orders"))
    out = migrate_by_mapping(spark, _mapping(spark, [("STATUS", "string", "FROM SRC.ORDERS.STATUS")]), "T", aliases, lambda db, t: stored, codes,
                             unique_key="SRC.ORDERS.ORDER_ID", unique_order=["SRC.ORDERS.PERSON_ID"])
    out.explain("formatted")
    assert "ReadSchema: struct<order_id:bigint,person_id:bigint,status:string>" in capsys.readouterr().out
    assert sorted(r.status or "" for r in out.collect()) == ["", "a", "b", "c"]


def test_write_modes(spark, tmp_path):
    from tablewright.operators.schema import schema_of
    from tablewright.sources.sinks import ensure_table, write_to_table
    ensure_table(spark, "modes_tgt", schema_of([("id", "decimal(19,0)")]), str(tmp_path / "t"))
    df = spark.createDataFrame([(1,), (2,)], "ID long")
    write_to_table(df, "modes_tgt")
    write_to_table(df, "modes_tgt")
    spark.catalog.refreshTable("modes_tgt")
    assert spark.table("modes_tgt").count() == 4
    write_to_table(df, "modes_tgt", mode="overwrite")
    spark.catalog.refreshTable("modes_tgt")
    assert spark.table("modes_tgt").count() == 2
    with pytest.raises(ValueError):
        write_to_table(df, "modes_tgt", mode="merge")
    spark.sql("DROP TABLE modes_tgt")


def test_mixed_types_merge_as_text_without_conforming(spark, world):
    tables, _, _ = world
    rules = read_rules(_mapping(spark, [("V", "string", "FROM SRC.ORDERS.EXT_ID SRC.ORDERS.STATUS")]), "T")
    out = build_target(spark, rules, lambda db, t: tables[t.lower()], conform=False)
    assert sorted(r.v or "" for r in out.collect()) == ["", "a", "b", "c"]


def test_unknown_alias_raises(spark, world):
    from tablewright.sources.catalog import UnknownAliasError, alias_map, read_by_alias
    tables, _, aliases = world
    resolved = alias_map(aliases, "prod")
    assert resolved[("SRC", "PEOPLE")] == ("db", "people")
    with pytest.raises(UnknownAliasError, match="SRC.NOPE"):
        read_by_alias(lambda db, t: tables[t], resolved, "SRC", "NOPE")


def test_date_rule_filters_half_open(spark, world):
    tables, codes, aliases = world
    dated = spark.createDataFrame([(1, datetime(2021, 1, 1)), (2, datetime(2021, 12, 31, 23)),
                                   (3, datetime(2022, 1, 1)), (4, None)], "order_id long, at timestamp_ntz")
    rules = [("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID"),
             ("IN_2021", None, "DATE SRC.ORDERS.AT 2021-01-01 2022-01-01")]
    out = migrate_by_mapping(spark, _mapping(spark, rules), "T", aliases, lambda db, t: dated, codes)
    assert sorted(r.order_id for r in out.collect()) == [1, 2]


BAD_SHAPES = ["FROM ID", "CUSTOM GENERATE_SEQ", "CUSTOM GENERATE_SEQ ABC", "CUSTOM TEXT", "FROM SRC.ORDERS.NOT_THERE",
              "DATE SRC.ORDERS.HOME SOON LATER", "LOOKUP SRC.ORDERS.HOME SRC.PLACES PLACE_ID NOT_THERE"]


def test_every_rule_with_unfit_arguments_is_listed(spark, world):
    rules = [("ORDER_ID", "bigint", "FROM SRC.ORDERS.ORDER_ID")] + [(f"C{i}", "string", rule) for i, rule in enumerate(BAD_SHAPES)]
    with pytest.raises(MappingError) as failed:
        _run(spark, world, rules)
    assert [r.merge_rule for r, _ in failed.value.errors] == BAD_SHAPES
    rows, errors = _run(spark, world, rules, on_error="skip")
    assert rows.columns == ["order_id"] and rows.count() == 4 and len(errors) == len(BAD_SHAPES)


def test_any_order_of_rules_gives_the_same_rows(spark, world):
    rules = [("HOME", "string", "LOOKUP SRC.ORDERS.HOME SRC.PLACES PLACE_ID PLACE"), (None, None, "LEFTJOIN SRC.ORDERS.HOME SRC.PLACES PLACE_ID".replace(" PLACE_ID", ".PLACE_ID")),
             ("WORK", "string", "LOOKUP SRC.ORDERS.WORK SRC.PLACES PLACE_ID PLACE"), ("ID", "bigint", "FROM SRC.ORDERS.ORDER_ID")]
    key = lambda r: r.id
    forward = sorted(_run(spark, world, rules).select("id", "home", "work").collect(), key=key)
    backward = sorted(_run(spark, world, rules[::-1]).select("id", "home", "work").collect(), key=key)
    assert forward == backward and len(forward) == 4


def test_mapping_files_with_spaced_headers(spark, world, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("TARGET TABLE,TARGET COLUMN,MERGE RULE\nT,ORDER_ID,FROM SRC.ORDERS.ORDER_ID\nT,BAD,FORM X\n")
    document = read_csv_text(spark, str(path))
    assert [r.command for r in read_rules(document, "T")] == ["FROM", "FORM"]
    codes, aliases = world[1], world[2]
    assert [tuple(r) for r in rule_errors(document, aliases, codes).collect()] == [("T", "BAD", "FORM X", "unknown command")]


def test_rule_errors_in_spark_equal_the_checks_of_a_run(spark, world):
    rules = [("A", "bigint", ""), ("B", "bigint", None), ("C", "int", "form x"), ("D", "int", "LOOKUP SRC.ORDERS.HOME"), ("E", "int", "custom nothing"),
             ("F", "int", "FROM SRC.NOWHERE.X"), ("G", "int", "LOOKUPREF SRC.ORDERS.STATUS NONE"), ("H", "int", "from  src.orders.home"), ("F", "int", "FROM  SRC.NOWHERE.X")]
    _, codes, aliases = world
    document = _mapping(spark, rules)
    listed = find_errors(read_rules(document), set(alias_map(aliases, "prod")), {"STATUS"})
    assert sorted(tuple(r) for r in rule_errors(document, aliases, codes).fillna("null").collect()) == sorted(
        (r.target_table, r.target_column, "null" if r.merge_rule is None else r.merge_rule, reason) for r, reason in listed)
