from datetime import date

from tablewright.functions.codes import translate

# A made-up code table: a code listed twice, a null description, a quote, a null code.
CODES = [("a", "x", 1), ("a", "y", 2), ("b", None, 3), ("c", "O'Neil", 4), (None, "never", 5)]


def _codes(spark):
    return spark.createDataFrame(CODES, "code_val string, code_desc string, seq_num int")


def test_translation_first_entry_wins_and_misses_are_unk(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "A"), (5, None), (6, " a")], "id int, cd string")
    out = translate(df, "cd", _codes(spark), "desc").orderBy("id")
    assert [r.desc for r in out.collect()] == ["x", None, "O'Neil", "UNK", "UNK", "UNK"]


def test_long_tables_translate_like_short_ones(spark):
    df = spark.createDataFrame([("5", 5, date(2020, 1, 5)), ("1_0", 10, date(2020, 1, 10)), (None, None, None)], "t string, n int, d date")
    for column, fmt in (("t", "{}"), ("n", "{}"), ("d", "2020-01-{:02d}")):
        codes = spark.range(1, 6).rdd.map(lambda r, f=fmt: (f.format(r.id), f"v{r.id}", r.id)).toDF("code_val string, code_desc string, seq_num long")
        longer = codes.union(spark.range(1000, 20_000).selectExpr("concat('x', id)", "'other'", "id")).union(
            spark.createDataFrame([("1_0", "never a number", 7)], codes.schema))
        short, long = (translate(df, column, table, "out").collect() for table in (codes, longer))
        assert [r.out for r in short] == ["v5", "UNK", "UNK"]
        assert [r.out for r in long] == ["v5", "never a number" if column == "t" else "UNK", "UNK"]


def test_numeric_column_matches_by_value(spark):
    codes = spark.createDataFrame([("01", "one", 1), ("x", "bad", 2)], "code_val string, code_desc string, seq_num int")
    df = spark.createDataFrame([(1,), (2,)], "n int")
    out = translate(df, "n", codes, "desc").orderBy("n")
    assert [r.desc for r in out.collect()] == ["one", "UNK"]


def test_empty_code_table_gives_unk(spark):
    codes = spark.createDataFrame([], "code_val string, code_desc string, seq_num int")
    df = spark.createDataFrame([("a",)], "cd string")
    assert translate(df, "cd", codes, "desc").first().desc == "UNK"
