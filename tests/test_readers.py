import gzip

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.sources import readers
from lakeload.sources.readers import csv_names, is_corrupt_json_line, parse_with_declared_schema, read_json
from tests.conftest import rows_of

DECLARED = T.StructType([
    T.StructField("sku", T.StringType()), T.StructField("qty", T.LongType()),
    T.StructField("geo", T.StructType([T.StructField("city", T.StringType())])),
    T.StructField("_corrupt_record", T.StringType()),
])

# Feed lines made up for the test.
LINES = [
    '{"sku": "a", "qty": 1, "geo": {"city": "x"}}',
    '{"SKU": "b", "qty": 2, "extra": true}',
    '{"sku": "c", "qty": "12 units"}',
    '{"sku": "d", "q',
    "   ",
    "[1, 2]",
]


def test_declared_schema(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    got = [tuple(r) for r in parse_with_declared_schema(df, DECLARED).collect()]
    assert got[0][:2] == ("a", 1) and got[0][2].city == "x" and got[0][3] is None
    assert got[1] == ("b", 2, None, None)
    assert got[2] == ("c", None, None, '{"sku": "c", "qty": "12 units"}')
    assert got[3] == (None, None, None, '{"sku": "d", "q')
    assert got[4] == (None, None, None, "[1, 2]")
    assert len(got) == 5


def test_corrupt_line_detection(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    flags = [r.c for r in df.select(is_corrupt_json_line(df.value).alias("c")).collect()]
    assert flags == [False, False, False, True, False, True]


def test_corrupt_lines_match_expected_sql(spark, data_root):
    import duckdb
    import pytest

    from lakeload.plans import reading

    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        got = sorted(tuple(r) for r in reading.corrupt_records_quarantine(spark, data_dir).collect())
        con = duckdb.connect()
        for t in ("landing_objects", "landing_text"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
        want = sorted(con.sql(reading.CORRUPT_LINES_SQL).fetchall())
        if not want:
            pytest.fail("the SQL found no corrupt lines")
        assert got == want


def test_only_lines_of_one_object_become_records(spark, scratch):
    # lines made up for the test
    lines = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"a": 2}', '[{"a": 5}, {"a": 6}]', '{"a": {"b": "}"}}', "", '{"a', '{"a": 2}, {"a": 3}']
    spark.createDataFrame([(line,) for line in lines[:4]], "value string").coalesce(1).write.text(f"{scratch}/a")
    got = rows_of(read_json(spark, [f"{scratch}/a"]).select("a", "_corrupt_record"))
    assert got == sorted([(1, None), *((None, line) for line in lines[1:4])], key=repr)
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/b")
    got = rows_of(read_json(spark, [f"{scratch}/b"]).select("_corrupt_record").where("_corrupt_record is not null"))
    assert got == sorted([(line,) for line in (*lines[1:4], *lines[6:])], key=repr)
    spark.createDataFrame([(lines[1],)], "value string").write.text(f"{scratch}/c")
    assert rows_of(read_json(spark, [f"{scratch}/c"])) == [(lines[1],)]


def test_csv_header_names(spark):
    lines = ['a,"b,c","d ""e""",', ",x", '""']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in df.select(csv_names(df.line)).collect()] == [["a", "b,c", 'd "e"', ""], ["", "x"], [""]]


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    folder = fsutil.join(scratch, "landing", "many")
    files = [fsutil.join(folder, f"part-{i:03}.json") for i in range(150)]
    for i, name in enumerate(files):
        fsutil.write_text(name, f'{{"n": {i}}}\n')
    for other in ("_marker.json", ".hidden.json", "retry/part-000.json"):
        fsutil.write_text(fsutil.join(folder, other), '{"n": -1}\n')
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    # all files, and a part of them that is no whole folder
    for some in (files, files[:120]):
        group = f"read-{len(some)}"
        context.setJobGroup(group, "read a batch")
        try:
            rows = read_json(spark, some)
            assert sorted(r.n for r in rows.collect()) == list(range(len(some)))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(s.numTasks for s in stages if s) < len(some) / 2


def test_lines_of_many_files_are_all_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(readers, "SMALL_FILE", 100)
    # contents made up for the test: a byte order mark, no last line end, other line ends, a large and a packed file
    contents = [b'\xef\xbb\xbf{"n": 0}', b'{"n": 1}\r\n{"n": 2}\r\n', b'\n{"n": 3}\n\n', b'{"n": 4}\n' * 50, gzip.compress(b'{"n": 5}\n'), b'[{"n": 6}]']
    contents += [b'{"n": 7}'] * 40
    names = [f"{scratch}/many/{i}.json{'.gz' if i == 4 else ''}" for i in range(len(contents))]
    filesystem, folder = fsutil.resolve(f"{scratch}/many")
    filesystem.create_dir(folder)
    for name, content in zip(names, contents):
        with filesystem.open_output_stream(fsutil.resolve(name)[1], compression=None) as out:
            out.write(content)
    found = read_json(spark, names).groupBy("n", "_corrupt_record").count()
    assert rows_of(found) == sorted([*((n, None, 1) for n in (0, 1, 2, 3, 5)), (4, None, 50), (7, None, 40), (None, '[{"n": 6}]', 1)], key=repr)


def test_only_lines_with_further_values_need_copies(spark):
    # lines made up for the test
    lines = {
        '{"a": {"b": 1}}': False, ' {"a": {"b": 1}} ': False, '{"a": "} {"}': False, '{"a": {"b": 1}': False, "": False,
        '{"a": {"b": 1}} {"a": 2}': True, '{"a": 1},{"a": 2}': True, '{"a": 1} x}': True, '[{"a": 1}]': True,
    }
    df = spark.createDataFrame(list(lines.items()), "value string, expected boolean")
    assert df.where(readers._holds_other_values(F.col("value")) != F.col("expected")).collect() == []
