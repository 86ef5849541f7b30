import pytest

from quarry.sources.folders import load_folder, needs_whole_file


@pytest.mark.parametrize("line,whole", [
    ("1,2", False), ('"a, b","say ""x""",', False), ('"",""', False), ("", False), ('5" pipe,1', True), ('1,"open', True), ('x",",open', True), ('a"b,"open', True), ("  ", True),
    ('"' + 'long ""field"" ' * 20_000 + '"', False),
])
def test_only_lines_that_are_no_rows_need_the_whole_file(spark, line, whole):
    assert needs_whole_file(spark.createDataFrame([("a,b",), (line,)], "value string")) == whole


def test_a_folder_of_unknown_files_gives_one_table_each(spark, tmp_path):
    files = {
        "My File-1.csv": 'id,share,note,none\n1,0.5,"two\nlines, ""quoted""",\n-2,3,,\n9223372036854775807,1e3,7,\n',
        "deep/down/big.csv": "n,code\n9223372036854775808,007\n1,12\n",
        "deep/big.csv": "n\n5\n",
        "deep/header.csv": "a,b\n",
        "ragged.csv": "a,b\n1\n2,3,4\n",
        "notes.txt": "a,b\n1,2\n",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    (tmp_path / "in" / "bad [1].csv").write_bytes(b"a,b\n1,\xff\xfe\n")
    found = {r.table_name: tuple(r)[1:] for r in load_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert found == {
        "bronze_my_file_1": ("SUCCESS", 3, ["id:bigint", "share:double", "note:string", "none:string"]),
        "bronze_big": ("SUCCESS", 1, ["n:bigint"]),
        "bronze_big_2": ("SUCCESS", 2, ["n:double", "code:bigint"]),
        "bronze_header": ("SUCCESS", 0, ["a:string", "b:string"]),
        "bronze_ragged": ("FAILED", 0, None),
        "bronze_bad_[1]": ("FAILED", 0, None),
    }
    rows = spark.read.parquet(str(tmp_path / "out" / "bronze_my_file_1")).orderBy("id").collect()
    assert [r.note for r in rows] == [None, 'two\nlines, "quoted"', "7"]
    assert all(r._source_file.endswith("My%20File-1.csv") and r._source_bucket.endswith("/in") and r._ingestion_timestamp for r in rows)
