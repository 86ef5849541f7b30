from quarry.plans.extraction import payloads as J


def test_event_props_lenient(spark):
    rows = [(1, '{"k": 5}'), (2, "{'k': 7, 'x': None, 'ok': True}"), (3, "  "), (4, "[]"), (5, "ERROR"), (6, "TIMEOUT_ERROR"), (7, "not json"),
            (8, '{"k": 1.5}'), (9, '{"K": 3}'), (10, None), (11, '[1, 2]'), (12, ' {"k": -2} ')]
    df = spark.createDataFrame(rows, "event_id bigint, props string")
    r = {x.event_id: (x.k, x.status) for x in J.parse_event_props(df).collect()}
    assert r[1] == (5, "parsed") and r[2] == (7, "parsed")
    assert r[3] == r[4] == r[5] == r[6] == r[10] == (None, "no_data")
    assert r[7] == (None, "invalid") and r[11] == (None, "invalid")
    assert r[8] == (None, "parsed") and r[9] == (None, "parsed") and r[12] == (-2, "parsed")


def test_profile_payloads_statuses(spark):
    rows = [("alice", '{"data":{"user":{"username":"alice","full_name":"","biography":"b","is_verified":false,"edge_followed_by":{"count":0}}}}'),
            ("nan", '{"data":{}}'), ("bob", None), ("carol", '{"data":{"user":null}}'), ("dave", '{"data":{"user":"x"}}')]
    df = spark.createDataFrame(rows, "handle string, payload string")
    r = {x.handle: x for x in J.flatten_profile_payloads(df).collect()}
    assert r["alice"].status == "Success" and r["alice"].full_name is None and r["alice"].is_verified is False and r["alice"].followers == 0
    assert r["nan"].status == "Skipped" and r["bob"].status == "Failed" and r["carol"].status == "Error" and r["dave"].status == "Error"
    assert r["carol"].username is None


def test_merge_results_keeps_good_values(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id bigint, name string, bio string")
    new = spark.createDataFrame([(2, None, "y", 5), (3, "c", None, 1)], "id bigint, name string, bio string, posts bigint")
    got = {r.id: r for r in J.merge_results(old, new, "id").collect()}
    assert (got[2].name, got[2].bio, got[2].posts) == ("b", "y", 5)
    assert got[1].posts is None and got[3].name == "c"


def test_compose_summary_defaults(spark):
    df = spark.createDataFrame([("b", None, None, "https://site.example/@handle1?x=1"), (None, "l", "h", None)], "biography string, external_url string, handle string, url string")
    got = [r.summary for r in J.compose_summary(df).collect()]
    assert got == ["Bio: b | Link: N/A | Handle: handle1", "Bio: N/A | Link: l | Handle: h"]


def test_section_sheet_keeps_both_kinds_of_entries(spark, tmp_path):
    from quarry.plans.extraction.profiles import section_sheet

    profile = "profile_url string, profile_name string, headline string, about string"
    positions = spark.createDataFrame([("u", "n", "", None, "Firm", None, "Chef\n", "2 yrs", None, "x, \"y\"")], profile + ", company_name string, company_total_duration string, position_title string, position_duration string, location string, description string")
    schools = spark.createDataFrame([("u", "n", "h", None, None, "BSc", None, None, None, "1")], profile + ", school_name string, degree string, duration string, description string, activities string, grade string")
    got = {r.section: tuple(r) for r in section_sheet(positions, schools, str(tmp_path / "sheet")).collect()}
    na, none = "N/A", None
    assert got["Experience"] == ("u", "n", na, na, "Experience", "Firm", na, "Chef\n", "2 yrs", na, 'x, "y"', none, none, none, none, none)
    assert got["Education"] == ("u", "n", "h", na, "Education", none, none, none, none, none, na, na, "BSc", na, na, "1")


def test_about_section_found_by_an_empty_anchor_or_heading(spark):
    from quarry.plans.extraction.profiles import extract_section

    skills, text = f"<section><h2>Skills</h2><p>{'x' * 60}</p></section>", "I like  long &lt;walks&gt; along the river, every single day."
    marks = ['<div id="about"></div>', '<div><span id="about"></span></div>', "<h2>About</h2>", "", '<div id="about"></div>']
    body = [text] * 4 + ["Too short."]
    rows = [(i, f'<html>{skills}<section>{m}<button>See more</button><a href="/">Edit</a><p>{t}</p></section></html>') for i, (m, t) in enumerate(zip(marks, body))]
    got = {r.doc_id: r.about for r in extract_section(spark.createDataFrame(rows, "doc_id bigint, html string"), key="doc_id").collect()}
    assert got == {i: "I like long <walks> along the river, every single day." if i < 3 else None for i in range(5)}


def test_lists_widen_to_the_longest(spark):
    from quarry.plans.extraction.listings import widen

    rows = [(1, ["a", "b"], ["1"]), (2, None, []), (3, [f"s{i}" for i in range(11)], ["2", "3"])]
    wide = widen(spark.createDataFrame(rows, "id int, services array<string>, prices array<string>"), {"services": "service", "prices": "price"})
    assert wide.columns == ["id", "service_1", "price_1", "service_2", "price_2", *(f"service_{i}" for i in range(3, 12))]
    assert [tuple(r)[:4] for r in wide.orderBy("id").collect()] == [(1, "a", "1", "b"), (2, None, None, None), (3, "s0", "2", "s1")]
