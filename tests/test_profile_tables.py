"""Flat tables of profile sections, over made-up profiles."""

from quarry.plans.extraction import profiles as P


def test_sections_are_repaired_flattened_and_merged(spark):
    position = {"title": "Dev", "duration": "", "location": "1 yr", "description": "built"}
    work = [{"company_name": "2 yrs 3 mos", "total_duration": "Acme", "positions": [position]}, {"company_name": "Initech", "total_duration": "1 yr", "positions": []}]
    school = {"school_name": "Tech", "degree": None, "duration": "2010", "description": " ", "activities": None, "grade": "A"}
    df = spark.createDataFrame(
        [{"profile_url": "u1", "profile_name": "Ann", "experience": work, "education": [school, school]}, {"profile_url": "u2"}],
        f"profile_url string, profile_name string, headline string, about string, experience {P.EXPERIENCE}, education {P.EDUCATION}",
    )
    job = ("Acme", "2 yrs 3 mos", "Dev", "1 yr", "N/A", "built")
    studies = ("Tech", "N/A", "2010", "N/A", "N/A", "A")
    assert [tuple(r) for r in P.flatten_experience(df, "profile_url", "experience").collect()] == [("u1", *job)]
    assert [tuple(r) for r in P.flatten_education(df, "profile_url", "education").collect()] == [("u1", *studies)] * 2
    merged = sorted(tuple(r) for r in P.merge_sections(df).collect())
    assert merged == [("u1", "Ann", "N/A", "N/A", *job, *studies)] * 2 + [("u2", *["N/A"] * 15)]


def test_unfinished_pages_get_their_sections_without_broadcast(spark):
    page = "<section id='about'><h2>About</h2><p>{}</p></section><section id='education'><li class='entry'><span aria-hidden='true'>Tech</span></li></section>"
    rows = [(i, f"u{i}", "Ann", None, page.format("x" * 50)) for i in ("a", "b", "c")]
    pages = spark.createDataFrame(rows, "profile_id string, profile_url string, profile_name string, headline string, html string")
    done = spark.createDataFrame([("a", "Success"), ("b", "Failed")], "profile_id string, status string")
    found = P.unfinished_records(pages, done)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.profile_id, r.about, r.education[0].school_name) for r in found.collect()) == [("b", "x" * 50, "Tech"), ("c", "x" * 50, "Tech")]
