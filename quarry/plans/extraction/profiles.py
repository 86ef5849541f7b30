"""Profile pages to nested records, and nested records to flat tables.

Sections are found by id (``section id="experience"``) and their list items turned into structs
in ``mapInPandas``; stored records are lenient-JSON text cells. Repairing, flattening and merging
are column expressions (``transform``, ``explode``) over those arrays.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.html import page_slices, parse_tree
from ...functions.lenient_json import is_no_data, normalize_literal
from ...operators.sections import union_sections

POSITION = "struct<title:string,duration:string,location:string,description:string>"
EXPERIENCE = f"array<struct<company_name:string,total_duration:string,positions:array<{POSITION}>>>"
EDUCATION = "array<struct<school_name:string,degree:string,duration:string,description:string,activities:string,grade:string>>"
CERTIFICATES = "array<struct<name:string,issuer:string,issued:string>>"
NA = "N/A"


@dataclass(frozen=True)
class EntrySpec:
    item: str = "entry"
    nested: str = "nested"
    field_attr: str = "aria-hidden"
    activities_marker: str = "Activities and societies:"
    grade_marker: str = "Grade:"


def _fields(li, spec: EntrySpec) -> list[str]:
    spans = li.find_all(lambda n: n.tag == "span" and n.attrs.get(spec.field_attr) == "true")
    return [t for t in (s.text() for s in spans)]


def _items(root, section: str, spec: EntrySpec):
    sec = root.find(lambda n: n.attrs.get("id") == section)
    if sec is None:
        return []
    return [li for li in sec.find_all(lambda n: n.tag == "li") if spec.item in li.classes() and spec.nested not in li.classes()]


def _entries_fn(spec: EntrySpec):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in page_slices(batches):
            out = []
            for pid, html in zip(b["profile_id"], b["html"]):
                root = parse_tree(html)
                exp = []
                for li in _items(root, "experience", spec):
                    f = _fields(li, spec) + [None] * 4
                    if not f[0]:
                        continue
                    company = (f[1] or "").split("·")[0].strip() or None
                    dates = f[2]
                    total = dates.split("·")[-1].strip() if dates and "·" in dates else None
                    exp.append({"company_name": company, "total_duration": total,
                                "positions": [{"title": f[0], "duration": dates, "location": f[3], "description": None}]})
                edu = []
                for li in _items(root, "education", spec):
                    f = _fields(li, spec)
                    if not f or not f[0]:
                        continue
                    rec = {"school_name": f[0], "degree": f[1] if len(f) > 1 else None, "duration": f[2] if len(f) > 2 else None,
                           "description": None, "activities": None, "grade": None}
                    for note in f[3:]:
                        if not note:
                            continue
                        if note.startswith(spec.activities_marker):
                            rec["activities"] = note[len(spec.activities_marker):].strip()
                        elif note.startswith(spec.grade_marker):
                            rec["grade"] = note[len(spec.grade_marker):].strip()
                        else:
                            rec["description"] = note
                    edu.append(rec)
                certs = []
                for li in _items(root, "certifications", spec):
                    f = _fields(li, spec) + [None] * 3
                    if f[0]:
                        certs.append({"name": f[0], "issuer": f[1], "issued": f[2]})
                out.append((pid, exp, edu, certs))
            yield pd.DataFrame(out, columns=["profile_id", "experience", "education", "certifications"])

    return fn


def extract_entries(pages: DataFrame, spec: EntrySpec = EntrySpec()) -> DataFrame:
    """Experience, education and certificate list items of each profile page as struct arrays.

    Nested roles (items marked ``spec.nested``) are skipped; the company is the text before '·';
    education notes go to activities or grade by their marker text, else to the description.
    ``pages`` has (profile_id, html).
    """
    from ...session import ship_package

    ship_package(pages.sparkSession)
    schema = f"profile_id string, experience {EXPERIENCE}, education {EDUCATION}, certifications {CERTIFICATES}"
    return pages.select("profile_id", "html").mapInPandas(_entries_fn(spec), schema)


def _section_of(mark: Node) -> Node:
    """The section that a mark stands for: itself if it holds text, else the nearest element around it that
    does or that is a section."""
    while mark.parent is not None and mark.tag != "section" and not mark.text():
        mark = mark.parent
    return mark


def _about_fn(anchor_id: str, heading: str, min_len: int, skip: frozenset, key: str):
    pat = re.compile(heading) if heading else None

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in page_slices(batches):
            out = []
            for pid, html in zip(b[key], b["html"]):
                root = parse_tree(html)
                mark = root.find(lambda n: n.attrs.get("id") == anchor_id)
                sec = _section_of(mark) if mark is not None else None
                if sec is None and pat is not None:
                    h = root.find(lambda n: n.tag in ("h1", "h2", "h3") and pat.fullmatch(n.text() or "") is not None)
                    sec = h.parent if h is not None else None
                text = None
                if sec is not None:
                    text = next((t for t in sec.blocks(skip) if len(t) >= min_len), None)
                out.append((pid, text, "found" if text else ("no_text" if sec is not None else "no_section")))
            yield pd.DataFrame(out, columns=[key, "about", "status"])

    return fn


def extract_section(pages: DataFrame, anchor_id: str = "about", heading: str | None = "About", min_len: int = 41,
                    skip=("button", "a", "svg", "h1", "h2", "h3"), key: str = "page_id") -> DataFrame:
    """A page's section found by id (of the section or of an empty element in it), else by the first h1-h3 whose text matches ``heading``
    (the heading's parent is the section); buttons, links, icons and headings are dropped, white space
    collapsed, and the first text piece of at least ``min_len`` characters is kept."""
    from ...session import ship_package

    ship_package(pages.sparkSession)
    key_type = pages.schema[key].dataType.simpleString()
    return pages.select(key, "html").mapInPandas(
        _about_fn(anchor_id, heading, min_len, frozenset(skip), key), f"{key} {key_type}, about string, status string"
    )


def parse_lenient(text: Column, schema: str) -> Column:
    """Lenient JSON (or Python literal) cell parsed with ``schema``; placeholders give NULL."""
    return F.when(~is_no_data(text), F.from_json(normalize_literal(text), schema, {"allowSingleQuotes": "true"}))


def safe(c: Column) -> Column:
    """NULL or blank text as 'N/A'."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(NA)).otherwise(c)


def repair_experience(exp: Column, company_markers: str = "yr|mo|to", location_markers: str = "yr|mo") -> Column:
    """Fix entries whose company and total duration, or a position's duration and location, were
    swapped during extraction: a company holding a duration marker trades places with the total;
    a location holding one becomes the duration and is cleared. Markers are substrings (so the
    default also catches names such as 'Toyota'); pass stricter patterns to avoid that."""

    def fix_pos(p):
        swapped = F.lower(F.coalesce(p["location"], F.lit(""))).rlike(location_markers)
        return F.struct(
            safe(p["title"]).alias("title"),
            safe(F.when(swapped, p["location"]).otherwise(p["duration"])).alias("duration"),
            safe(F.when(swapped, F.lit("")).otherwise(p["location"])).alias("location"),
            safe(p["description"]).alias("description"),
        )

    def fix(e):
        swapped = F.lower(F.coalesce(e["company_name"], F.lit(NA))).rlike(company_markers)
        return F.struct(
            safe(F.when(swapped, e["total_duration"]).otherwise(e["company_name"])).alias("company_name"),
            safe(F.when(swapped, e["company_name"]).otherwise(e["total_duration"])).alias("total_duration"),
            F.transform(F.coalesce(e["positions"], F.array().cast(f"array<{POSITION}>")), fix_pos).alias("positions"),
        )

    return F.transform(exp, fix)


def flatten_experience(df: DataFrame, key: str, exp: str) -> DataFrame:
    """One row per (profile, company, position) of repaired experience; companies without positions yield none."""
    c = df.select(key, F.explode(repair_experience(F.col(exp))).alias("c"))
    p = c.select(key, "c.company_name", "c.total_duration", F.explode("c.positions").alias("p"))
    return p.select(
        key,
        "company_name",
        F.col("total_duration").alias("company_total_duration"),
        F.col("p.title").alias("position_title"),
        F.col("p.duration").alias("position_duration"),
        F.col("p.location").alias("location"),
        F.col("p.description").alias("description"),
    )


EDU_FIELDS = ("school_name", "degree", "duration", "description", "activities", "grade")


def flatten_education(df: DataFrame, key: str, edu: str) -> DataFrame:
    """One row per (profile, school) with six fields, missing ones as 'N/A'."""
    e = df.select(key, F.inline(F.col(edu)))
    return e.select(key, *[safe(F.col(f)).alias(f) for f in EDU_FIELDS])


MERGED = (
    "profile_url", "profile_name", "headline", "about", "company_name", "company_total_duration", "position_title",
    "position_duration", "location", "experience_description", "school_name", "degree", "education_duration",
    "education_description", "activities", "grade",
)


def merge_sections(df: DataFrame, exp: str = "experience", edu: str = "education") -> DataFrame:
    """Per profile, every (position, school) combination in 16 columns; an empty side becomes one
    row of 'N/A', so every profile keeps at least one row. Works within each row (no shuffle)."""
    positions = F.flatten(
        F.transform(
            repair_experience(F.coalesce(F.col(exp), F.array().cast(EXPERIENCE))),
            lambda c: F.transform(c["positions"], lambda p: F.struct(
                c["company_name"].alias("company_name"), c["total_duration"].alias("company_total_duration"),
                p["title"].alias("position_title"), p["duration"].alias("position_duration"),
                p["location"].alias("location"), p["description"].alias("experience_description"),
            )),
        )
    )
    schools = F.transform(
        F.coalesce(F.col(edu), F.array().cast(EDUCATION)),
        lambda s: F.struct(
            safe(s["school_name"]).alias("school_name"), safe(s["degree"]).alias("degree"), safe(s["duration"]).alias("education_duration"),
            safe(s["description"]).alias("education_description"), safe(s["activities"]).alias("activities"), safe(s["grade"]).alias("grade"),
        ),
    )
    base = df.select(*[safe(F.col(c).cast("string")).alias(c) for c in ("profile_url", "profile_name", "headline", "about")], positions.alias("_p"), schools.alias("_s"))
    x = base.select("*", F.explode_outer("_p").alias("p")).select("*", F.explode_outer("_s").alias("s"))
    exp_cols = ("company_name", "company_total_duration", "position_title", "position_duration", "location", "experience_description")
    edu_cols = ("school_name", "degree", "education_duration", "education_description", "activities", "grade")
    return x.select(
        "profile_url", "profile_name", "headline", "about",
        *[F.coalesce(F.col("p")[c], F.lit(NA)).alias(c) for c in exp_cols],
        *[F.coalesce(F.col("s")[c], F.lit(NA)).alias(c) for c in edu_cols],
    )


SHEET = (
    "profile_url", "profile_name", "headline", "about", "section", "company_name", "company_total_duration", "position_title",
    "position_duration", "location", "description", "school_name", "degree", "duration", "activities", "grade",
)


def section_sheet(positions: DataFrame, schools: DataFrame, path: str) -> DataFrame:
    """Write positions and schools as one flat sheet with a section column, and return it as stored.

    Both carry the profile's own columns. Missing and empty values become 'N/A'; columns that belong to
    the other section stay NULL.
    """
    from ...sources.storage import export_report, read_report

    def filled(df: DataFrame) -> DataFrame:
        return df.select(*[F.when(F.col(c) != "", F.col(c)).otherwise(NA).alias(c) for c in df.columns])

    sheet = union_sections({"Experience": filled(positions), "Education": filled(schools)}).select(*SHEET)
    export_report(sheet, path, na="")
    return read_report(positions.sparkSession, path)


def store_records(df: DataFrame, cols=("experience", "education", "certifications")) -> DataFrame:
    """Nested sections as JSON text cells, the stored form of extracted records."""
    return df.withColumns({c: F.to_json(F.col(c)) for c in cols if c in df.columns})


def unfinished_records(pages: DataFrame, done: DataFrame, spec: EntrySpec = EntrySpec()) -> DataFrame:
    """The pages without a 'Success' result in ``done``, with sections in place of the page's text.

    Every join has about a row per page on both sides, too many to broadcast however small the stored pages look."""
    finished = done.filter(F.col("status") == "Success").select("profile_id").distinct()
    todo = pages.join(finished.hint("merge"), "profile_id", "left_anti")
    about = extract_section(todo, "about", "About", key="profile_id").select("profile_id", "about")
    ent = extract_entries(todo.select("profile_id", "html"), spec)
    return todo.drop("html").join(about.hint("merge"), "profile_id", "left").join(ent.hint("merge"), "profile_id", "left")


def page_to_flat_table(pages: DataFrame, done: DataFrame, out_root: str, spec: EntrySpec = EntrySpec()) -> DataFrame:
    """Whole extraction job over stored profile pages.

    ``pages`` has (profile_id, profile_url, profile_name, headline, html); ``done`` has
    (profile_id, status). Profiles with a 'Success' result are skipped; the rest are extracted,
    their nested sections stored as JSON cells (the durable intermediate), read back, parsed
    leniently, repaired, merged into the flat 16-column table and exported as a CSV report with
    'N/A' for missing values. Returns the flat table read back from storage.
    """
    from ...sources.storage import export_report

    spark = pages.sparkSession
    out_root = f"{out_root.rstrip('/')}/{uuid.uuid4().hex}"  # earlier results stay readable
    rec = unfinished_records(pages, done, spec)
    stored = f"{out_root.rstrip('/')}/records"
    store_records(rec).write.mode("overwrite").parquet(stored)
    cells = spark.read.parquet(stored)
    parsed = cells.withColumns(
        {"experience": parse_lenient(F.col("experience"), EXPERIENCE), "education": parse_lenient(F.col("education"), EDUCATION)}
    )
    flat = merge_sections(parsed)
    report = f"{out_root.rstrip('/')}/flat_report"
    export_report(flat, report)
    from ...sources.storage import read_report

    return read_report(spark, report)
