"""Stored JSON payloads: event properties, profile payloads, summaries and result merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.lenient_json import parse_object, parse_status


def parse_event_props(events: DataFrame) -> DataFrame:
    """Per event: the integer member 'k' of its properties and a parse status."""
    obj = parse_object(F.col("props"), "k bigint")
    st = parse_status(F.col("props"))
    return events.select("event_id", F.when(st == "parsed", obj["k"]).alias("k"), st.alias("status"))


PROFILE_SCHEMA = (
    "data struct<user: struct<username: string, full_name: string, biography: string, external_url: string, "
    "profile_pic_url_hd: string, is_verified: boolean, is_private: boolean, edge_followed_by: struct<count: bigint>, "
    "edge_follow: struct<count: bigint>, edge_owner_to_timeline_media: struct<count: bigint>>>"
)
SKIP_HANDLES = ("", "na", "nan", "none")


def flatten_profile_payloads(df: DataFrame, handle: str = "handle", payload: str = "payload") -> DataFrame:
    """Nested profile JSON to eleven columns and a status: Skipped, Failed, Error or Success.

    Skipped: blank or placeholder handle; Failed: no payload; Error: ``data.user`` not an object.
    Fields are NULL unless Success; blank text becomes NULL, while 0 and false stay values.
    """
    p = F.from_json(F.col(payload), PROFILE_SCHEMA)
    user_raw = F.get_json_object(F.col(payload), "$.data.user")
    h = F.col(handle)
    status = (
        F.when(h.isNull() | F.lower(F.trim(h)).isin(*SKIP_HANDLES), "Skipped")
        .when(F.col(payload).isNull() | (F.trim(F.col(payload)) == ""), "Failed")
        .when(user_raw.isNull() | ~F.trim(user_raw).startswith("{"), "Error")
        .otherwise("Success")
    )
    d = df.withColumns({"_p": p, "_status": status})
    u = F.col("_p.data.user")
    ok = F.col("_status") == "Success"

    def text(c):
        return F.when(ok & (F.trim(c) != ""), c)

    return d.select(
        F.col(handle).alias("handle"),
        text(u["username"]).alias("username"),
        text(u["full_name"]).alias("full_name"),
        text(u["biography"]).alias("biography"),
        text(u["external_url"]).alias("external_url"),
        text(u["profile_pic_url_hd"]).alias("profile_pic_url"),
        F.when(ok, u["is_verified"]).alias("is_verified"),
        F.when(ok, u["is_private"]).alias("is_private"),
        F.when(ok, u["edge_followed_by"]["count"]).alias("followers"),
        F.when(ok, u["edge_follow"]["count"]).alias("following"),
        F.when(ok, u["edge_owner_to_timeline_media"]["count"]).alias("posts"),
        F.col("_status").alias("status"),
    )


def compose_summary(df: DataFrame, bio: str = "biography", link: str = "external_url", handle: str = "handle", url: str = "url", na: str = "N/A") -> DataFrame:
    """Labelled summary 'Bio: ... | Link: ... | Handle: ...' with N/A defaults.

    The handle falls back to the URL text between '@' and '?' when the handle is missing.
    """
    from_url = F.regexp_extract(F.col(url), r"@([^?/]+)", 1)
    h = F.coalesce(F.when(F.trim(F.col(handle)) != "", F.col(handle)), F.when(from_url != "", from_url), F.lit(na))
    b = F.coalesce(F.when(F.trim(F.col(bio)) != "", F.col(bio)), F.lit(na))
    ln = F.coalesce(F.when(F.trim(F.col(link)) != "", F.col(link)), F.lit(na))
    return df.withColumn("summary", F.concat(F.lit("Bio: "), b, F.lit(" | Link: "), ln, F.lit(" | Handle: "), h))


def merge_results(existing: DataFrame, updates: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Merge a new extraction batch into earlier results per key.

    New keys are added; for known keys each updated column takes the new value when it is usable
    (non-NULL), else the earlier value stays; columns only in the batch are added. One full outer
    join on the key, no per-row loop.
    """
    cols = list(columns) if columns is not None else [c for c in updates.columns if c != key]
    old_cols = [c for c in existing.columns if c != key]
    e = existing.select(key, *[F.col(c).alias(f"_o_{c}") for c in old_cols])
    u = updates.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols])
    j = e.join(u, key, "full")
    out = [F.col(key)]
    for c in dict.fromkeys(old_cols + cols):
        if c in cols and c in old_cols:
            out.append(F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}")).alias(c))
        elif c in cols:
            out.append(F.col(f"_n_{c}").alias(c))
        else:
            out.append(F.col(f"_o_{c}").alias(c))
    return j.select(*out)
