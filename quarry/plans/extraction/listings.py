"""Listing cards and detail-page hours from stored pages.

Selectors are parameters: a ``ListingSpec`` names the classes of a card and its fields. Pages are
parsed in ``mapInPandas``; cards come back as an array of structs per page and are exploded with
their position, so the rest (pivot, joins) is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.html import has_class, page_slices, parse_tree
from ...sources.storage import export_report

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


@dataclass(frozen=True)
class ListingSpec:
    card: str = "card"
    name: str = "name"
    address: str = "addr"
    rating: str = "rating"
    badge: str = "badge"
    link: str = "link"
    service: str = "svc"
    price: str = "price"
    badges: tuple[str, ...] = ("Top Rated", "Verified", "New")


CARD_SCHEMA = (
    "array<struct<name:string,address:string,rating:double,badge:string,url:string,services:array<string>,prices:array<string>>>"
)


def _rating(text: str | None) -> float | None:
    if not text:
        return None
    try:
        return float(text.replace(",", ".").split()[0])
    except ValueError:
        return None


def _cards_fn(spec: ListingSpec):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in page_slices(batches):
            out = []
            for pid, url, html in zip(b["page_id"], b["url"], b["html"]):
                root = parse_tree(html)
                cards = []
                for c in root.find_all(has_class(spec.card)):
                    def txt(cls, node=c):
                        n = node.find(has_class(cls))
                        return n.text() if n is not None else None

                    link = c.find(lambda n: n.tag == "a" and spec.link in n.classes()) or c.find(lambda n: n.tag == "a" and "href" in n.attrs)
                    href = link.attrs.get("href") if link is not None else None
                    badge = txt(spec.badge)
                    cards.append(
                        {
                            "name": txt(spec.name),
                            "address": txt(spec.address),
                            "rating": _rating(txt(spec.rating)),
                            "badge": badge if badge in spec.badges else None,
                            "url": urljoin(url or "", href) if href else None,
                            "services": [t for t in (n.text() for n in c.find_all(has_class(spec.service))) if t],
                            "prices": [t.replace("\xa0", " ") for t in (n.text() for n in c.find_all(has_class(spec.price))) if t],
                        }
                    )
                out.append((pid, cards))
            yield pd.DataFrame(out, columns=["page_id", "cards"])

    return fn


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out to all tasks. They are small for the time that reading them takes, so by their size few
    tasks would get them all."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def extract_listing(pages: DataFrame, spec: ListingSpec = ListingSpec()) -> DataFrame:
    """One row per card: page, position, name, address, rating, allowed badge, absolute URL and
    parallel service and price lists (no-break spaces read as spaces)."""
    from ...session import ship_package

    ship_package(pages.sparkSession)
    c = spread(pages.select("page_id", "url", "html")).mapInPandas(_cards_fn(spec), f"page_id bigint, cards {CARD_SCHEMA}")
    e = c.select("page_id", F.posexplode("cards").alias("pos", "card"))
    return e.select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "card.*")


def _rows_fn(label_tag: str, value_tag: str):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in page_slices(batches):
            out = []
            for url, html in zip(b["url"], b["html"]):
                root = parse_tree(html)
                for tr in root.find_all(lambda n: n.tag == "tr"):
                    lab = tr.find(lambda n: n.tag == label_tag)
                    val = tr.find(lambda n: n.tag == value_tag)
                    if lab is not None and val is not None:
                        out.append((url, lab.text(), val.text()))
            yield pd.DataFrame(out, columns=["url", "label", "value"])

    return fn


def extract_key_values(detail_pages: DataFrame, keys=WEEKDAYS, label_tag: str = "th", value_tag: str = "td") -> DataFrame:
    """Label/value rows of detail pages pivoted to one column per key (fixed list, so one pass)."""
    from ...session import ship_package

    ship_package(detail_pages.sparkSession)
    kv = spread(detail_pages.select("url", "html")).mapInPandas(_rows_fn(label_tag, value_tag), "url string, label string, value string")
    kv = kv.withColumn("label", F.initcap(F.trim("label"))).filter(F.col("label").isin(*keys))
    return kv.groupBy("url").pivot("label", list(keys)).agg(F.first("value", ignorenulls=True))


def weekday_hours(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Each card with seven weekday columns from the detail page at its URL (NULL when absent)."""
    hours = extract_key_values(detail_pages)
    renamed = hours.select("url", *[F.col(d).alias(d.lower()) for d in WEEKDAYS])
    return cards.select("page_id", "position", "name", "url").join(renamed, "url", "left")


def widen(df: DataFrame, lists: dict[str, str]) -> DataFrame:
    """Spread list columns over numbered ones (``{"services": "service"}`` gives service_1, service_2, ...).

    A first pass finds the longest list; shorter ones are padded with NULL. The numbered columns take turns,
    so parallel lists stay side by side.
    """
    longest = df.agg(*(F.max(F.size(c)).alias(c) for c in lists)).first()
    places = range(max([longest[c] or 0 for c in lists], default=0))
    wide = [F.get(c, i).alias(f"{name}_{i + 1}") for i in places for c, name in lists.items() if i < (longest[c] or 0)]
    return df.select(*(c for c in df.columns if c not in lists), *wide)


def export_wide(cards: DataFrame, detail_pages: DataFrame, path: str) -> None:
    """Write one flat report: every card with its opening hours, then its services and prices side by side."""
    hours = weekday_hours(cards, detail_pages).drop("name", "url")
    export_report(widen(cards.join(hours, ["page_id", "position"]), {"services": "service", "prices": "price"}), path)
